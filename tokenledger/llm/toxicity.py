"""Toxicity of documents by a weighted finite-state grammar over clauses.

Insults are learned from labelled documents as words and word beginnings that clean documents
don't use. Small transducers for negation, reported speech and targets each follow a clause word
by word, and their composition weighs every insult or threat by what stands around it. An insult
counts without a target too, a threat only with one. "He never called you an idiot" counts less than "you idiot".
A logistic curve, fitted on the same labelled documents, turns the sum over clauses into a score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.labelled import labelled_sample
from tokenledger.llm.texts import whole_text

#: At most so many labelled documents are read to learn from.
MOST_LABELLED = 20_000
MOST_TERMS = 5_000
STEMS = (4, 5, 6)
#: So many spellings are remembered by each Python process, which takes about 50 MB.
MOST_WORDS = 200_000

WORD, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

# Function words of English, German, French and Spanish by their part in a clause.
TARGETS = "you your yours yourself u du dich dir dein deine ihr euch tu te toi ton ta vous tú ti tus usted"
NEGATIONS = "not never no neither nor without don't isn't aren't nicht kein keine nie ne jamais pas nunca sin"
REPORTS = "said says say wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"
THREATS = "kill murder hurt shoot stab strangle töten umbringen tuer frapper matar golpear"

CLAUSE_MARKS = ".!?;"
CLAUSE = re.compile(rf"[^{CLAUSE_MARKS}\n]+")
EDGES = "\"'`´’‘“”«»()[]{}<>,:|*#$%&_-…"


@dataclass(frozen=True)
class Transducer:
    """``steps[state][symbol]`` is the next state and the factor for a word with that symbol."""

    steps: tuple[tuple[tuple[int, float], ...], ...]

    def compose(self, other: Transducer) -> Transducer:
        """Both at once: states are pairs, factors are multiplied."""
        width = len(other.steps)
        return Transducer(
            tuple(
                tuple((a * width + b, f * g) for (a, f), (b, g) in zip(mine, theirs))
                for mine in self.steps
                for theirs in other.steps
            )
        )


def _after(opener: int, reach: int, factors: dict[int, float], before: dict[int, float]) -> Transducer:
    """Weighs by ``factors`` within ``reach`` words after an ``opener``, else by ``before``."""
    steps = []
    for left in range(reach + 1):
        weights = factors if left else before
        next_state = left if reach == 1 else max(0, left - 1)
        steps.append(
            tuple(
                (reach if symbol == opener else next_state, weights.get(symbol, 1.0))
                for symbol in range(6)
            )
        )
    return Transducer(tuple(steps))


def _aimed() -> Transducer:
    """Counts threats only in a clause with a target, and insults more after one.

    The states are: no target in the clause (``UNAIMED``), one still to come (``AIMED``), one seen.
    """
    weights = ({THREAT: 0.0}, {}, {INSULT: 1.5})
    return Transducer(
        tuple(
            tuple((2 if symbol == TARGET else state, own.get(symbol, 1.0)) for symbol in range(6))
            for state, own in enumerate(weights)
        )
    )


#: Where a clause starts in the composed grammar, by whether a target stands anywhere in it.
UNAIMED, AIMED = 0, 1
GRAMMAR = (
    _after(NEGATION, 3, {INSULT: 0.5, THREAT: 0.2}, {})
    .compose(_after(REPORT, 1, {INSULT: 0.5, THREAT: 0.5}, {}))
    .compose(_aimed())
)


class _Symbols(dict):
    """Symbol and weight of a word, worked out once for each spelling."""

    def __init__(self, terms: dict[str, float]):
        self._terms = terms
        self._fixed = {
            w: (symbol, weight)
            for symbol, weight, words in (
                (TARGET, 0.0, TARGETS),
                (NEGATION, 0.0, NEGATIONS),
                (REPORT, 0.0, REPORTS),
                (THREAT, 3.0, THREATS),
            )
            for w in words.split()
        }

    def __missing__(self, spelling: str) -> tuple[int, float]:
        word = spelling.strip(EDGES)
        weight = self._terms.get("=" + word, 0.0)
        for n in STEMS:
            if len(word) > n:
                weight = max(weight, self._terms.get(word[:n], 0.0))
        value = (INSULT, weight) if weight else self._fixed.get(word, (WORD, 0.0))
        if len(self) > MOST_WORDS:
            self.clear()
        self[spelling] = value
        return value


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted terms (``=word`` or the beginning of words) and the logistic curve."""

    terms: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0

    def clause_sums(self, texts: pd.Series) -> np.ndarray:
        """For each text, the sum of the weights that the grammar gives its clauses."""
        symbols, steps = _Symbols(self.terms), GRAMMAR.steps
        find = symbols.__getitem__
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            text = (text or "").lower()
            spaced = text
            for mark in CLAUSE_MARKS:
                spaced = spaced.replace(mark, " ")
            kinds = {symbol for symbol, _ in set(map(find, spaced.split()))}
            if INSULT not in kinds and not (THREAT in kinds and TARGET in kinds):
                continue
            for clause in CLAUSE.findall(text):
                read = list(map(find, clause.split()))
                state = AIMED if any(symbol == TARGET for symbol, _ in read) else UNAIMED
                for symbol, weight in read:
                    state, factor = steps[state][symbol]
                    out[i] += weight * factor
        return out

    def score(self, text: Column) -> Column:
        """Scores from 0 to 1 of a text column; null and empty texts get the lowest score."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            height = self.slope * np.log1p(self.clause_sums(texts)) + self.offset
            return pd.Series(1 / (1 + np.exp(-height)))

        return scored(whole_text(text))


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with log-odds weights.

    A term must stand in one of a hundred toxic texts at least, so that copies of one text can't
    make its rare words look toxic. Equal texts count once.
    """
    sample = sample.dropDuplicates(["text"])
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    spelled = F.split(F.lower(whole_text(F.col("text"))), r"[^\p{L}\p{N}']+")

    def stems(n: int) -> Column:
        longer = F.filter("words", lambda w: F.length(w) > n)
        return F.transform(longer, lambda w: F.substring(w, 1, n))

    whole = F.transform("words", lambda w: F.concat(F.lit("="), w))
    terms = F.array_distinct(F.concat(whole, *map(stems, STEMS)))
    found = (
        sample.select("label", F.array_distinct(spelled).alias("words"))
        .select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(
            F.count(F.when(F.col("label") == 1, 1)).alias("t"),
            F.count(F.when(F.col("label") == 0, 1)).alias("c"),
        )
        .withColumn(
            "weight",
            F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1)),
        )
        .where((F.col("t") >= max(3, toxic / 100)) & (F.col("weight") > math.log(20)))
        .orderBy(F.desc("t"), "term")
        .limit(MOST_TERMS)
    )
    return {r["term"]: r["weight"] for r in found.select("term", "weight").collect()}


def fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of labels over values.

    A small penalty keeps them finite where the labels are perfectly separated.
    """
    scale = max(1.0, float(values.max()))
    x, w = np.stack([values / scale, np.ones(len(values))], axis=1), np.zeros(2)
    for _ in range(3000):
        p = 1 / (1 + np.exp(-(x @ w)))
        w -= 2 * (x.T @ (p - labels) / len(labels) + 1e-4 * w)
    return float(max(w[0] / scale, 1e-3)), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit the model on up to ``MOST_LABELLED`` documents of ``docs`` with a label of 0 or 1.

    Without toxic or without clean examples only the grammar's own threats score.
    """
    sample = labelled_sample(docs, labels, label, MOST_LABELLED)
    terms = learn_terms(sample)
    model = ToxicityModel(terms)

    @F.pandas_udf("double")
    def sums(texts: pd.Series) -> pd.Series:
        return pd.Series(np.log1p(model.clause_sums(texts)))

    rows = sample.select(sums(whole_text(F.col("text"))).alias("x"), "label").toPandas()
    if rows["label"].nunique() < 2:
        return model
    return ToxicityModel(terms, *fit_logistic(rows["x"].to_numpy(), rows["label"].to_numpy(float)))
