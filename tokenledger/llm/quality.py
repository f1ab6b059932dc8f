"""Quality of documents by a generalised additive model with pairwise interactions.

A text becomes a few numbers: its size, and how it uses letters, signs, words and lines. Boosting
goes round the features in turn; each step fits a shallow tree to one feature's bins and adds it
to that feature's table. Afterwards pairs of features get small tables of their own in the same
way. Scoring a text is looking up its bins and adding what the tables say, so every part of a
score can be read off.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.labelled import labelled_sample
from tokenledger.llm.texts import whole_text

#: At most so many labelled documents are read to learn from.
MOST_LABELLED = 20_000
FEATURES = (
    "characters",
    "words",
    "word_length",
    "line_words",
    "upper",
    "digits",
    "signs",
    "symbols",
    "distinct_words",
    "top_word",
    "distinct_lines",
    "lone_signs",
    "signs_at_end",
)
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 120, 40, 6
RATE = 0.15
LEAST_IN_LEAF = 20

_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
_DIGITS = re.compile(r"[0-9]+")
_SIGNS = re.compile(r"[^\w\s]+")
_SYMBOLS = re.compile(r"[#$%&*|<>{}\[\]\\^~=+@!_]+")
_ENDS = re.compile(r"[^\w\s]{2,}(?=\s|$)")


def measure(text: str | None) -> list[float]:
    """The features of one text; an empty one has zeros."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    share = lambda pattern: sum(map(len, pattern.findall(text))) / len(text)
    counts, lines = Counter(words), [x for x in text.split("\n") if x]
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / len(words),
        np.log1p(len(words) / len(lines)) if lines else 0.0,
        share(_UPPER),
        share(_DIGITS),
        share(_SIGNS),
        share(_SYMBOLS),
        len(counts) / len(words),
        max(counts.values()) / len(words),
        len(set(lines)) / max(1, len(lines)),
        sum(n for w, n in counts.items() if len(w) == 1 and not w.isalnum()) / len(words),
        len(_ENDS.findall(text)) / len(words),
    ]


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Newton steps of a shallow tree over ordered bins."""
    total = gradient.sum() / (weight.sum() + 1)
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        other_g, other_w = gradient.sum() - g, weight.sum() - w
        gain = g**2 / (w + 1) + other_g**2 / (other_w + 1)
        gain[(w * 4 < LEAST_IN_LEAF / 4) | (other_w * 4 < LEAST_IN_LEAF / 4)] = -1
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > 0:
            sides = [(gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:])]
            return np.concatenate([_tree(*side, depth - 1) for side in sides])
    return np.full(len(gradient), total)


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The same over a grid: one cut of the first feature, then cuts of the second on each side."""
    g, w = np.cumsum(gradient.sum(axis=1))[:-1], np.cumsum(weight.sum(axis=1))[:-1]
    gain = g**2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
    cut = int(np.argmax(gain)) + 1
    out = np.empty(gradient.shape)
    for rows in (slice(None, cut), slice(cut, None)):
        out[rows] = _tree(gradient[rows].sum(axis=0), weight[rows].sum(axis=0), 1)
    return out


@dataclass
class QualityModel:
    """Cut points and tables by feature, tables by pair of features, and the overall offset."""

    offset: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        """The bin of each value, a column for each feature."""
        columns = [np.searchsorted(c, f, side="right") for c, f in zip(self.cuts, features.T)]
        return np.array(columns, dtype=np.int64).reshape(len(self.cuts), len(features))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1: a table entry for each bin, added up."""
        bins = self.bins(features)
        height = np.full(len(features), self.offset)
        for table, own in zip(self.tables, bins):
            height += table[own]
        for (i, j), table in self.pairs.items():
            height += table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-height))

    def score(self, text: Column) -> Column:
        """Scores of a text column; null texts score as empty ones."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            rows = np.array([measure(t) for t in texts]).reshape(len(texts), len(FEATURES))
            return pd.Series(self.predict(rows))

        return scored(whole_text(text))


def fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost the tables on labelled rows. With one kind of label only, every score is its share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    model.cuts = [np.unique(np.quantile(f, inner)) for f in features.T]
    model.tables = [np.zeros(BINS) for _ in model.cuts]
    bins = model.bins(features)
    height = np.full(len(labels), model.offset)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-height))
        return labels - p, p * (1 - p)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.bincount(at, v, minlength=size) for v in slopes())

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins):
            step = RATE * _tree(*sums(own, BINS))
            table += step
            height += step[own]
    coarse = bins * PAIR_BINS // BINS
    grids = {}
    for i, j in combinations(range(len(bins)), 2):
        at = coarse[i] * PAIR_BINS + coarse[j]
        g, w = sums(at, PAIR_BINS**2)
        grids[i, j] = (float((g**2 / (w + 1)).sum()), at)
    for pair in sorted(grids, key=lambda p: -grids[p][0])[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            at = grids[pair][1]
            g, w = (v.reshape(table.shape) for v in sums(at, PAIR_BINS**2))
            step = RATE * _pair_tree(g, w)
            table += step
            height += step.ravel()[at]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit the model on up to ``MOST_LABELLED`` documents of ``docs`` with a label of 0 or 1."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(measure)

    sample = labelled_sample(docs, labels, label, MOST_LABELLED)
    rows = sample.select(measured("text").alias("features"), "label").toPandas()
    features = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit(features, rows["label"].to_numpy(dtype=float))
