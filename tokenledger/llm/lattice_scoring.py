"""Log probability of documents under a subword lattice model learned from the corpus.

A word's probability is its discounted relative frequency plus, for the discounted mass, the
probability of spelling it: the sum over all its segmentations into the pieces of an existing
vocabulary (``lattice``). The vocabulary's scores start from its order and are re-estimated from
every training word. Texts of different languages use different words, so each class of texts has
its own counts and scores, and a document's probability is the sum over the classes.

Word counts stay in Spark tables that grow with the corpus. Only the most frequent words, whose
number is fixed, are broadcast; the others meet the documents in a join, where no word is hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.lattice import OTHER_CHARACTERS, Lattice, vocabulary_pieces
from tokenledger.llm.texts import ascii_lower, whole_text, words
from tokenledger.sources.tables import fresh_dir

MOST_CLASSES = 7
FREQUENT_WORDS = 1 << 16
DISCOUNT = 0.75
ROUNDS = 2


def _tokens(docs: DataFrame, *columns: str) -> DataFrame:
    text = words(ascii_lower(whole_text(F.col("text"))))
    return docs.select(*columns, F.explode(text).alias("word"))


def _estimate(table: DataFrame, pieces: list[str], scores: np.ndarray) -> np.ndarray:
    """The pieces' scores after one round of expectation maximization over the word counts."""
    classes, width = scores.shape

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(pieces, scores), np.zeros(scores.shape)
        for batch in batches:
            counts = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
            total += lattice.expected(batch.column(0).to_pylist(), counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total.ravel()[used])], names=["at", "times"]
        )

    counts = table.select("word", *[f"c{k}" for k in range(classes)])
    # As many rows as there are pieces and classes, however large the corpus is.
    rows = counts.mapInArrow(expect, "at long, times double").groupBy("at").agg(F.sum("times"))
    used = np.full(classes * width, 1e-3)
    for at, times in rows.collect():
        used[at] += times
    used = used.reshape(classes, width)
    new = np.log(used / used.sum(axis=1, keepdims=True))
    new[:, -2] -= math.log(OTHER_CHARACTERS)
    return new


def score_texts(docs: DataFrame, held_out: Column, vocabulary_file: str) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``, ``lang``), learning from the others.

    Rows where ``held_out`` is true are never learned from. A text is its words, A to Z in lower
    case, and one end. The result has ``held_out``, ``n_tokens`` and ``n_known`` (tokens, and
    those seen in training), ``train_tokens``, ``base_score`` (log10 probability with word counts
    plus one) and ``score`` (log10 probability of the text under the lattice model). A null text is
    empty. Rows repeated under one ``doc_id`` are scored as one text, and those without are left out.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), held_out.alias("held_out")
    )
    training = docs.where(~F.col("held_out"))
    sizes = training.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    top = [(r["lang"], r["count"]) for r in sizes.limit(MOST_CLASSES).collect()]
    documents = training.count()
    ends = [n for _, n in top] + [documents - sum(n for _, n in top)]
    if ends[-1] == 0 and top:
        ends.pop()
    classes = len(ends)
    kind = F.lit(len(top))
    for k, (lang, _) in enumerate(top):
        kind = F.when(F.col("lang") == lang, k).otherwise(kind)

    path = fresh_dir(spark, "word-counts")
    _tokens(docs.withColumn("kind", F.when(~F.col("held_out"), kind)), "kind").groupBy("word").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"c{k}") for k in range(classes)]
    ).write.parquet(path)
    table = spark.read.parquet(path)
    each = [f"c{k}" for k in range(classes)]
    seen = sum((F.col(c) for c in each), F.lit(0))
    totals = table.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in each],
        *[F.count(F.when(F.col(c) > 0, 1)) for c in each],
        F.count(F.when(seen > 0, 1)),
    ).first()
    tokens = np.array(totals[:classes], dtype=float) + ends
    types = np.array(totals[classes : 2 * classes], dtype=float) + 1
    all_tokens, all_types = int(tokens.sum()), totals[-1] + int(documents > 0)

    pieces, start = vocabulary_pieces(vocabulary_file)
    scores = np.append(start + math.log(0.7), [math.log(1e-3 / OTHER_CHARACTERS), math.log(0.299)])
    scores = np.tile(scores, (classes, 1))
    for _ in range(ROUNDS):
        scores = _estimate(table, pieces, scores)

    base = lambda count: math.log10((count + 1) / (all_tokens + all_types + 1))
    spelled = DISCOUNT * types + 1

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, scores)
        for batch in batches:
            counts = np.stack([c.to_numpy() for c in batch.columns[2:]], axis=1)
            # Added as logarithms, since a long word's spelling is too unlikely for a plain number.
            spelling = np.log(spelled) + lattice.marginals(batch.column(1).to_pylist())
            seen_mass = np.full(counts.shape, -np.inf)
            np.log(counts - DISCOUNT, out=seen_mass, where=counts > 0)
            total = counts.sum(axis=1)
            worth = (np.logaddexp(seen_mass, spelling) - np.log(tokens + 1)) / math.log(10)
            lowest = np.log10((total + 1) / (all_tokens + all_types + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total), pa.array(lowest), *map(pa.array, worth.T)],
                names=["hash", "total", "base", *names],
            )

    names = [f"w{k}" for k in range(classes)]
    path = fresh_dir(spark, "word-scores")
    table.select(F.xxhash64("word").alias("hash"), "word", *each).mapInArrow(
        value, "hash long, total long, base double, " + ", ".join(f"{n} double" for n in names)
    ).write.parquet(path)
    worth = spark.read.parquet(path)

    frequent = worth.orderBy(F.desc("total"), "hash").limit(FREQUENT_WORDS)
    frequent = F.broadcast(frequent.withColumn("is_frequent", F.lit(True)))
    hashed = _tokens(docs, "doc_id").select("doc_id", F.xxhash64("word").alias("hash"))
    joined = hashed.join(frequent, "hash", "left")
    rare = joined.where("is_frequent IS NULL").select("doc_id", "hash").join(worth.hint("merge"), "hash")
    sums = [
        F.count(F.lit(1)).alias("n_tokens"),
        F.count(F.when(F.col("total") > 0, 1)).alias("n_known"),
        *[F.sum(c).alias(c) for c in ("base", *names)],
    ]
    parts = joined.where("is_frequent").groupBy("doc_id").agg(*sums)
    parts = parts.unionByName(rare.groupBy("doc_id").agg(*sums))
    # Every document has one end; a text without words has nothing else.
    end = [F.lit(1).cast("long").alias("n_tokens"), F.lit(int(documents > 0)).cast("long").alias("n_known")]
    end.append(F.lit(base(documents)).alias("base"))
    for k in range(classes):
        likely = max(ends[k] - DISCOUNT, 1e-3) / (tokens[k] + 1) * (ends[k] + 1) / (documents + classes)
        end.append(F.lit(math.log10(likely)).alias(names[k]))
    parts = parts.unionByName(docs.select("doc_id").distinct().select("doc_id", *end))
    summed = parts.groupBy("doc_id").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", *names)]
    )
    most = F.greatest(*names) if classes > 1 else F.col(names[0])
    mixed = sum((F.pow(F.lit(10.0), F.col(n) - most) for n in names), F.lit(0.0))
    return summed.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (most + F.log10(mixed)).alias("score"),
    )
