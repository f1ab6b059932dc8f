"""Document rates that bring a corpus to target weights by domain.

A small classifier, fitted on a labelled table, gives each document a probability for each
domain. A document may so belong to several domains in part. Rates say how often a document is
used; they are fitted by projected gradient steps on the least squares between each domain's
expected tokens and its target, over all documents and never below zero. A step needs only one sum
for each domain from Spark, and a document's rate follows from its probabilities and the past
sums.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.sources.tables import fresh_dir

#: At most so many labelled documents are read to learn from.
MOST_LABELLED = 4_000
WIDTH = 512
MOST_STEPS = 50


def features(texts: list[str | None]) -> np.ndarray:
    """Shares of hashed pairs of neighbouring bytes, a row for each text."""
    out = np.zeros((len(texts), WIDTH), dtype=np.float32)
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
        if len(data) > 1:
            pairs = (data[:-1].astype(np.uint16) * 167 + data[1:]) % WIDTH
            out[i] = np.sqrt(np.bincount(pairs, minlength=WIDTH) / len(pairs))
    return out


def fit_domains(rows: np.ndarray, domain: np.ndarray, domains: int) -> np.ndarray:
    """Softmax weights, the last row the offsets, after plain gradient steps."""
    x = np.concatenate([rows, np.ones((len(rows), 1), dtype=np.float32)], axis=1)
    target = np.eye(domains, dtype=np.float32)[domain]
    weights = np.zeros((x.shape[1], domains), dtype=np.float32)
    for _ in range(200):
        weights -= x.T @ (softmax(x @ weights) - target) * (2.0 / max(1, len(x)))
        weights[:-1] *= 0.9999
    return weights


def softmax(height: np.ndarray) -> np.ndarray:
    e = np.exp(height - height.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def rates(posterior: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after the given gradient steps, from 1 each, never below zero."""
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(0, rate - posterior @ step)
    return rate


def mix_sources(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], tokens: float | None = None
) -> DataFrame:
    """The rate of each document of ``docs`` (``doc_id``, ``text``), and how often to use it.

    ``labelled`` has ``text`` and ``domain``; ``targets`` has the wanted share of each domain.
    ``tokens`` is the wanted total in words; by default it is the least at which no domain has
    to shrink. Returns ``doc_id``, ``n_tokens``, ``posteriors`` (by domain), ``rate`` and
    ``copies``: the rate's whole part, and one more for the matching share of documents, chosen by
    a checksum of the id. Documents without words have a rate too but no tokens. Rows repeated
    under one id get the same number of copies each.
    """
    spark, names = docs.sparkSession, sorted(targets)
    known = labelled.where(F.col("domain").isin(names)).orderBy(F.xxhash64("text")).limit(MOST_LABELLED)
    examples = known.select("text", "domain").toPandas()
    weights = fit_domains(
        features(examples["text"].tolist()),
        examples["domain"].map({name: k for k, name in enumerate(names)}).to_numpy(dtype=int),
        len(names),
    )

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = softmax(features(texts) @ weights[:-1] + weights[-1]).astype(float)
            counts = np.array([len((t or "").split()) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), *map(pa.array, found.T)],
                names=["doc_id", "n_tokens", *columns],
            )

    columns = [f"p{k}" for k in range(len(names))]
    schema = "doc_id long, n_tokens long, " + ", ".join(f"{c} double" for c in columns)
    path = fresh_dir(spark, "posteriors")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(classify, schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    def expected(steps: list[np.ndarray]) -> np.ndarray:
        """Expected tokens by domain at the rates after ``steps``."""

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(len(names))
            for batch in batches:
                posterior = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
                found += (rates(posterior, steps) * batch.column(0).to_numpy()) @ posterior
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in found], names=columns)

        sums = stored.select("n_tokens", *columns).mapInArrow(
            total, ", ".join(f"{c} double" for c in columns)
        )
        return np.array([x or 0.0 for x in sums.agg(*[F.sum(c) for c in columns]).first()])

    steps: list[np.ndarray] = []
    share = np.array([targets[name] for name in names]) / sum(targets.values())
    now = present = np.maximum(expected(steps), 1e-9)
    wanted = share * (tokens if tokens is not None else (present / np.maximum(share, 1e-9)).max())
    while len(steps) < MOST_STEPS and np.abs(now - wanted).max() > 1e-3 * wanted.sum():
        # Scaled by the domain's size, a step of one never overshoots.
        steps.append((now - wanted) / present)
        now = expected(steps)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posterior = np.stack([c.to_numpy() for c in batch.columns[2:]], axis=1)
            rate = rates(posterior, steps)
            chance = np.array([zlib.crc32(str(i).encode()) / 2**32 for i in batch.column(0).to_pylist()])
            copies = np.floor(rate).astype(np.int64) + (chance < rate % 1)
            by_name = [dict(zip(names, row)) for row in posterior.tolist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([list(p.items()) for p in by_name], pa.map_(pa.string(), pa.float64())),
                    pa.array(rate),
                    pa.array(copies),
                ],
                names=["doc_id", "n_tokens", "posteriors", "rate", "copies"],
            )

    return stored.mapInArrow(
        rated,
        "doc_id long, n_tokens long, posteriors map<string,double>, rate double, copies long",
    )
