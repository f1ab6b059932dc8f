"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by rounds of assigning parts to entries and moving entries to their parts'
mean, all in whole numbers, so that results are exact. Equal parts are assigned once. The distinct
parts, sorted, are the leaves of a trie in depth-first order: neighbours share a prefix of
dimensions, and with it the squared distances to all entries summed so far. Each leaf takes the
nearest entry and adds its weight to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger.sources.tables import fresh_dir

#: Components are whole numbers of this fraction.
SCALE = 4096
#: Larger components could overflow a squared distance.
LARGEST = 1 << 15


def entry_distances(leaves: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of sorted parts (one a row) to all entries, by walking their trie.

    A node is a prefix that a run of neighbouring leaves shares. The leaves come in depth-first
    order, so each depth's nodes continue the sums of the nodes above them, once for the run.
    """
    sums = np.zeros((1, len(entries)), dtype=np.int64)
    new = np.zeros(len(leaves), dtype=bool)  # whether a node of this depth begins at a leaf
    new[:1] = True
    for depth in range(leaves.shape[1]):
        above = np.cumsum(new) - 1
        values = leaves[:, depth]
        new = new | np.concatenate([[True], values[1:] != values[:-1]])[: len(new)]
        first = np.flatnonzero(new)
        away = values[first, None] - entries[None, :, depth]
        sums = sums[above[first]] + away * away
    return sums[np.cumsum(new) - 1]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the lower one, and its squared distance."""
    order = np.lexsort(parts.T[::-1])
    distances = entry_distances(parts[order], entries)
    best = distances.argmin(axis=1)
    nearest, distance = np.empty_like(best), np.empty_like(best)
    nearest[order], distance[order] = best, distances[np.arange(len(best)), best]
    return nearest, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector in whole numbers, without unusable vectors."""
    far = F.raise_error(F.lit(f"a vector component lies beyond {LARGEST}"))
    number = lambda x: F.when(F.abs(x) <= LARGEST, F.floor(x * SCALE)).otherwise(far).cast("int")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    values = F.col("embedding").cast("array<double>")
    return vectors.where(values.isNotNull() & ~F.exists(values, odd)).select(
        F.col("vec_id").cast("long"), "label", F.transform(values, number).alias("vector")
    )


def distinct_parts(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Every distinct part by position, sorted within tasks, and in how many vectors it stands."""
    cut = F.transform(
        F.sequence(F.lit(0), F.lit(parts - 1)),
        lambda i: F.slice("vector", i * width + 1, width),
    )
    return (
        vectors.select(F.posexplode(cut).alias("position", "part"))
        .groupBy("position", "part")
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions("position", "part")
    )


def improve(parts: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: the codebooks with every used entry at the mean of its parts, rounded down."""
    width = codebooks.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(codebooks.shape, dtype=np.int64)
        weights = np.zeros(codebooks.shape[:2], dtype=np.int64)
        for batch in batches:
            position, part = batch.column(0).to_numpy(), _matrix(batch.column(1))
            weight = batch.column(2).to_numpy()
            for i in np.unique(position).tolist():
                mine = position == i
                distances = entry_distances(part[mine], codebooks[i])
                nearest = distances.argmin(axis=1)
                np.add.at(weights[i], nearest, weight[mine])
                np.add.at(sums[i], nearest, part[mine] * weight[mine, None])
        i, entry = np.nonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(i),
                pa.array(entry),
                pa.array(weights[i, entry]),
                pa.array(list(sums[i, entry]), pa.list_(pa.int64())),
            ],
            names=["position", "entry", "weight", "sums"],
        )

    found = parts.mapInArrow(assign, "position long, entry long, weight long, sums array<long>")
    totals = found.groupBy("position", "entry").agg(
        F.sum("weight"), *[F.sum(F.get("sums", F.lit(d))) for d in range(width)]
    )
    better = codebooks.copy()
    for i, entry, weight, *total in totals.collect():  # one row for each entry
        better[i, entry] = [t // weight for t in total]
    return better


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, the ``code`` of every vector and its ``error``."""
    width = codebooks.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column(1))
            codes = np.empty((len(whole), len(codebooks)), dtype=np.uint8)
            error = np.zeros(len(whole), dtype=np.int64)
            for i, entries in enumerate(codebooks):
                codes[:, i], distance = nearest_entries(whole[:, i * width : (i + 1) * width], entries)
                error += distance
            text = pa.array([row.tobytes().hex() for row in codes], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), text, pa.array(error)],
                names=["vec_id", "label", "code", "error"],
            )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "vector", "label").mapInArrow(
        encode, f"vec_id long, label {label}, code string, error long"
    )


def _codebooks_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def _first_vectors(vectors: DataFrame, entries: int) -> np.ndarray:
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    return np.array([r[0] for r in first], dtype=np.int64)


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
) -> DataFrame:
    """The code of every usable vector: ``entries`` (256 at most) for each of ``parts`` parts.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors that
    are null or hold null or non-finite components are left out. All others must have one length,
    a multiple of ``parts``. The codebooks start from the vectors with the smallest ids; an entry
    that no part is nearest to stays. Repeated rows count as often as they occur. ``label_error``
    is the error of all vectors with the same label, null included. An empty table gives no rows.
    """
    spark: SparkSession = vectors.sparkSession
    kept_path, parts_path, codes_path = (fresh_dir(spark, f"vector-{x}") for x in ("kept", "parts", "codes"))
    whole_vectors(vectors).write.parquet(kept_path)
    kept = spark.read.parquet(kept_path)
    shortest, longest = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest or (longest or 0) % parts:
        raise ValueError(f"vectors of {shortest} to {longest} components can't be cut into {parts}")
    width = (longest or parts) // parts
    first = _first_vectors(kept, entries).reshape(-1, parts, width)
    codebooks = np.ascontiguousarray(first.transpose(1, 0, 2))
    if len(first):
        distinct_parts(kept, parts, width).write.parquet(parts_path)
        stored = spark.read.parquet(parts_path).select("position", "part", "weight")
        for _ in range(rounds):
            codebooks = improve(stored, codebooks)
    encode_vectors(kept, codebooks).write.parquet(codes_path)
    codes = spark.read.parquet(codes_path)
    per_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(_codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )
