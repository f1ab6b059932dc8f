"""Drawing the documents that look most like a target text collection.

Texts are compared by their words and pairs of neighbouring words, hashed into a fixed number of
buckets. A bucket gains weight by how much more often the target uses it. A document's weight is its
mean gain, and random noise on top of it makes the highest scores a sample in proportion to weight.

Features are found and hashed for a whole column at once: the distinct ones are sorted by length, so
those of equal length form a matrix of bytes, and their CRC-32 values advance column by column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.sources.tables import fresh_dir

BUCKETS = 10_000
#: Gains, weights and noise are whole numbers of this fraction.
SCALE = 1000
#: Texts are looked at in groups of about so many bytes, or one longer text.
BYTES_AT_ONCE = 8_000_000
#: Scores are ranked within bands of this width first, of which there are few.
BAND = 1000

#: Bytes after lower-casing A to Z, and those that belong to words: digits, letters and all of
#: every character beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _crc_table() -> np.ndarray:
    """The CRC-32 of each single byte, without the first and last inversion."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32_column(values: pa.BinaryArray) -> np.ndarray:
    """The unsigned CRC-32 of every value, all values of one length at a time."""
    lengths = pc.binary_length(values).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    by_length = values.take(pa.array(order))
    offsets = np.frombuffer(by_length.buffers()[1], np.int32, len(values) + 1)
    data = np.frombuffer(by_length.buffers()[2] or b"", np.uint8)
    out = np.zeros(len(values), dtype=np.uint32)
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1)).tolist()
    for first, last in zip(edges, edges[1:]):
        rows = data[offsets[first] : offsets[last]].reshape(last - first, -1)
        crc = np.full(last - first, 0xFFFFFFFF, dtype=np.uint32)
        for column in rows.T:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[order[first:last]] = ~crc
    return out


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts, null ones empty, in groups of bounded size."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1).tolist(), len(texts)]
    for first, last in zip(edges, edges[1:]):
        if first < last:
            yield pa.concat_arrays([texts.slice(first, last - first)])


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, ...]]:
    """For a group of texts at a time: the bucket of every feature, each feature's text within the
    group, and the number of words of each text."""
    for group in _groups(texts):
        edges = np.frombuffer(group.buffers()[1], np.int32)[group.offset :][: len(group) + 1]
        data = LOWER[np.frombuffer(group.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]]
        edges = edges.astype(np.int64) - edges[0]
        inside = np.concatenate([[False], IN_WORD[data], [False]])
        first = inside[1:] & ~inside[:-1]
        # A word that reaches the end of a text doesn't go on in the next one.
        borders = edges[1:-1][edges[1:-1] < len(data)]
        first[borders] = inside[borders + 1]
        starts = np.flatnonzero(first)
        text = np.searchsorted(edges, starts, side="right") - 1
        letters = data[inside[1:-1]]
        places = np.cumsum(inside[1:])[starts] - 1
        places = np.append(places, len(letters)).astype(np.int32)
        words = pa.BinaryArray.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)]
        ).dictionary_encode()
        word, known = words.indices.to_numpy().astype(np.int64), words.dictionary

        beside = np.flatnonzero(text[1:] == text[:-1])
        pairs = pa.array(word[beside] * len(known) + word[beside + 1]).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), max(len(known), 1))
        joined = pc.binary_join_element_wise(
            known.take(pa.array(left)), known.take(pa.array(right)), b" "
        )
        bucket = np.concatenate(
            [
                (crc32_column(known) % buckets)[word],
                (crc32_column(joined) % buckets)[pairs.indices.to_numpy()],
            ]
        )
        yield bucket, np.concatenate([text, text[beside]]), np.bincount(text, minlength=len(group))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts (the only column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for bucket, _, _ in feature_buckets(batch.column(0), buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total[used])], names=["bucket", "n"]
        )

    counts = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much the target prefers each bucket: the logarithm of its share against the source's,
    with one more feature counted in every bucket, in whole thousandths rounded down."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    pairs = zip(source.tolist(), target.tolist())
    gains = [math.floor(SCALE * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs]
    return np.array(gains, dtype=np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for bucket, text, n_words in feature_buckets(batch.column(1), len(gains)):
                size = len(n_words)
                n = np.bincount(text, minlength=size)
                order = np.argsort(text, kind="stable")
                sums = np.concatenate([[0], np.cumsum(gains[bucket[order]])])
                ends = np.cumsum(n)
                weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
                columns = [batch.column(0).slice(at, size), *map(pa.array, (n_words, n, weight))]
                yield pa.RecordBatch.from_arrays(
                    columns, names=["doc_id", "n_words", "n_features", "weight"]
                )
                at += size

    schema = "doc_id long, n_words long, n_features long, weight long"
    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, schema)
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-SCALE * F.log(-F.log(drawn)))
    return weighed.withColumn("score", F.col("weight") + noise)


def rank_highest(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``scored`` (a stored table) with the ``rank`` of the drawn documents, null for the others.

    Of those with ``least_words``, ``percent`` in a hundred are drawn, ties by the smaller id.
    Ranks are counted by band, then by score, then within a score, so no task sorts them all.
    """
    long_enough = F.col("n_words") >= least_words
    some = scored.where(long_enough)
    wanted = some.count() * percent // 100
    higher = lambda w: w.orderBy(F.desc("key")).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    band = F.floor(F.col("score") / BAND)
    per_score = some.groupBy(band.alias("band"), F.col("score").alias("key")).count()
    per_band = per_score.groupBy(F.col("band").alias("key")).agg(F.sum("count").alias("n"))
    per_band = per_band.select(
        F.col("key").alias("band"),
        F.coalesce(F.sum("n").over(higher(Window.partitionBy())), zero).alias("in_bands"),
    )
    before = F.coalesce(F.sum("count").over(higher(Window.partitionBy("band"))), zero)
    above = per_score.withColumn("before", before).join(per_band, "band")
    above = above.select(F.col("key"), (F.col("before") + F.col("in_bands")).alias("before"))
    above = above.where(F.col("before") < wanted)
    within = Window.partitionBy("score", "before").orderBy("doc_id", "n_features", "weight")
    ranked = scored.join(above, (F.col("score") == F.col("key")) & long_enough, "left")
    rank = F.col("before") + F.row_number().over(within)
    return ranked.withColumn("rank", F.when(rank <= wanted, rank)).drop("key", "before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Score all ``docs`` (``doc_id``, ``text``) by the texts of ``target`` and rank those drawn.

    Words are runs of digits, letters and characters beyond ASCII; only A to Z are lower-cased. A
    null, empty or wordless text has no features and weight 0. Rows with one id are scored alike.
    An empty table gives no rows, and an empty target only the preference for rare features.
    Other columns are ignored. The scores are stored in the shared work folder before ranking.
    """
    spark = docs.sparkSession
    gains = bucket_gains(
        bucket_counts(docs.select("text"), buckets), bucket_counts(target.select("text"), buckets)
    )
    path = fresh_dir(spark, "importance")
    score_documents(docs, gains, seed).write.parquet(path)
    return rank_highest(spark.read.parquet(path), percent, least_words)
