"""Near copies of documents by SimHash, found at the anchor points of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one of
their halves. The code words of a half are those of the (31, 26) Hamming code with any 32nd bit;
every half is within one bit of a code word. So a fingerprint is sent to each code word within two
bits of either half, the covering radius plus one, and two near fingerprints always meet.
Fingerprints are compared only where they meet, in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.components import components
from tokenledger.llm.repeat_filter import mark_repeats, repeat_filter
from tokenledger.llm.texts import ascii_lower, whole_text, with_value, words
from tokenledger.sources.tables import fresh_dir

CODE_LENGTH = 31
#: An anchor with more fingerprints is compared in several tasks.
MOST_TOGETHER = 1024


def shingles(text: Column, length: int) -> Column:
    """All runs of ``length`` words, joined by spaces; a shorter text is one run."""

    def runs(of: Column) -> Column:
        run = lambda i: F.concat_ws(" ", *[F.get(of, i + k) for k in range(length)])
        many = F.transform(F.sequence(F.lit(0), F.size(of) - length), run)
        one = F.when(F.size(of) > 0, F.array(F.array_join(of, " "))).otherwise(
            F.array().cast("array<string>")
        )
        return F.when(F.size(of) >= length, many).otherwise(one)

    return with_value(words(ascii_lower(whole_text(text))), runs)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit SimHash of its text over word shingles.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42), repeated
    shingles counted each time. A text without words has no bit set. Rows repeated under one
    ``doc_id`` count as one text.
    """
    halves = (1 << 32) + 1
    hashed = docs.select(
        "doc_id", F.explode_outer(shingles(F.col("text"), shingle_words)).alias("shingle")
    ).select(
        "doc_id",
        F.when(F.col("shingle").isNotNull(), F.xxhash64("shingle")).alias("h"),
    )
    # One sum counts two bits, 32 apart.
    counts = hashed.groupBy("doc_id").agg(
        F.count("h").alias("n"),
        *[
            F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(halves))).alias(f"c{i}")
            for i in range(32)
        ],
    )
    bits = []
    for i in range(64):
        count = F.shiftrightunsigned(f"c{i % 32}", i // 32 * 32).bitwiseAND(F.lit((1 << 32) - 1))
        value = (1 << i) - (1 << 64 if i == 63 else 0)
        bits.append(F.when(count * 2 > F.col("n"), F.lit(value).cast("long")).otherwise(F.lit(0)))
    return counts.select("doc_id", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("bits"))


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, anchors)``: the code words near each fingerprint, with the half in bit 40."""
    rows, found = [], []
    every = np.arange(len(bits))
    positions = np.arange(1, CODE_LENGTH + 1)
    pairs = [(i, j) for i in positions for j in positions if i < j]
    for half in (0, 1):
        part = (bits >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        # The position of the one bit to change for a code word; 0 in a code word.
        wrong = np.zeros(len(part), dtype=np.int64)
        for i in positions:
            wrong ^= np.where((part >> np.uint64(i - 1)) & np.uint64(1), i, 0)
        flip = np.where(wrong > 0, np.uint64(1) << np.maximum(wrong - 1, 0).astype(np.uint64), 0)
        nearest = part ^ flip.astype(np.uint64)
        near = [(every, nearest), (every, nearest ^ np.uint64(1 << CODE_LENGTH))]
        for i, j in pairs:
            at = np.flatnonzero(wrong == i ^ j)
            near.append((at, part[at] ^ np.uint64((1 << (i - 1)) | (1 << (j - 1)))))
        for at, word in near:
            rows.append(at)
            found.append(word | np.uint64(half << 40))
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


def spanning_links(bits: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints connected by steps of up to ``most_bits``, fewer than
    there are fingerprints."""
    links, left = [], np.arange(len(bits))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = np.bitwise_count(bits[left] ^ bits[reached.pop()]) <= most_bits
            links.extend((int(i), int(first)) for i in left[near])
            reached.extend(left[near])
            left = left[~near]
    return links


def near_links(nodes: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` whose ``bits`` differ in few enough places.

    ``nodes`` is read twice and has each fingerprint once. The number of links stays below the
    number of anchors' rows however many fingerprints are alike.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the covering code finds fingerprints at most 3 bits apart")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column(0).to_numpy(zero_copy_only=False)
            bits = batch.column(1).to_numpy(zero_copy_only=False)
            rows, found = anchors(bits.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(node[rows]), pa.array(bits[rows])],
                names=["anchor", "node", "bits"],
            )

    sent = nodes.select("node", "bits").mapInArrow(send, "anchor long, node long, bits long")
    hashed = sent.withColumn("hash", F.xxhash64("anchor"))
    met = mark_repeats(hashed, "hash", repeat_filter(hashed, "hash"), "again").where("again")
    met = met.select("anchor", "node", "bits")

    # A crowded anchor is cut into parts; each pair of parts is compared by itself.
    crowded = met.groupBy("anchor").count().where(F.col("count") > MOST_TOGETHER)
    crowded = crowded.select(
        "anchor", F.ceil(F.col("count") / MOST_TOGETHER).cast("int").alias("parts")
    )
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    grouped = (
        met.join(crowded, "anchor", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("anchor", "node", "bits", own.alias("own"), other.alias("other"))
        .select(
            F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
            "node",
            "bits",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=np.int64)] * 3

        def links(group: np.ndarray, node: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(group)) + 1
            starts = np.concatenate([[0], cuts]) if len(group) else cuts
            sizes = np.diff(np.append(starts, len(group)))
            bits = bits.view(np.uint64)
            two = starts[sizes == 2]
            two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= most_bits]
            a, b = [node[two]], [node[two + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                found = np.array(
                    spanning_links(bits[start : start + size], most_bits), dtype=np.int64
                ).reshape(-1, 2)
                a.append(node[start + found[:, 0]])
                b.append(node[start + found[:, 1]])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"]
            )

        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            group, node, bits = (np.concatenate(x) for x in zip(kept, new))
            # The last group may go on in the next batch.
            end = int(np.searchsorted(group, group[-1])) if len(group) else 0
            kept = [group[end:], node[end:], bits[end:]]
            yield links(group[:end], node[:end], bits[:end])
        yield links(*kept)

    return (
        grouped.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")
    )


def near_copies(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each document.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included. Documents
    without words link like any others. A null ``doc_id`` gives no row.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    fingerprints(docs.where("doc_id IS NOT NULL"), shingle_words).write.parquet(path)
    stored = spark.read.schema("doc_id long, bits long").parquet(path)
    path = fresh_dir(spark, "fingerprint-nodes")
    stored.groupBy("bits").agg(F.min("doc_id").alias("node")).write.parquet(path)
    nodes = spark.read.schema("bits long, node long").parquet(path)
    found = components(near_links(nodes, most_bits))
    labelled = nodes.join(found, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return stored.join(labelled.hint("merge"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
