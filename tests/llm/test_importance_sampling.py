"""Importance resampling against a plain version over made-up texts."""

import hashlib
import math
import re
import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tokenledger.llm.importance_sampling import crc32_column, resample

SCHEMA = "doc_id long, text string, score string, rank int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def plain(docs, target, buckets=10_000):
    place = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [d[1] for d in docs]), (t, target)):
        for text in texts:
            for f in features(text)[0]:
                counts[place(f)] += 1
    S, T = sum(s) + buckets, sum(t) + buckets
    gain = [math.floor(1000 * math.log((b + 1) * S / ((a + 1) * T))) for a, b in zip(s, t)]
    out = []
    for doc_id, text in docs:
        found, words = features(text)
        weight = sum(gain[place(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, weight + noise, words])
    long_enough = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(long_enough[: len(long_enough) // 4], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in out)


def test_scores_and_ranks_equal_a_plain_version(spark):
    odd = [None, "", " .,!", "ÉCOLE École\tecole\0x", "a" * 5000, "One", "end", "one"]
    docs = [(i, t) for i, t in enumerate(odd)]
    docs += [(100 + i, " ".join(f"W{(i * j) % 37}" for j in range(i % 50))) for i in range(200)]
    docs += [(1000 + i, "the same words again " * 8) for i in range(50)]
    target = ["w1 w2 W3", None, "the same, words again"]
    got = resample(
        spark.createDataFrame([(*d, "clash", 0) for d in docs], SCHEMA).repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
    ).select("doc_id", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, got.collect())) == plain(docs, target)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "word " * 30, "", 0)], SCHEMA)
    assert resample(none, some).count() == 0
    assert resample(some, none).count() == 1


@settings(max_examples=50, deadline=None)
@given(st.lists(st.binary(max_size=20)))
def test_checksums_of_a_column(values):
    assert crc32_column(pa.array(values, pa.binary())).tolist() == [zlib.crc32(v) for v in values]
