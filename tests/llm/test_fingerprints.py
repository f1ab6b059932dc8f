"""Fingerprints against plain Python, and held-out labels. All texts but the labelled are made up."""

import os
import random
import re
import string

import xxhash
from pyspark.sql import functions as F

from tokenledger.llm import corpus_jobs, multiset_hash, simhash_dedup


def simhash(text):
    lower = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["Žluť", "ÉT É", "ABC"]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "a\x0bb\x1fc d"]
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([5, 60, 400]))
        for _ in range(rng.choice([1, 3, 6])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
    rng.shuffle(texts)
    bits = [simhash(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bits[a] ^ bits[b]).bit_count() <= 3:
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, doc_id long")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_copies(docs).collect()}
    assert got == {i: (f"{bits[i]:016x}", component[i]) for i in range(len(texts))}
    assert len(set(bits)) > len(set(component)) > 40
    assert simhash_dedup.near_copies(docs.where("false")).count() == 0


def test_paragraphs_can_be_added_and_removed_in_any_order(spark):
    rng = random.Random(4)
    paragraphs = [" ".join(f"w{rng.randrange(50)}," for _ in range(40)) for _ in range(9)]
    some, others = paragraphs[:4] + paragraphs[:1], paragraphs[4:]
    texts = {
        "some": some, "others": others, "all": some + others, "mixed": rng.sample(some + others, 10)
    }
    docs = spark.createDataFrame([(k, "\n".join(v)) for k, v in texts.items()], "name string, text string")
    vectors = multiset_hash.fingerprints(docs, ["name"]).groupBy().pivot("name", list(texts)).agg(
        F.first("vector")
    )
    row = vectors.select(
        "*",
        multiset_hash.combine(F.col("some"), F.col("others")).alias("sum"),
        multiset_hash.remove(F.col("mixed"), F.col("others")).alias("rest"),
        multiset_hash.remove(F.col("all"), F.col("mixed")).alias("nothing"),
    ).first()
    assert row["all"] == row.mixed == row.sum != row.some
    assert row.rest == row.some
    assert set(row.nothing) == {0}


def test_likeness_is_near_the_share_of_common_clauses(spark):
    rows = []
    for common in (0, 50, 100, 150, 190, 200):
        clauses = [f"clause {common} {i}" for i in range(400 - common)]
        rows.append((common / 200, ". ".join(clauses[:200]), ". ".join(clauses[-200:])))
    pairs = spark.createDataFrame(rows, "share double, text string, other string")
    got = multiset_hash.compare_versions(pairs, ["share"], "text", {"other": "other"}).collect()
    assert len(got) == len(rows)
    for r in got:
        # The estimate comes from 120 sums, so its error is about an eighth of what differs.
        assert abs(r.near_other - r.share) <= 0.5 * (1 - r.share), r


def test_held_out_labels_are_met(spark, data_dir_root):
    # The smaller tables have about 25 toxic documents to learn from, too few for this.
    folder = os.path.join(data_dir_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    for scores, label in (corpus_jobs.quality_scores, "quality"), (corpus_jobs.toxicity_scores, "toxic"):
        known = scores(spark, folder).where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id")
        pairs = [(r.predicted, r[label]) for r in known.select("predicted", label).collect()]
        right = sum(p == l for p, l in pairs) / len(pairs)
        found = [p for p, l in pairs if l == 1]
        assert right >= 0.95 and sum(found) >= 0.85 * len(found) > 0, (label, right, sum(found), len(found))
