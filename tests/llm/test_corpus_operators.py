"""Corpus operators against worked or brute-force results, with null, empty and repeated texts."""

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tokenledger.llm import exact_dedup, line_dedup, packing, simhash_dedup
from tokenledger.llm.lattice import Lattice
from tokenledger.llm.toxicity import ToxicityModel

LINE = "one two three four five six seven eight nine ten"


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")


def test_exact_copies_equal_sql(spark):
    docs = table(spark, ["A b", "a B", None, "", "É", "é", "x"])
    got = exact_dedup.exact_copies(docs)
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    expected = con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_lines_one_word_apart_go(spark):
    texts = [
        f"{LINE}\nshort line",
        LINE.replace("five", "FIVE") + "\nshort line\nown words",
        LINE.replace("four ", ""),
        f"zero {LINE.replace('ten', 'TEN')}",
        None,
        "",
    ]
    rows = line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["dropped_lines"] for r in rows] == [[], [0, 1], [0], [], [], []]
    assert [r["text"] for r in rows] == [texts[0], "own words", "", texts[3], None, ""]


def test_any_white_space_separates_the_words_of_a_line(spark):
    spaced = LINE.replace("two ", "two  ").replace("six ", "six\t \r") + " "
    rows = line_dedup.repeated_lines(table(spark, [LINE, spaced, f"\t{LINE} eleven", "\t", " "])).collect()
    assert {(r["doc_id"], r["keep_doc_id"], r["exact"]) for r in rows} == {(2, 1, False), (3, 1, False)}


def test_long_lines_allow_a_change_for_each_eight_words(spark):
    line = [f"w{i}" for i in range(40)]
    moved = ["new", *line[:9], *line[10:20], "other", *line[21:30], "more", *line[30:39], "last"]
    far = [w.upper() if i % 6 == 0 else w for i, w in enumerate(line)]
    short = [w.upper() if i in (3, 9) else w for i, w in enumerate(line[:16])]
    texts = [" ".join(x) for x in (line, moved, far, line[:16], short, line[:15], short[:15])]
    rows = line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["dropped_lines"] for r in rows] == [[], [0], [], [], [0], [0], [0]]


def test_lines_around_a_common_passage_are_matched_by_their_own_words(spark):
    passage = " ".join(f"passage{i}" for i in range(20))
    own = [" ".join(f"own{i}x{j}" for j in range(20)) for i in range(30)]
    texts = [f"{x} {passage}" for x in own] + [f"{own[7]} {passage}".replace("x3 ", " ").replace("x9 ", " ")]
    rows = line_dedup.repeated_lines(table(spark, texts)).collect()
    assert [(r["doc_id"], r["keep_doc_id"], r["exact"]) for r in rows] == [(31, 8, False)]


def test_lines_with_a_passage_in_common_but_too_many_own_words_never_meet(spark):
    passage = [f"passage{i}" for i in range(80)]
    texts = [(f"{i}", [f"own{i}x{j}" for j in range(20)] + passage) for i in range(300)]
    lines = spark.createDataFrame(texts, "place string, words array<string>")
    keys = line_dedup._rarest_words(lines)
    assert keys.count() == 0


def test_repeated_lines_equal_a_comparison_of_all_pairs(spark):
    """Made-up lines: copies of a few, with words replaced, added and removed."""
    rng = np.random.default_rng(5)
    vocabulary = [f"{'abcdefgh'[i % 8] * (i % 7 + 1)}{i}" for i in range(300)]
    originals = [list(rng.choice(vocabulary, n)) for n in rng.integers(6, 60, 12)]
    texts = []
    for _ in range(150):
        line = list(originals[rng.integers(12)])
        for _ in range(rng.integers(0, len(line) // 6 + 2)):
            at, word = rng.integers(len(line)), str(rng.choice(vocabulary))
            line[at : at + rng.integers(0, 2)] = [word] * rng.integers(0, 2)
            line = line or ["x"]
        texts.append(line)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    expected = {
        i + 1
        for i, a in enumerate(texts)
        if any(distance(a, b) <= min(len(a), len(b)) // 8 for b in texts[:i])
    }
    found = line_dedup.repeated_lines(table(spark, [" ".join(x) for x in texts])).collect()
    assert {r["doc_id"] for r in found} == expected
    assert all(
        distance(texts[r["doc_id"] - 1], texts[r["keep_doc_id"] - 1]) <= len(texts[r["doc_id"] - 1]) // 8
        for r in found
    )


def test_texts_under_one_id_keep_their_own_lines(spark):
    rows = [(1, "a\nb", "x"), (1, "c\na", "y"), (1, "c\na", "y"), (None, "d\ne", "z"), (2, "e\nf", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _doc string")
    docs = docs.withColumns({"of": F.lit(1), "cuts": F.lit(2), "version": F.lit(3), "row": F.lit(4)})
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "dropped_lines"]
    lines = {line for r in got.collect() for line in r["text"].split("\n")}
    assert lines >= set("abcdef") and got.count() == len(rows)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_anchors_join_all_fingerprints_three_bits_apart(spark):
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2**63, 2000, dtype=np.uint64)
    near = bits.copy()
    for i in range(len(near)):
        for bit in rng.choice(64, 3, replace=False):
            near[i] ^= np.uint64(1 << int(bit))
    met = [set(zip(*(x.tolist() for x in simhash_dedup.anchors(b)))) for b in (bits, near)]
    assert len({row for row, _ in met[0] & met[1]}) == len(bits)


def test_copies_share_a_component(spark):
    docs = table(spark, ["a b c d", "A b c d", None, "  ", "something else entirely"])
    got = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_copies(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}


def test_packing_has_no_gaps_and_no_overlaps():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 500)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = packing.plan_packing(histogram, 100)
    placed, spans = {}, {}
    for length, _, count, sequence, offset in plan.slots:
        placed[length] = placed.get(length, 0) + count
        for i in range(count):
            spans.setdefault(sequence + i, []).append((offset, length))
    assert placed == histogram
    for parts in spans.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert plan.sequences <= -(-int(lengths.sum()) // 100) * 1.03 + 1


def test_lattice_sums_all_segmentations():
    # a, b, ab, then another character and the end of a word.
    p = np.array([0.2, 0.1, 0.3, 0.05, 0.35])
    lattice = Lattice(["a", "b", "ab"], np.log(p)[None])
    got = np.exp(lattice.marginals(["ab", "aab", "z"]))[:, 0]
    ab = 0.2 * 0.1 + 0.3
    assert np.allclose(got, [ab * 0.35, 0.2 * ab * 0.35, 0.05 * 0.35])


def test_lattice_uses_long_pieces():
    p = np.array([0.1, 0.5, 0.05, 0.35])
    lattice = Lattice(["a", "international"], np.log(p)[None])
    got = np.exp(lattice.marginals(["internationala"]))[0, 0]
    assert np.isclose(got, (0.5 + 0.1**2 * 0.05**11) * 0.1 * 0.35)
    used = lattice.expected(["internationala"], np.array([[2.0]]))[0]
    assert np.allclose(used, [2, 2, 0, 2])


def test_threats_count_before_and_after_their_target():
    # Threats made up for the test.
    texts = ["I will kill you", "kill yourself", "you I will kill", "I never kill you", "kill time. You"]
    assert np.allclose(ToxicityModel({}).clause_sums(pd.Series(texts)), [3, 3, 3, 0.6, 0])


def test_insults_count_after_a_mark_without_space():
    # Insults made up for the test.
    texts = [f"Shut up{mark}idiot" for mark in ".!?;"] + ["Shut up"]
    assert ToxicityModel({"=idiot": 2.0}).clause_sums(pd.Series(texts)).tolist() == [2, 2, 2, 2, 0]
