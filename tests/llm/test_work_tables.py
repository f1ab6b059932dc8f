"""What long jobs keep on disk and in memory while they run."""

import os

from pyspark.sql import functions as F

from tokenledger.llm import line_dedup, toxicity
from tokenledger.sources.tables import work_root


def test_finding_repeated_lines_leaves_only_its_result_on_disk(spark):
    """Made-up lines, some a word apart."""
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, line), (2, line.replace("six", "6"))], "doc_id long, text string")
    before = set(os.listdir(work_root(spark)))
    assert line_dedup.repeated_lines(docs).count() == 1
    assert len(set(os.listdir(work_root(spark))) - before) == 1


def test_numbers_of_word_pairs_share_their_upper_bytes(spark):
    """Longest pairs come first, and those of one length differ in six bytes only, which packs well."""
    words = spark.createDataFrame([(["a", "bb", "longest", "cc", "b", "dd"],)], "words array<string>")
    pairs = words.select(F.sort_array(line_dedup._word_pairs(F.col("words")))).first()[0]
    assert [n >> 48 for n in pairs] == [-9, -9, -3, -3, -3]


def test_remembered_words_stay_within_a_worker_s_memory():
    symbols = toxicity._Symbols({})
    for i in range(300_000):
        symbols[f"w{i}"]
    assert len(symbols) < 250_000
