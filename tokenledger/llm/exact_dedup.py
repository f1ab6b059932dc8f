"""Exact copies of documents, found with a two-pass Bloom filter.

The first pass finds the text hashes that may occur again. In the second, documents whose hash
certainly occurs once pass straight through; only the ids and hashes of the others are shuffled,
never their texts. A text with very many copies is counted before the shuffle, and its rows meet
that one count in a join whose large partitions Spark may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.repeat_filter import mark_repeats, repeat_filter
from tokenledger.llm.texts import ascii_lower, whole_text

#: The same result in DuckDB over a table ``documents``.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``), copies included.

    Texts are equal if they differ in the case of A to Z at most; a null text is an empty one.
    Of equal texts the row with the largest ``doc_id`` is kept (``keep_id``); a row repeated
    under one id counts each time and shares that id's fate. Other columns are ignored.
    """
    hashed = docs.select(
        "doc_id", F.sha2(ascii_lower(whole_text(F.col("text"))), 256).alias("text_sha256")
    ).withColumn("_hash", F.xxhash64("text_sha256"))
    marked = mark_repeats(hashed, "_hash", repeat_filter(hashed, "_hash"), "_again").drop("_hash")
    alone = marked.where(~F.col("_again")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    shared = marked.where("_again").drop("_again")
    groups = shared.groupBy(F.col("text_sha256").alias("_text")).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    joined = shared.join(groups.hint("merge"), F.col("text_sha256") == F.col("_text")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
    return alone.unionByName(joined)
