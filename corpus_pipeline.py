"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last returns the place of every piece in the packed sequences. ``run`` writes each
stage's result as Parquet to the shared work folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger.llm import corpus_jobs, line_dedup, packing, simhash_dedup
from tokenledger.sources.tables import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = corpus_jobs.table(spark, data_dir, "labels")
    model = corpus_jobs.toxicity_model(docs, labels)
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; those with no line left go."""
    columns = docs.columns
    kept = line_dedup.drop_repeated_lines(docs)
    kept = kept.where((F.size("dropped_lines") == 0) | (F.trim("text") != ""))
    if "n_chars" in columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    A row repeated under one id is a copy too. Documents without an id stay as they are.
    """
    columns = docs.columns
    groups = simhash_dedup.near_copies(docs, 3, 3)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    docs = docs.join(copies, "doc_id", "left_anti")
    # Only ids that occur again are looked at twice; texts of the others aren't shuffled for it.
    again = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    once = docs.join(again, "doc_id", "left_anti")
    first = docs.join(again.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(first).select(*columns)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the wanted mix of languages uses them; none is left out."""
    copies = corpus_jobs.mix_languages(docs).select(F.col("doc_id").alias("_doc"), "copies")
    times = F.greatest(F.lit(1), F.coalesce("copies", F.lit(1)))
    return (
        docs.join(copies.dropDuplicates(["_doc"]), F.col("doc_id") == F.col("_doc"), "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), times.cast("long"))))
        .select(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(
        docs,
        corpus_jobs.tokenizer_file(),
        corpus_jobs.PACKED_END,
        corpus_jobs.SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = corpus_jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
