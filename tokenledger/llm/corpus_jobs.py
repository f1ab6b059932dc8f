"""Ready-to-run corpus jobs over a folder of tables: ``documents`` and ``labels``.

Every job takes ``(spark, data_dir)`` and reads the whole table. Tokenizer files are looked up in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger.llm import exact_dedup, importance_sampling, lattice_scoring, line_dedup, packing, pattern_packing, quality
from tokenledger.llm import range_coding, simhash_dedup, source_mixing, toxicity
from tokenledger.llm.labelled import labelled_sample
from tokenledger.llm.vector_codes import compress_vectors
from tokenledger.sources.tables import fresh_dir, table_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_END = 2
PACKED_END, SEQUENCE_TOKENS = 0, 2048
WORD_TOKENIZER, PATTERN_END, PATTERN_TOKENS = "word_bpe_49k.json", 2, 4096
#: Wanted shares of words by language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.17, "es": 0.13}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The part of a document, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token file, read it back, and list what it holds."""
    path = fresh_dir(spark, "token-file")
    documents = table(spark, data_dir, "documents")
    range_coding.write_token_file(documents, path, tokenizer_file(), TOKEN_FILE_END)
    return range_coding.read_token_file(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_copies(table(spark, data_dir, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model learned from four fifths of the labels."""
    return toxicity.learn_toxicity(docs, labels.where(fold(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    docs = table(spark, data_dir, "documents")
    model = toxicity_model(docs, table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", (fold(5) == 0).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    docs = table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file(), PACKED_END, SEQUENCE_TOKENS)


def filled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens without padding."""
    docs = table(spark, data_dir, "documents")
    return pattern_packing.pack_documents(
        docs, tokenizer_file(WORD_TOKENIZER), PATTERN_END, PATTERN_TOKENS
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to the benchmark texts."""
    drawn = importance_sampling.resample(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of 16 hex digits for all embeddings."""
    return compress_vectors(table(spark, data_dir, "embeddings"))


def mix_languages(docs: DataFrame) -> DataFrame:
    """How often to use each document for the wanted shares of languages."""
    known = labelled_sample(
        docs, docs.select("doc_id", "lang"), "lang", source_mixing.MOST_LABELLED
    )
    known = known.withColumnRenamed("label", "domain")
    return source_mixing.mix_sources(docs, known, LANGUAGE_SHARES)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate of every document in a mix with the wanted shares of languages."""
    return mix_languages(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near copies it belongs to."""
    return simhash_dedup.near_copies(table(spark, data_dir, "documents"), 3, 3)


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document; a seventh of them is held out."""
    docs = table(spark, data_dir, "documents")
    scored = lattice_scoring.score_texts(docs, fold(7) == 2, tokenizer_file())
    return scored.withColumn("held_out", fold(7) == 2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out."""
    docs = table(spark, data_dir, "documents")
    model = quality.learn_quality(docs, table(spark, data_dir, "labels").where(fold(4) != 2))
    return docs.select(
        "doc_id", (fold(4) == 2).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
