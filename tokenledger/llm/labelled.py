"""Bounded samples of labelled documents, from which small models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, chosen by a hash of the id.

    Only their ids are broadcast, so ``docs`` is scanned once and not shuffled. Rows without a
    label don't count; of several labels of one document the largest holds.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col("doc_id").alias("_doc")).agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("_doc"), "_doc").limit(most)
    return docs.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("_doc")
    ).select("text", "label")
