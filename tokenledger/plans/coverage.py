"""Which blocks have been fetched: merged block intervals, kept in the store for each event kind.

The highest stored block doesn't tell whether a range below it was ever fetched. Intervals do, and
as neighbours are merged, there are few of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger.schemas import CHUNK_SIZE

Spans = list[list[int]]


def merged(spans: Iterable[Iterable[int]]) -> Spans:
    """The same blocks as inclusive intervals in rising order that neither meet nor overlap."""
    out: Spans = []
    for first, last in sorted(map(list, spans)):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        elif first <= last:
            out.append([first, last])
    return out


def without(spans: Iterable[Iterable[int]], taken: Iterable[Iterable[int]]) -> Spans:
    """The blocks of ``spans`` that are not in ``taken``."""
    out: Spans = []
    taken = merged(taken)
    for first, last in merged(spans):
        for a, b in taken:
            if a > last:
                break
            if b >= first:
                if a > first:
                    out.append([first, a - 1])
                first = b + 1
        if first <= last:
            out.append([first, last])
    return out


def fetch_ranges(
    spark: SparkSession, wanted: dict[str, Spans], chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """``wanted`` blocks by kind as ranges of at most ``chunk_size`` blocks."""
    rows = [(kind, a, b) for kind, spans in wanted.items() for a, b in spans]
    spans = spark.createDataFrame(rows, "event_type string, first_block long, last_block long")
    starts = F.sequence("first_block", "last_block", F.lit(chunk_size).cast("long"))
    return spans.withColumn("range_start", F.explode(starts)).select(
        "event_type",
        "range_start",
        F.least(F.col("range_start") + chunk_size - 1, "last_block").alias("range_end"),
    )
