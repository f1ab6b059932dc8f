"""Block-time lookups: from a table of block headers, or through a caller's fetch function.

Each requested block is looked up once. A failed lookup is reported with an error text and
does not stop the run; its block keeps a NULL time until a later run finds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.operators.ingest import block_times_unique

RESULT_SCHEMA = "block_number bigint, block_timestamp bigint, error string"


def requested_blocks(events: DataFrame) -> DataFrame:
    """Distinct blocks of stored rows whose time is NULL."""
    return events.where(F.col("block_timestamp").isNull()).select("block_number").distinct()


def lookup_block_times(requested: DataFrame, headers: DataFrame) -> DataFrame:
    """Times of the requested blocks from a header table; a block it lacks is an error."""
    found = block_times_unique(headers)
    joined = requested.select("block_number").distinct().join(found, "block_number", "left")
    return joined.select(
        "block_number",
        "block_timestamp",
        F.when(
            F.col("block_timestamp").isNull(),
            F.concat(F.lit("block not found: "), F.col("block_number").cast("string")),
        ).alias("error"),
    )


def fetch_block_times(requested: DataFrame, fetch: Callable[[int], int]) -> DataFrame:
    """Times of the requested blocks through ``fetch(block_number) -> unix seconds``.

    ``fetch`` runs in the tasks, one call per block; it must have no side effects, as a
    retried task calls it again. Any exception becomes that block's error text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            times, errors = [], []
            for b in pdf["block_number"].tolist():
                try:
                    times.append(int(fetch(int(b))))
                    errors.append(None)
                except Exception as exc:
                    times.append(None)
                    errors.append(f"lookup of block {b} failed: {type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "block_number": pdf["block_number"].astype("int64"),
                    "block_timestamp": pd.array(times, dtype="Int64"),
                    "error": errors,
                }
            )

    return requested.select("block_number").distinct().mapInPandas(run, RESULT_SCHEMA)


def lookup_summary(results: DataFrame) -> DataFrame:
    """Successes and failures of one lookup run, counted separately."""
    return results.agg(
        F.count_if(F.col("error").isNull()).alias("succeeded"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
    )
