"""Ingest: resume points, fetch ranges, deduplicating appends, ids, constraint checks, times.

A log's natural key is (event_type, transaction hash as lower-case hex without ``0x``,
log_index). A key already stored is never overwritten, even when the incoming payload
differs; a key repeated in a batch is taken once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkValueError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenledger.functions.columns import hash_key, is_json_object
from tokenledger.operators.relational import latest_per_key
from tokenledger.schemas import CHUNK_SIZE, STORED_KINDS
from tokenledger.sources.tables import materialize

KEY = ("event_type", "_tx_key", "log_index")

# Blocks per group when numbering rows in chain order; groups of the chain's span are few.
ID_BLOCK_GROUP = 10_000


def _kinds(spark: SparkSession, kinds: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(k,) for k in kinds], "event_type string")


def resume_points(
    events: DataFrame, start_block: int, kinds: Sequence[str] = STORED_KINDS
) -> DataFrame:
    """Next block to fetch per kind: highest stored block plus one, else ``start_block``."""
    wanted = _kinds(events.sparkSession, kinds).withColumn("block_number", F.lit(None).cast("long"))
    stored = events.where(F.col("event_type").isin(list(kinds))).select(
        "event_type", "block_number"
    )
    return wanted.unionByName(stored).groupBy("event_type").agg(
        F.coalesce(F.max("block_number") + 1, F.lit(start_block).cast("long")).alias("next_block")
    )


def block_ranges(cursors: DataFrame, head: int, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Inclusive, non-overlapping ranges of at most ``chunk_size`` blocks from each cursor to ``head``.

    A cursor above the head gives no range (``sequence`` would fail on it, so it is filtered
    first).
    """
    pending = cursors.where(F.col("next_block") <= F.lit(head))
    starts = pending.select(
        "event_type",
        F.explode(F.sequence("next_block", F.lit(head).cast("long"), F.lit(chunk_size).cast("long"))).alias(
            "range_start"
        ),
    )
    return starts.select(
        "event_type",
        "range_start",
        F.least(F.col("range_start") + F.lit(chunk_size - 1), F.lit(head)).cast("long").alias("range_end"),
    )


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("_tx_key", hash_key("transaction_hash"))


def new_events(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming normalized rows whose key is not stored yet, each key once.

    Keys already stored are found with a semi join of the stored keys against the (smaller)
    batch, so the stored log is scanned but never shuffled whole when the batch is small;
    the batch is then anti-joined with those few matches. The key holds the event kind, so
    only stored rows of the kinds in the batch are read: that short list (the contract's
    event kinds) is taken from the checkpointed batch and pushed into the Parquet scan.
    """
    batch = materialize(
        latest_per_key(
            _keyed(incoming), list(KEY), [F.col("block_number"), F.col("block_hash"), F.col("args")]
        )
    )
    batch_keys = batch.select(*KEY)
    kinds = [r[0] for r in batch.select("event_type").distinct().collect()]
    if not kinds:
        return batch.select(*incoming.columns)
    known = [k for k in kinds if k is not None]
    in_kinds = F.col("event_type").isin(known) if known else F.lit(False)
    if len(known) < len(kinds):
        in_kinds = in_kinds | F.col("event_type").isNull()
    stored_keys = _keyed(stored.where(in_kinds)).select(*KEY)
    seen = stored_keys.join(batch_keys, list(KEY), "left_semi").distinct()
    return batch.join(seen, list(KEY), "left_anti").select(*incoming.columns)


def assign_event_ids(new: DataFrame, stored: DataFrame) -> DataFrame:
    """``id`` = largest stored id + position in (block_number, log_index, event_type) order.

    Positions are counted without a global sort: rows per block, block-group totals (the
    chain's span gives a bounded number of groups, plus one leading row carrying the stored
    maximum), a prefix sum over groups, a prefix sum over blocks within each group, and a
    row number within each block.
    """
    rows = materialize(_keyed(new))
    per_block = rows.groupBy("block_number").agg(F.count(F.lit(1)).alias("_n"))
    per_block = per_block.withColumn("_g", F.floor(F.col("block_number") / ID_BLOCK_GROUP).cast("long"))
    groups = per_block.groupBy("_g").agg(F.sum("_n").alias("_gn"))
    base = stored.agg(F.coalesce(F.max("id"), F.lit(0).cast("long")).alias("_gn")).select(
        F.lit(None).cast("long").alias("_g"), "_gn"
    )
    # Group totals in chain order, led by the stored maximum: a bounded table.
    w_groups = Window.orderBy(F.col("_g").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    group_before = groups.unionByName(base).select(
        "_g", F.coalesce(F.sum("_gn").over(w_groups), F.lit(0).cast("long")).alias("_gb")
    ).where(F.col("_g").isNotNull())
    w_blocks = Window.partitionBy("_g").orderBy("block_number").rowsBetween(Window.unboundedPreceding, -1)
    block_before = per_block.join(group_before, "_g").select(
        "block_number",
        (F.col("_gb") + F.coalesce(F.sum("_n").over(w_blocks), F.lit(0).cast("long"))).alias("_bb"),
    )
    w_in_block = Window.partitionBy("block_number").orderBy("log_index", "event_type", "_tx_key")
    return (
        rows.withColumn("_pos", F.row_number().over(w_in_block))
        .join(block_before, "block_number")
        .withColumn("id", (F.col("_bb") + F.col("_pos")).cast("long"))
        .drop("_pos", "_bb", "_tx_key")
    )


# Column limits of the stored log.
MAX_LENGTHS = {"event_type": 50, "transaction_hash": 66, "block_hash": 66, "address": 42}
REQUIRED = (
    "id",
    "event_type",
    "args",
    "log_index",
    "transaction_index",
    "transaction_hash",
    "address",
    "block_hash",
    "block_number",
)


def row_reasons(df: DataFrame) -> list:
    """Per-row rule checks, in check order: null_column, too_long, bad_json (NULL if kept)."""
    null_column = F.greatest(*[F.col(c).isNull() for c in REQUIRED])
    too_long = F.greatest(*[F.length(c) > F.lit(n) for c, n in MAX_LENGTHS.items()])
    bad_json = ~is_json_object("args")
    return [
        F.when(null_column, F.lit("null_column")),
        F.when(F.coalesce(too_long, F.lit(False)), F.lit("too_long")),
        F.when(F.coalesce(bad_json, F.lit(True)), F.lit("bad_json")),
    ]


def violations(events: DataFrame) -> DataFrame:
    """Every row with ``reasons``: the broken rules in check order, empty when none.

    ``duplicate_key`` marks every copy of a key but the lowest-id one.
    """
    k = _keyed(events)
    w = Window.partitionBy("event_type", "log_index", "_tx_key").orderBy("id")
    duplicate = F.when(F.row_number().over(w) > 1, F.lit("duplicate_key"))
    reasons = F.array(*row_reasons(k), duplicate)
    return k.withColumn("reasons", F.filter(reasons, lambda x: x.isNotNull())).drop("_tx_key")


def require_valid(batch: DataFrame) -> None:
    """Raise PySparkValueError if a row of an incoming batch breaks a per-row rule of the log."""
    rows = batch.select(*[c for c in batch.columns if c != "id"], F.lit(0).cast("long").alias("id"))
    reasons = F.array_compact(F.array(*row_reasons(rows)))
    # An aggregate, not a filter: a filter would repeat the arguments' whole computation.
    broken = rows.agg(F.max(F.array_join(reasons, ","))).first()[0]
    if broken:
        raise PySparkValueError(f"row breaks the event log's rules: {broken}")


def guarded(rows: DataFrame) -> DataFrame:
    """``rows`` unchanged, except that a row breaking a per-row rule fails the job.

    The check is folded into the ``id`` column, so it runs inside the write itself.
    """
    reasons = F.filter(F.array(*row_reasons(rows)), lambda x: x.isNotNull())
    bad = F.raise_error(
        F.concat(F.lit("row breaks the event log's rules: "), F.array_join(reasons, ","))
    )
    return rows.withColumn("id", F.when(F.size(reasons) > 0, bad).otherwise(F.col("id")))


def validate_events(events: DataFrame) -> DataFrame:
    """Stored rows that break a constraint of the log, with every broken rule named."""
    return violations(events).where(F.size("reasons") > 0).select("id", "reasons")


def block_hash_conflicts(events: DataFrame) -> DataFrame:
    """Blocks whose stored logs carry more than one block hash (lower-case, without ``0x``)."""
    return (
        events.groupBy("block_number")
        .agg(
            F.count_distinct(hash_key("block_hash")).alias("n_hashes"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_hashes") > 1)
    )


def block_times_unique(block_times: DataFrame) -> DataFrame:
    """Looked-up block times, one row per block."""
    return block_times.groupBy("block_number").agg(F.max("block_timestamp").alias("block_timestamp"))


def missing_timestamp_blocks(events: DataFrame, block_times: DataFrame) -> DataFrame:
    """Blocks with a stored row lacking a time and no looked-up header."""
    lacking = events.where(F.col("block_timestamp").isNull()).select("block_number").distinct()
    return lacking.join(block_times.select("block_number"), "block_number", "left_anti")


def backfill_timestamps(events: DataFrame, block_times: DataFrame) -> DataFrame:
    """Every stored row with its block's time: the stored value, else the looked-up one."""
    times = block_times_unique(block_times).withColumnRenamed("block_timestamp", "_looked")
    return events.join(times, "block_number", "left").select(
        *[
            F.coalesce("block_timestamp", "_looked").alias("block_timestamp")
            if c == "block_timestamp"
            else F.col(c)
            for c in events.columns
        ]
    )


def ingest_report(
    incoming: DataFrame, appended: DataFrame, kinds: Sequence[str] = STORED_KINDS
) -> DataFrame:
    """Per kind: rows fetched, rows appended and rows skipped by one append."""
    zero = _kinds(incoming.sparkSession, kinds).select(
        "event_type", F.lit(0).alias("_f"), F.lit(0).alias("_i")
    )
    fetched = incoming.select("event_type", F.lit(1).alias("_f"), F.lit(0).alias("_i"))
    inserted = appended.select("event_type", F.lit(0).alias("_f"), F.lit(1).alias("_i"))
    counts = (
        zero.unionByName(fetched)
        .unionByName(inserted)
        .where(F.col("event_type").isin(list(kinds)))
        .groupBy("event_type")
        .agg(F.sum("_f").cast("long").alias("fetched"), F.sum("_i").cast("long").alias("inserted"))
    )
    return counts.withColumn("skipped", F.col("fetched") - F.col("inserted"))
