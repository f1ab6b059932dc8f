"""Relational building blocks: newest row per key, prefix sums and as-of lookups.

None of these moves an unbounded set of rows into one task:

* ``latest_per_key`` is a ``row_number() == 1`` filter, which Spark plans with a partial group
  limit before the shuffle, so a hot key ships at most one row per map task.
* ``running_totals`` cuts each key's ordered history into fixed-width buckets of the order
  column, runs the window per (key, bucket), and adds per-bucket carry-ins computed from a
  table with one row per (key, bucket). A key holding a third of all rows is spread over
  its buckets.
  Rows are numbered over all keys with a two-level prefix sum: totals per group of keys with
  one prefix (a bounded table), then within each group.
* ``as_of`` looks up the latest history value at or before each probe point, with the same
  bucket-plus-carry scheme.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenledger.functions.columns import packed_address, unpacked_address
from tokenledger.sources.tables import materialize

# Width of an order-column bucket for running totals and as-of lookups (blocks).
DEFAULT_BUCKET_WIDTH = 100_000

# Characters of the key that form its prefix group: "0x" plus four hex digits gives at most
# 65,536 groups for addresses, so the table of group totals is bounded.
DEFAULT_PREFIX_LENGTH = 6


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (pass descending columns for the newest row)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def running_totals(
    df: DataFrame,
    key: str,
    order_col: str,
    value_cols: Sequence[str],
    out_cols: Sequence[str],
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    ordinal_col: str | None = None,
) -> DataFrame:
    """Running sums of ``value_cols`` per ``key`` in ``order_col`` order.

    Rows must be unique per (key, order_col). With ``ordinal_col``, rows are also numbered
    from 1 without gaps in (key, order_col) order, keys in binary order.

    The input is materialized once, as both the windowed rows and the per-bucket totals read
    it. Carry-ins and the rows before are computed on the small per-(key, bucket) table, which
    then joins the windowed rows once, on the partitioning they already have. Text keys, which are
    mostly addresses, travel packed.
    """
    types = {v: df.schema[v].dataType for v in value_cols}
    text = isinstance(df.schema[key].dataType, T.StringType)
    d = df.withColumn("_rt_b", _bucket(order_col, bucket_width))
    d = materialize(d.withColumn(key, packed_address(key)) if text else d)
    w_local = Window.partitionBy(key, "_rt_b").orderBy(order_col)
    frame = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.select(
        *d.columns,
        *[F.sum(v).over(frame).alias(f"_rt_run_{i}") for i, v in enumerate(value_cols)],
        F.row_number().over(w_local).alias("_rt_pos"),
    )

    totals = d.groupBy(key, "_rt_b").agg(
        *[F.sum(v).alias(f"_rt_bsum_{i}") for i, v in enumerate(value_cols)],
        F.count(F.lit(1)).alias("_rt_bcnt"),
    )
    w_prev = Window.partitionBy(key).orderBy("_rt_b")
    if ordinal_col:
        # All buckets of the keys with one prefix meet, in the order of the keys' text.
        name = (unpacked_address(key) if text else F.col(key)).cast("string")
        totals = totals.withColumn("_rt_p", F.substring(name, 1, DEFAULT_PREFIX_LENGTH))
        totals = totals.repartition("_rt_p").withColumn("_rt_name", name if text else F.col(key))
        w_prev = Window.partitionBy("_rt_p", "_rt_name").orderBy("_rt_b")
    w_prev = w_prev.rowsBetween(Window.unboundedPreceding, -1)
    before = {
        f"_rt_before_{i}": F.coalesce(F.sum(f"_rt_bsum_{i}").over(w_prev), F.lit(0).cast(types[v]))
        for i, v in enumerate(value_cols)
    }
    if ordinal_col:
        w_group = Window.partitionBy("_rt_p").orderBy("_rt_name", "_rt_b")
        w_group = w_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before["_rt_upto"] = F.sum("_rt_bcnt").over(w_group)
    offsets = totals.select(
        key, "_rt_b", *(["_rt_p", "_rt_bcnt"] if ordinal_col else []),
        *[c.alias(name) for name, c in before.items()],
    )
    if ordinal_col:
        offsets = materialize(offsets)
        groups = offsets.groupBy("_rt_p").agg(F.max("_rt_upto").alias("_rt_rows"))
        # One row per prefix, so this unpartitioned window sees a bounded table.
        w_groups = Window.orderBy("_rt_p").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.coalesce(F.sum("_rt_rows").over(w_groups), F.lit(0).cast("long"))
        groups = groups.select("_rt_p", earlier.alias("_rt_earlier"))
        first = F.col("_rt_earlier") + F.col("_rt_upto") - F.col("_rt_bcnt")
        offsets = offsets.join(F.broadcast(groups), "_rt_p").withColumn("_rt_first", first)
        offsets = offsets.drop("_rt_p", "_rt_bcnt", "_rt_upto", "_rt_earlier")
    out = local.join(offsets, [key, "_rt_b"])
    for i, (v, o) in enumerate(zip(value_cols, out_cols)):
        out = out.withColumn(o, (F.col(f"_rt_run_{i}") + F.col(f"_rt_before_{i}")).cast(types[v]))
    if ordinal_col:
        out = out.withColumn(ordinal_col, (F.col("_rt_first") + F.col("_rt_pos")).cast("long"))
    if text:
        out = out.withColumn(key, unpacked_address(key))
    scratch = ["_rt_b", "_rt_pos", "_rt_first"]
    for i in range(len(value_cols)):
        scratch += [f"_rt_run_{i}", f"_rt_before_{i}"]
    return out.drop(*scratch)


def as_of(
    history: DataFrame,
    points: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Value of the latest ``history`` row with ``order_col`` not above each point's.

    ``history`` must be unique per (key, order_col) and ``points`` unique per (key,
    order_col). Returns ``points`` with ``out_col``, NULL where the key has no earlier row.
    """
    vtype = history.schema[value_col].dataType
    history = materialize(history)
    points = materialize(points)
    h = history.select(
        key, order_col, F.col(value_col).alias("_v"), F.lit(0).alias("_kind")
    ).withColumn("_b", _bucket(order_col, bucket_width))
    p = points.select(key, order_col, F.lit(None).cast(vtype).alias("_v"), F.lit(1).alias("_kind"))
    p = p.withColumn("_b", _bucket(order_col, bucket_width))

    # Within the point's own bucket: the last history value at or before it.
    w_in = Window.partitionBy(key, "_b").orderBy(order_col, "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = (
        h.unionByName(p)
        .withColumn("_in", F.last("_v", ignorenulls=True).over(w_in))
        .where(F.col("_kind") == 1)
        .select(key, order_col, "_b", "_in")
    )

    # Carry-in from earlier buckets: the value at the end of the nearest earlier bucket.
    ends = latest_per_key(h, [key, "_b"], [F.col(order_col).desc()]).select(
        key, "_b", F.col("_v").alias("_end"), F.lit(1).alias("_kind")
    )
    wanted = p.select(key, "_b").distinct().select(
        key, "_b", F.lit(None).cast(vtype).alias("_end"), F.lit(0).alias("_kind")
    )
    w_carry = Window.partitionBy(key).orderBy("_b", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = (
        ends.unionByName(wanted)
        .withColumn("_carry", F.last("_end", ignorenulls=True).over(w_carry))
        .where(F.col("_kind") == 0)
        .select(key, "_b", "_carry")
    )
    return (
        inside.join(carry, [key, "_b"], "left")
        .select(key, order_col, F.coalesce("_in", "_carry").alias(out_col))
    )


def _magnitude_bucket(value: Column) -> Column:
    """A coarse bucket monotone in a non-negative integer value: (digit count, first digits)."""
    text = value.cast("string")
    return F.struct(F.length(text).alias("len"), F.substring(text, 1, 3).alias("lead"))


def rank_desc(
    df: DataFrame,
    value_col: str,
    key_col: str,
    out_col: str = "rank",
    prefix_length: int = DEFAULT_PREFIX_LENGTH,
) -> DataFrame:
    """Row number over all rows by ``value_col`` descending, ties by ``key_col`` ascending.

    ``value_col`` holds non-negative integers and ``key_col`` is unique. The rank is the
    number of rows with a larger value, plus the number with the same value and a smaller
    key, plus one; both counts are prefix sums done in two levels, so no window ever sees
    more than one coarse bucket of values or one key-prefix group of a tie.
    """
    d = materialize(df.withColumn("_vb", _magnitude_bucket(F.col(value_col))))

    # Rows with a larger value: per distinct value, then per magnitude bucket.
    per_value = d.groupBy("_vb", value_col).agg(F.count(F.lit(1)).alias("_n"))
    per_bucket = per_value.groupBy("_vb").agg(F.sum("_n").alias("_bn"))
    # One row per magnitude bucket (at most 39 lengths times 1,000 leads): bounded.
    w_buckets = Window.orderBy(F.col("_vb").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bucket_before = per_bucket.select(
        "_vb", F.coalesce(F.sum("_bn").over(w_buckets), F.lit(0).cast("long")).alias("_bb")
    )
    w_values = (
        Window.partitionBy("_vb")
        .orderBy(F.col(value_col).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value_before = per_value.join(bucket_before, "_vb").select(
        value_col,
        (F.col("_bb") + F.coalesce(F.sum("_n").over(w_values), F.lit(0).cast("long"))).alias(
            "_above"
        ),
    )

    # Rows with the same value and a smaller key: per (value, key prefix), then within.
    t = d.withColumn("_kp", F.substring(key_col, 1, prefix_length))
    per_prefix = t.groupBy(value_col, "_kp").agg(F.count(F.lit(1)).alias("_pn"))
    w_prefix = (
        Window.partitionBy(value_col).orderBy("_kp").rowsBetween(Window.unboundedPreceding, -1)
    )
    # The join with the rows is on value and prefix, so a value that many rows share is spread.
    before = per_prefix.join(value_before, value_col).select(
        value_col,
        "_kp",
        (
            F.col("_above") + F.coalesce(F.sum("_pn").over(w_prefix), F.lit(0).cast("long"))
        ).alias("_before"),
    )
    w_keys = Window.partitionBy(value_col, "_kp").orderBy(key_col)
    ranked = (
        t.withColumn("_kpos", F.row_number().over(w_keys))
        .join(before, [value_col, "_kp"])
        .withColumn(out_col, (F.col("_before") + F.col("_kpos")).cast("long"))
    )
    return ranked.drop("_vb", "_kp", "_kpos", "_before")
