"""How long holders hold: the age of today's holdings, and retention by month of arrival.

Months are UTC months of block times, given as their first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.operators.relational import running_totals
from tokenledger.schemas import AMOUNT, ZERO_ADDRESS
from tokenledger.sources.tables import materialize


def _month(day: str) -> F.Column:
    return F.trunc(day, "month")


def holding_age(transfer_rows: DataFrame, clock: DataFrame) -> DataFrame:
    """Tokens still held and their holders, by the month in which they were received.

    Tokens leave an address in the order they came, so what is left of a block's receipts is the
    part of the running receipts that exceeds everything the address ever sent. The sent total
    enters the running sum as a first, negative row. Receipts in blocks without a time have a
    NULL month; transfers to oneself move nothing.
    """
    moved = transfer_rows.where(F.col("from_address") != F.col("to_address"))
    sides = moved.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("to_address").alias("address"),
                    F.col("block_number"),
                    F.col("value").alias("received"),
                ),
                F.struct(
                    F.col("from_address").alias("address"),
                    F.lit(-1).cast("long").alias("block_number"),
                    (F.lit(0).cast(AMOUNT) - F.col("value")).cast(AMOUNT).alias("received"),
                ),
            )
        )
    ).where(F.col("address") != F.lit(ZERO_ADDRESS))
    per_block = sides.groupBy("address", "block_number").agg(
        F.sum("received").cast(AMOUNT).alias("received")
    )
    left = (
        running_totals(per_block, "address", "block_number", ["received"], ["unspent"])
        .where((F.col("block_number") >= 0) & (F.col("unspent") > 0) & (F.col("received") > 0))
        .select("address", "block_number", F.least("received", "unspent").alias("held"))
    )
    months = clock.select("block_number", _month("day").alias("month"))
    per_holder = (
        left.join(months, "block_number", "left").groupBy("month", "address").agg(F.sum("held").alias("held"))
    )
    return per_holder.groupBy("month").agg(
        F.sum("held").cast(AMOUNT).alias("amount"), F.count(F.lit(1)).alias("holders")
    )


def holder_retention(transfer_rows: DataFrame, changes: DataFrame, clock: DataFrame) -> DataFrame:
    """Per month of arrival and later month: addresses that hold then, their balances and share.

    An address arrives in the first month at whose last block its balance is positive. Only
    months with a transfer in a timed block count; there are as many as the chain has months, so
    their last blocks are read once and turned into a constant. Each address then has at most
    one row per month, and a month's holders are running sums of arrivals and departures.
    """
    last_blocks = (
        transfer_rows.select("block_number")
        .distinct()
        .join(clock.select("block_number", "day"), "block_number")
        .groupBy(_month("day").alias("month"))
        .agg(F.max("block_number").alias("last_block"))
        .orderBy("month")
        .collect()
    )
    spark = transfer_rows.sparkSession
    months = spark.createDataFrame(
        [(i, r.month) for i, r in enumerate(last_blocks)], "at int, month date"
    )
    ends = F.array(*[F.lit(r.last_block).cast("long") for r in last_blocks]).cast("array<long>")

    per_month = (
        changes.where(F.col("address") != F.lit(ZERO_ADDRESS))
        .groupBy("address", "block_number")
        .agg(F.sum("change").alias("change"))
        .withColumn("at", F.size(F.filter(ends, lambda end: end < F.col("block_number"))))
        .where(F.col("at") < len(last_blocks))
        .groupBy("address", "at")
        .agg(F.sum("change").cast(AMOUNT).alias("change"))
    )
    by_month = Window.partitionBy("address").orderBy("at")
    held = (
        per_month.withColumn("total", F.sum("change").over(by_month).cast(AMOUNT))
        .withColumn("balance", F.greatest("total", F.lit(0).cast(AMOUNT)))
        .withColumn("before", F.coalesce(F.lag("balance").over(by_month), F.lit(0).cast(AMOUNT)))
        .withColumn("cohort_at", F.min(F.when(F.col("balance") > 0, F.col("at"))).over(Window.partitionBy("address")))
        .where(F.col("at") >= F.col("cohort_at"))
    )
    steps = materialize(
        held.groupBy("cohort_at", "at").agg(
            F.sum((F.col("balance") > 0).cast("long") - (F.col("before") > 0).cast("long")).alias("joined"),
            F.sum(F.col("balance") - F.col("before")).cast(AMOUNT).alias("gained"),
        )
    )
    # From here on there is one row per pair of months.
    pairs = steps.select("cohort_at").distinct().withColumn(
        "at", F.explode(F.sequence("cohort_at", F.lit(max(len(last_blocks) - 1, 0))))
    )
    so_far = Window.partitionBy("cohort_at").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = pairs.join(steps, ["cohort_at", "at"], "left").select(
        "cohort_at",
        "at",
        F.coalesce(F.sum("joined").over(so_far), F.lit(0)).cast("long").alias("holders"),
        F.coalesce(F.sum("gained").over(so_far), F.lit(0)).cast(AMOUNT).alias("balance"),
    )
    cohort = months.select(F.col("at").alias("cohort_at"), F.col("month").alias("cohort"))
    size = F.first("holders").over(so_far)
    return (
        totals.withColumn("share", F.col("holders").cast("double") / size)
        .join(cohort, "cohort_at")
        .join(months, "at")
        .select("cohort", "month", "holders", "balance", "share")
    )
