"""Average voting power per delegate and month, weighted by how long it was held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.functions.columns import utc_day
from tokenledger.operators.relational import as_of
from tokenledger.sources.tables import materialize


def all_block_times(events: DataFrame, clock: DataFrame) -> DataFrame:
    """``block_number`` and ``seconds`` for every stored block, known or not.

    A block without a time takes that of the nearest lower block with one, or else of the nearest
    higher. Lookups go by block range, so no task sees the whole chain.
    """
    blocks = events.select("block_number").distinct().withColumn("chain", F.lit(0))
    known = clock.select("block_number", F.col("block_timestamp").alias("seconds"))
    blocks = materialize(blocks.join(known, "block_number", "left"))
    timed = blocks.where("seconds IS NOT NULL")
    untimed = blocks.where("seconds IS NULL").select("chain", "block_number")
    filled = as_of(timed, untimed, "chain", "block_number", "seconds", "seconds")
    earliest = timed.agg(F.min_by("seconds", "block_number")).first()[0]
    filled = filled.withColumn("seconds", F.coalesce("seconds", F.lit(earliest).cast("long")))
    return timed.unionByName(filled).select("block_number", "seconds")


def delegate_average_power(power: DataFrame, times: DataFrame) -> DataFrame:
    """Each delegate's average voting power per UTC month and its share of all delegates' power.

    ``power`` is the voting-power history and ``times`` has the ``seconds`` of every block in it; the
    latest of them is the end. Months run from a delegate's first change to the end, those without a
    change included; before its first change a delegate has no power. Only the last change of a block
    lasts, so a month of one delegate has at most one row per block.
    """
    times = materialize(times)
    end = F.lit(times.agg(F.max("seconds")).first()[0]).cast("long")
    month_of = lambda seconds: F.trunc(utc_day(seconds), "month")
    seconds_of = lambda day: F.unix_date(day).cast("long") * 86400
    start = seconds_of(F.col("month"))
    stop = F.least(seconds_of(F.add_months("month", 1)), end)

    changes = (
        power.groupBy("delegate_address", "block_number")
        .agg(F.max_by("voting_power", "log_index").cast("double").alias("power"))
        .join(times, "block_number")
        .withColumn("month", month_of(F.col("seconds")))
    )
    in_month = Window.partitionBy("delegate_address", "month").orderBy("block_number")
    until = F.coalesce(F.lead("seconds").over(in_month), stop)
    months = (
        changes.withColumn("held", F.col("power") * (until - F.col("seconds")))
        .groupBy("delegate_address", "month")
        .agg(
            F.sum("held").alias("held"),
            F.min("seconds").alias("first"),
            F.max_by("power", "block_number").alias("last"),
        )
    )
    # From here on there is at most one row per delegate and month.
    by_month = Window.partitionBy("delegate_address").orderBy("month")
    before = F.coalesce(F.lag("last").over(by_month), F.lit(0.0))
    final = F.add_months(month_of(end), 1)
    spans = months.select(
        "delegate_address",
        "month",
        "last",
        F.try_divide(F.col("held") + before * (F.col("first") - start), stop - start).alias("average"),
        F.add_months(F.coalesce(F.lead("month").over(by_month), final), -1).alias("through"),
    )
    each = F.explode(F.sequence("month", "through", F.expr("INTERVAL 1 MONTH"))).alias("at")
    averages = materialize(
        spans.select("*", each)
        .where(seconds_of(F.col("at")) < end)
        .select(
            "delegate_address",
            F.col("at").alias("month"),
            F.when(F.col("at") == F.col("month"), F.col("average"))
            .otherwise(F.col("last"))
            .alias("average_power"),
        )
    )
    # One row per calendar month, so broadcasting it is bounded.
    totals = averages.groupBy("month").agg(F.sum("average_power").alias("total"))
    return averages.join(F.broadcast(totals), "month").select(
        "delegate_address",
        "month",
        "average_power",
        F.try_divide("average_power", "total").alias("share"),
    )
