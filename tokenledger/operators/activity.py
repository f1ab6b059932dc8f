"""Activity and distribution reports over transfers, balances and voting power.

Days are UTC calendar days of block times. A block's time is the stored ``block_timestamp``
of its rows when one is set, else the looked-up header time; blocks with neither are left
out of day-level reports (their transfers still count in balances).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.functions.columns import utc_day
from tokenledger.operators.balances import balance_changes, balance_snapshot, rank_top
from tokenledger.operators.relational import latest_per_key
from tokenledger.schemas import AMOUNT, ZERO_ADDRESS
from tokenledger.sources.tables import materialize

# Width (blocks) of the buckets used to match blocks to day intervals.
DAY_MATCH_BUCKET = 10_000


def block_clock(events: DataFrame, block_times: DataFrame) -> DataFrame:
    """One row per block with a known time: ``block_number``, ``block_timestamp``, ``day``.

    The stored time wins over the looked-up one; both are grouped by block in one aggregate
    over their union, so repeated header rows cannot multiply anything.
    """
    stored = events.where(F.col("block_timestamp").isNotNull()).select(
        "block_number", F.col("block_timestamp").alias("_stored"), F.lit(None).cast("long").alias("_looked")
    )
    looked = block_times.select(
        "block_number", F.lit(None).cast("long").alias("_stored"), F.col("block_timestamp").alias("_looked")
    )
    clock = stored.unionByName(looked).groupBy("block_number").agg(
        F.coalesce(F.max("_stored"), F.max("_looked")).alias("block_timestamp")
    )
    return clock.withColumn("day", utc_day("block_timestamp"))


def daily_transfer_stats(transfer_rows: DataFrame, clock: DataFrame) -> DataFrame:
    """Per UTC day: transfers, exact volume, distinct senders and receivers, zero-value, mints."""
    t = transfer_rows.join(clock.select("block_number", "day"), "block_number")
    return t.groupBy("day").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("value").cast(AMOUNT).alias("volume"),
        F.count_distinct("from_address").alias("senders"),
        F.count_distinct("to_address").alias("receivers"),
        F.count_if(F.col("value") == 0).alias("zero_value"),
        F.count_if(F.col("from_address") == F.lit(ZERO_ADDRESS)).alias("mints"),
    )


def daily_balances(history: DataFrame, clock: DataFrame) -> DataFrame:
    """End-of-day balance per address for each day on which its balance changed."""
    h = history.join(clock.select("block_number", "day"), "block_number")
    latest = latest_per_key(h, ["address", "day"], [F.col("block_number").desc()])
    return latest.select("address", "day", "balance", "block_number")


def daily_voting_power(power: DataFrame, clock: DataFrame) -> DataFrame:
    """End-of-day voting power per delegate for each day on which it changed."""
    p = power.join(clock.select("block_number", "day"), "block_number")
    latest = latest_per_key(
        p, ["delegate_address", "day"], [F.col("block_number").desc(), F.col("log_index").desc()]
    )
    return latest.select("delegate_address", "day", "voting_power", "block_number", "log_index")


def _party_rows(transfer_rows: DataFrame) -> DataFrame:
    """Each transfer seen from both parties: (address, other, sent, received, block_number)."""
    sender = F.struct(
        F.col("from_address").alias("address"),
        F.col("to_address").alias("other"),
        F.lit(1).alias("sent"),
        F.lit(0).alias("received"),
    )
    receiver = F.struct(
        F.col("to_address").alias("address"),
        F.col("from_address").alias("other"),
        F.lit(0).alias("sent"),
        F.lit(1).alias("received"),
    )
    return transfer_rows.select("block_number", F.inline(F.array(sender, receiver)))


def _counterparty() -> F.Column:
    return F.when(F.col("other") != F.col("address"), F.col("other"))


def account_activity(transfer_rows: DataFrame) -> DataFrame:
    """Per address: first and last transfer block, transfers sent and received, counterparties.

    The distinct count is planned as a grouping on (address, counterparty) first, which
    spreads a hot address over many tasks.
    """
    return _party_rows(transfer_rows).groupBy("address").agg(
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.sum("sent").cast("long").alias("sent"),
        F.sum("received").cast("long").alias("received"),
        F.count_distinct(_counterparty()).alias("counterparties"),
    )


# Theta sketches keep exact hashes up to 2^14 entries, so small counts come out exact and
# larger ones carry a relative standard error near 0.8%.
COUNTERPARTY_SKETCH_LG_ENTRIES = 14


def approx_counterparties(transfer_rows: DataFrame) -> DataFrame:
    """Estimated distinct counterparties per address, from mergeable sketches."""
    return _party_rows(transfer_rows).groupBy("address").agg(
        F.theta_sketch_estimate(
            F.theta_sketch_agg(_counterparty(), COUNTERPARTY_SKETCH_LG_ENTRIES)
        ).cast("double").alias("counterparties_estimate")
    )


def approx_daily_active_addresses(transfer_rows: DataFrame, clock: DataFrame) -> DataFrame:
    """Estimated distinct senders or receivers per UTC day (HyperLogLog++, 1% error)."""
    parties = _party_rows(transfer_rows).join(clock.select("block_number", "day"), "block_number")
    return parties.groupBy("day").agg(
        F.approx_count_distinct("address", 0.01).cast("double").alias("active_estimate")
    )


PERCENTILES = (0.5, 0.9, 0.99)


def positive_balances(current: DataFrame) -> DataFrame:
    """Current balances above zero, the zero address excluded."""
    return current.where(
        (F.col("current_balance") > 0) & (F.col("address") != F.lit(ZERO_ADDRESS))
    )


def approx_balance_percentiles(current: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """Approximate percentiles of positive holder balances; each value occurs in the data.

    Spark's quantile sketch works on doubles, which cannot hold 27-digit balances exactly, so
    each sketched quantile is snapped to the nearest actual balance (the largest at or below
    it, or the smallest at or above it) in one exact pass. Only the quantile values, one per
    percentile, reach the driver.
    """
    ps = [float(p) for p in percentiles]
    pos = positive_balances(current).select(F.col("current_balance").alias("b"))
    sketched = pos.agg(F.percentile_approx(F.col("b").cast("double"), ps, 10000)).first()[0]
    sketched = sketched or [None] * len(ps)
    picks = []
    for p, q in zip(ps, sketched):
        if q is None:
            picks.append(F.lit(None).cast(AMOUNT).alias(f"_p{len(picks)}"))
            continue
        target = F.lit(Decimal(q).to_integral_value()).cast(AMOUNT)
        below = F.max(F.when(F.col("b") <= target, F.col("b")))
        above = F.min(F.when(F.col("b") >= target, F.col("b")))
        picks.append(
            F.when(below.isNull(), above)
            .when(above.isNull(), below)
            .when(target - below <= above - target, below)
            .otherwise(above)
            .cast(AMOUNT)
            .alias(f"_p{len(picks)}")
        )
    row = pos.agg(*picks)
    pairs = [F.struct(F.lit(p).alias("p"), F.col(f"_p{i}").alias("balance")) for i, p in enumerate(ps)]
    return row.select(F.inline(F.array(*pairs))).select(
        F.col("p").cast("double"), F.col("balance").cast(AMOUNT)
    )


def holder_concentration(current: DataFrame) -> DataFrame:
    """Shares of the largest holders and the least number holding a majority.

    The top shares come from a top-1000 (bounded). The majority count is found without a
    global sort: balances are grouped into magnitude buckets (digit count, first digits), a
    prefix sum over the bounded bucket table finds the bucket where the running sum passes
    half the supply, and only that bucket's distinct values are ordered.
    """
    pos = materialize(
        positive_balances(current).select("address", F.col("current_balance").alias("balance"))
    )
    text = F.col("balance").cast("string")
    vb = F.struct(F.length(text).alias("len"), F.substring(text, 1, 3).alias("lead"))
    per_value = pos.groupBy(vb.alias("_vb"), "balance").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_value.withColumn("_sv", (F.col("balance") * F.col("_n")).cast(AMOUNT))
    per_bucket = per_value.groupBy("_vb").agg(
        F.sum("_n").alias("_bn"), F.sum("_sv").cast(AMOUNT).alias("_bs")
    )
    # One row per magnitude bucket: bounded, so unpartitioned windows are safe here.
    above = Window.orderBy(F.col("_vb").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    zero = F.lit(0).cast(AMOUNT)
    buckets = per_bucket.select(
        "_vb",
        "_bs",
        F.coalesce(F.sum("_bs").over(above), zero).cast(AMOUNT).alias("_gb"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0).cast("long")).alias("_nb"),
        F.sum("_bs").over(everything).cast(AMOUNT).alias("_s"),
        F.sum("_bn").over(everything).alias("_h"),
    )
    crossing = buckets.where(
        (F.col("_gb") * 2 <= F.col("_s")) & (F.col("_s") < (F.col("_gb") + F.col("_bs")) * 2)
    )
    w_in = Window.partitionBy("_vb").orderBy(F.col("balance").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    values = per_value.join(crossing, "_vb").select(
        "balance",
        "_n",
        "_sv",
        "_s",
        "_h",
        (F.col("_gb") + F.coalesce(F.sum("_sv").over(w_in), zero)).cast(AMOUNT).alias("_gv"),
        (F.col("_nb") + F.coalesce(F.sum("_n").over(w_in), F.lit(0).cast("long"))).alias("_nv"),
    )
    majority = values.where(
        (F.col("_gv") * 2 <= F.col("_s")) & (F.col("_s") < (F.col("_gv") + F.col("_sv")) * 2)
    ).select(
        F.col("_h").alias("holders"),
        F.col("_s").alias("positive_supply"),
        (
            F.col("_nv")
            + F.expr("(_s - 2 * _gv) div (2 * balance)")
            + F.lit(1)
        ).cast("long").alias("majority_holders"),
    )

    top = rank_top(pos, "balance", 1000)
    shares = top.agg(
        *[
            F.sum(F.when(F.col("rank") <= k, F.col("balance"))).cast(AMOUNT).alias(f"_top{k}")
            for k in (10, 100, 1000)
        ]
    )
    null_dec = F.lit(None).cast(AMOUNT)
    null_long = F.lit(None).cast("long")
    rows = majority.select(
        "holders", "positive_supply", "majority_holders",
        null_dec.alias("_top10"), null_dec.alias("_top100"), null_dec.alias("_top1000"),
    ).unionByName(
        shares.select(
            null_long.alias("holders"), null_dec.alias("positive_supply"),
            null_long.alias("majority_holders"), "_top10", "_top100", "_top1000",
        )
    )
    merged = rows.agg(
        F.coalesce(F.max("holders"), F.lit(0).cast("long")).alias("holders"),
        F.coalesce(F.max("positive_supply"), zero).cast(AMOUNT).alias("positive_supply"),
        *[F.max(f"_top{k}").alias(f"_top{k}") for k in (10, 100, 1000)],
        F.coalesce(F.max("majority_holders"), F.lit(0).cast("long")).alias("majority_holders"),
    )
    s = F.col("positive_supply").cast("double")
    return merged.select(
        "holders",
        "positive_supply",
        *[
            F.when(F.col("positive_supply") > 0, F.col(f"_top{k}").cast("double") / s).alias(
                f"top{k}_share"
            )
            for k in (10, 100, 1000)
        ],
        "majority_holders",
    )


def holders_over_time(
    history: DataFrame, transfer_rows: DataFrame, clock: DataFrame
) -> DataFrame:
    """Positive holders (zero address excluded) and their supply at the end of each day.

    Each balance-history row changes the holder count by at most one and the positive supply
    by the difference of its positive parts. Those deltas are summed per block, each block is
    assigned to the first day whose last transfer block is at or after it (a bucketed
    equi-join against the bounded table of days), and the per-day sums are accumulated.
    """
    timed = transfer_rows.select("block_number").distinct().join(
        clock.select("block_number", "day"), "block_number"
    )
    days = materialize(timed.groupBy("day").agg(F.max("block_number").alias("last_block")))
    # One row per day in the chain's span: bounded, so an unpartitioned window is safe.
    by_day = Window.orderBy("day")
    intervals = days.withColumn(
        "_from", F.coalesce(F.lag("last_block").over(by_day) + 1, F.lit(0).cast("long"))
    )
    w = DAY_MATCH_BUCKET
    covered = intervals.withColumn(
        "_mb",
        F.explode(
            F.sequence(
                F.floor(F.col("_from") / w).cast("long"), F.floor(F.col("last_block") / w).cast("long")
            )
        ),
    )

    h = history.where(F.col("address") != F.lit(ZERO_ADDRESS))
    prev = (F.col("balance") - F.col("block_change")).cast(AMOUNT)
    zero = F.lit(0).cast(AMOUNT)
    deltas = (
        h.select(
            "block_number",
            (
                F.when(F.col("balance") > 0, 1).otherwise(0) - F.when(prev > 0, 1).otherwise(0)
            ).alias("_dh"),
            (
                F.when(F.col("balance") > 0, F.col("balance")).otherwise(zero)
                - F.when(prev > 0, prev).otherwise(zero)
            ).cast(AMOUNT).alias("_ds"),
        )
        .groupBy("block_number")
        .agg(F.sum("_dh").alias("_dh"), F.sum("_ds").cast(AMOUNT).alias("_ds"))
        .withColumn("_mb", F.floor(F.col("block_number") / w).cast("long"))
    )
    assigned = deltas.join(covered.select("_mb", "day", "_from", "last_block"), "_mb").where(
        (F.col("block_number") >= F.col("_from")) & (F.col("block_number") <= F.col("last_block"))
    )
    per_day = assigned.groupBy("day").agg(
        F.sum("_dh").alias("_dh"), F.sum("_ds").cast(AMOUNT).alias("_ds")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(per_day, "day", "left")
        .select(
            "day",
            "last_block",
            F.coalesce(F.sum("_dh").over(running), F.lit(0)).cast("long").alias("holders"),
            F.coalesce(F.sum("_ds").over(running), zero).cast(AMOUNT).alias("supply"),
        )
    )


def delegate_churn(changes: DataFrame, clock: DataFrame) -> DataFrame:
    """Per delegate and UTC day: delegations gained, delegations lost, and the net change.

    A logged change from ``prior_delegate`` to ``delegate`` is a gain for the new delegate
    and a loss for the prior one; a change that keeps the same delegate is neither. Each
    change becomes two signed rows, grouped once with map-side combining, so a popular
    delegate costs one partial row per task.
    """
    moved = changes.where(F.col("delegate") != F.col("prior_delegate")).join(
        clock.select("block_number", "day"), "block_number"
    )
    sides = moved.select(
        "day",
        F.inline(
            F.array(
                F.struct(F.col("delegate").alias("delegate_address"), F.lit(1).alias("_g"), F.lit(0).alias("_l")),
                F.struct(F.col("prior_delegate").alias("delegate_address"), F.lit(0).alias("_g"), F.lit(1).alias("_l")),
            )
        ),
    )
    return sides.groupBy("delegate_address", "day").agg(
        F.sum("_g").cast("long").alias("gained"),
        F.sum("_l").cast("long").alias("lost"),
    ).withColumn("net", F.col("gained") - F.col("lost"))


def cutoff_block(clock: DataFrame, unix_seconds: int) -> int | None:
    """The last block whose known time is at or before ``unix_seconds`` (one value)."""
    row = clock.where(F.col("block_timestamp") <= F.lit(unix_seconds)).agg(
        F.max("block_number")
    ).first()
    return row[0]


def balance_at_time(events: DataFrame, clock: DataFrame, unix_seconds: int) -> DataFrame:
    """Every address's balance at a wall-clock instant: as of the end of the last block with
    a known time at or before it. Transfers in untimed blocks up to that block count too."""
    block = cutoff_block(clock, unix_seconds)
    if block is None:
        return balance_snapshot(events, -1).withColumn("as_of_block", F.lit(None).cast("long"))
    return balance_snapshot(events, block).withColumn("as_of_block", F.lit(block).cast("long"))
