"""Delegation and voting power.

Voting power is copied from each ``DelegateVotesChanged`` log (``newBalance``), never summed.
Delegations come from ``DelegateChanged`` logs; the latest per delegator is its current one.
Ties within a block are broken by ``log_index``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.functions.columns import address, amount, hash_hex
from tokenledger.operators.relational import as_of, latest_per_key, rank_desc
from tokenledger.operators.stored import stored_logs
from tokenledger.schemas import AMOUNT, ZERO_ADDRESS


def refresh_stamp(as_of_time: dt.datetime | None = None):
    """The ``last_refreshed`` value: one timestamp shared by every row of a run."""
    if as_of_time is None:
        return F.current_timestamp()
    return F.lit(as_of_time).cast("timestamp")


def delegation_changes(events: DataFrame) -> DataFrame:
    """Every stored change of delegate: delegator, new delegate and prior delegate as logged."""
    d = stored_logs(events, "DelegateChanged")
    return d.select(
        hash_hex("tx_key").alias("transaction_hash"),
        "log_index",
        address(F.col("a")["delegator"]).alias("delegator"),
        address(F.col("a")["toDelegate"]).alias("delegate"),
        address(F.col("a")["fromDelegate"]).alias("prior_delegate"),
        "block_number",
        "block_timestamp",
    )


def delegate_power(events: DataFrame, as_of_time: dt.datetime | None = None) -> DataFrame:
    """Voting-power history: one row per stored ``DelegateVotesChanged`` log."""
    v = stored_logs(events, "DelegateVotesChanged")
    return v.select(
        address(F.col("a")["delegate"]).alias("delegate_address"),
        amount(F.col("a")["newBalance"]).alias("voting_power"),
        "block_number",
        "block_timestamp",
        "log_index",
        refresh_stamp(as_of_time).alias("last_refreshed"),
    )


def current_delegate_power(power: DataFrame) -> DataFrame:
    """Latest voting power per delegate by (block_number, log_index)."""
    return latest_per_key(
        power, ["delegate_address"], [F.col("block_number").desc(), F.col("log_index").desc()]
    )


def latest_delegations(changes: DataFrame) -> DataFrame:
    """Each delegator's latest change of delegate."""
    # The transaction hash only settles rows that no valid chain can tie.
    order = [F.col("block_number").desc(), F.col("log_index").desc(), F.col("transaction_hash")]
    return latest_per_key(changes, ["delegator"], order)


def with_balances(latest: DataFrame, current_balances: DataFrame) -> DataFrame:
    """Latest delegations with each delegator's present balance (0 if it has none)."""
    balances = current_balances.select(
        F.col("address").alias("delegator"), F.col("current_balance")
    )
    return latest.join(balances, "delegator", "left").select(
        "delegator",
        F.coalesce("current_balance", F.lit(0).cast(AMOUNT)).alias("delegator_balance"),
        "delegate",
        "prior_delegate",
        F.col("block_timestamp").alias("delegated_timestamp"),
    )


def current_delegations(events: DataFrame, current_balances: DataFrame) -> DataFrame:
    """Each delegator's latest delegation, with its present balance.

    The latest row is chosen before the join, so the join sees one row per delegator on each
    side.
    """
    return with_balances(latest_delegations(delegation_changes(events)), current_balances)


def delegation_counts(delegations: DataFrame) -> DataFrame:
    """Per current delegate: delegators, and how many of them hold a positive balance."""
    return delegations.groupBy(F.col("delegate").alias("delegate_address")).agg(
        F.count(F.lit(1)).alias("total_delegations"),
        F.count_if(F.col("delegator_balance") > 0).alias("non_zero_delegations"),
    )


def _power_by_block(power: DataFrame) -> DataFrame:
    """Voting power at the end of each (delegate, block): the block's last log."""
    return latest_per_key(
        power, ["delegate_address", "block_number"], [F.col("log_index").desc()]
    ).select("delegate_address", "block_number", "voting_power")


def voting_power_at(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Voting power of each (address, block) probe at the end of that block; 0 before any."""
    history = _power_by_block(delegate_power(events)).withColumnRenamed(
        "delegate_address", "address"
    )
    p = probes.select("probe_id", address("address").alias("address"), "block_number")
    points = p.select("address", "block_number").distinct()
    found = as_of(history, points, "address", "block_number", "voting_power", "voting_power")
    return p.join(found, ["address", "block_number"], "left").select(
        "probe_id",
        "address",
        "block_number",
        F.coalesce("voting_power", F.lit(0).cast(AMOUNT)).alias("voting_power"),
    )


def power_snapshot(events: DataFrame, block: int) -> DataFrame:
    """Each delegate's latest power row at or before ``block``."""
    power = delegate_power(events).where(F.col("block_number") <= F.lit(block))
    return current_delegate_power(power)


def voting_power_snapshot(events: DataFrame, block: int) -> DataFrame:
    """Every delegate's voting power at ``block``, ranked by power then address."""
    snap = power_snapshot(events, block).select("delegate_address", "voting_power")
    return rank_desc(snap, "voting_power", "delegate_address").select(
        "delegate_address", "voting_power", "rank"
    )


def delegate_power_changes(events: DataFrame, start: int, end: int) -> DataFrame:
    """Voting power gained or lost by each delegate between two blocks."""
    after = power_snapshot(events, end).select(
        "delegate_address", F.col("voting_power").alias("power_after")
    )
    before = power_snapshot(events, start).select(
        "delegate_address", F.col("voting_power").alias("power_before")
    )
    zero = F.lit(0).cast(AMOUNT)
    return after.join(before, "delegate_address", "left").select(
        "delegate_address",
        F.coalesce("power_before", zero).alias("power_before"),
        "power_after",
        (F.col("power_after") - F.coalesce("power_before", zero)).cast(AMOUNT).alias("change"),
    )


def delegate_leaderboard(current_power: DataFrame, counts: DataFrame) -> DataFrame:
    """Delegates ranked by current voting power, with their delegator counts."""
    joined = current_power.select("delegate_address", "voting_power").join(
        counts, "delegate_address", "left"
    )
    filled = joined.select(
        "delegate_address",
        "voting_power",
        F.coalesce("total_delegations", F.lit(0).cast("long")).alias("total_delegations"),
        F.coalesce("non_zero_delegations", F.lit(0).cast("long")).alias("non_zero_delegations"),
    )
    return rank_desc(filled, "voting_power", "delegate_address").select(
        "delegate_address", "voting_power", "total_delegations", "non_zero_delegations", "rank"
    )


def power_reconciliation(current_power: DataFrame, delegations: DataFrame) -> DataFrame:
    """Logged voting power against the summed present balances of current delegators.

    Both sides are tagged and grouped once by delegate, instead of a full outer join. Delegations
    to the zero address count only if it has logged power.
    """
    zero = F.lit(0).cast(AMOUNT)
    logged = current_power.select(
        "delegate_address", F.col("voting_power").alias("_vp"), zero.alias("_bal")
    )
    delegated = delegations.select(
        F.col("delegate").alias("delegate_address"),
        F.lit(None).cast(AMOUNT).alias("_vp"),
        F.col("delegator_balance").alias("_bal"),
    )
    grouped = logged.unionByName(delegated).groupBy("delegate_address").agg(
        F.coalesce(F.max("_vp"), zero).cast(AMOUNT).alias("voting_power"),
        F.sum("_bal").cast(AMOUNT).alias("delegated_balance"),
        F.count("_vp").alias("_logged"),
    )
    shown = (F.col("delegate_address") != F.lit(ZERO_ADDRESS)) | (F.col("_logged") > 0)
    return grouped.where(shown).select(
        "delegate_address",
        "voting_power",
        "delegated_balance",
        (F.col("voting_power") - F.col("delegated_balance")).cast(AMOUNT).alias("difference"),
    )


def delegation_flows(changes: DataFrame) -> DataFrame:
    """Changes and distinct delegators per (prior delegate, new delegate) pair."""
    return changes.groupBy("prior_delegate", "delegate").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("delegator").alias("delegators"),
    )


def undelegated_holders(current_balances: DataFrame, delegations: DataFrame) -> DataFrame:
    """Positive balances that carry no votes: never delegated, or delegated to the zero address."""
    holders = current_balances.where(
        (F.col("current_balance") > 0) & (F.col("address") != F.lit(ZERO_ADDRESS))
    ).select("address", F.col("current_balance").alias("balance"))
    d = delegations.select(F.col("delegator").alias("address"), "delegate")
    return (
        holders.join(d, "address", "left")
        .where(F.col("delegate").isNull() | (F.col("delegate") == F.lit(ZERO_ADDRESS)))
        .select("address", "balance", F.col("delegate").isNull().alias("never_delegated"))
    )


def delegated_supply_share(current_power: DataFrame, changes: DataFrame) -> DataFrame:
    """Total current voting power against the token supply.

    Supply is minted minus burned, which is minus the zero address's balance; both sums come
    from one global aggregate over the union of the two inputs.
    """
    zero = F.lit(0).cast(AMOUNT)
    power = current_power.select(
        F.col("voting_power").alias("_vp"), F.lit(None).cast(AMOUNT).alias("_s")
    )
    minted = changes.where(F.col("address") == F.lit(ZERO_ADDRESS)).select(
        F.lit(None).cast(AMOUNT).alias("_vp"), (zero - F.col("change")).cast(AMOUNT).alias("_s")
    )
    totals = power.unionByName(minted).agg(
        F.coalesce(F.sum("_vp"), zero).cast(AMOUNT).alias("voting_power_total"),
        F.coalesce(F.sum("_s"), zero).cast(AMOUNT).alias("supply"),
        F.count_if(F.col("_vp") > 0).alias("delegates"),
    )
    return totals.select(
        "voting_power_total",
        "supply",
        F.when(F.col("supply") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("voting_power_total").cast("double") / F.col("supply").cast("double"))
        .alias("share"),
        "delegates",
    )
