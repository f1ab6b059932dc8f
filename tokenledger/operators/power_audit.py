"""Voting power rebuilt from transfers and delegations, beside the power that was logged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.functions.columns import negate
from tokenledger.operators.relational import as_of, latest_per_key, running_totals
from tokenledger.schemas import AMOUNT, ZERO_ADDRESS
from tokenledger.sources.tables import materialize


def _before(history: DataFrame, points: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """``points`` with the value that ``key`` had at the end of the block before each."""
    earlier = points.select(key, (F.col("block_number") - 1).alias("block_number"))
    return as_of(history, earlier, key, "block_number", value, out).select(
        key, (F.col("block_number") + 1).alias("block_number"), out
    )


def voting_power_audit(history: DataFrame, delegations: DataFrame, power: DataFrame) -> DataFrame:
    """Logged and rebuilt voting power at the end of each block in which either changed.

    ``history`` has each address's ``block_change`` and ``balance`` per block, ``delegations``
    every change of delegate and ``power`` every logged voting power. A balance change counts for
    the delegate of that moment; a change of delegate moves the balance held until then from the
    old delegate to the new. Both are looked up by block range and added up in running sums, so
    no address and no delegate is worked through in a single task.
    """
    zero = F.lit(0).cast(AMOUNT)
    history = materialize(history.select("address", "block_number", "block_change", "balance"))
    chosen = materialize(
        latest_per_key(
            delegations,
            ["delegator", "block_number"],
            [F.col("log_index").desc(), F.col("transaction_hash")],
        ).select(F.col("delegator").alias("address"), "block_number", "delegate")
    )
    logged = materialize(
        latest_per_key(power, ["delegate_address", "block_number"], [F.col("log_index").desc()]).select(
            "delegate_address", "block_number", "voting_power"
        )
    )
    at = ["address", "block_number"]

    changed = as_of(chosen, history.select(*at), "address", "block_number", "delegate", "delegate")
    by_balance = history.join(changed, at).select(
        F.col("delegate").alias("delegate_address"),
        "block_number",
        F.col("block_change").alias("rebuilt"),
        zero.alias("logged"),
    )

    moves = (
        chosen.join(_before(chosen, chosen, "address", "delegate", "old_delegate"), at)
        .join(_before(history, chosen, "address", "balance", "moved"), at)
        .where(F.col("moved").isNotNull())
    )
    by_delegation = moves.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("old_delegate").alias("delegate_address"),
                    F.col("block_number"),
                    negate("moved").alias("rebuilt"),
                ),
                F.struct(
                    F.col("delegate").alias("delegate_address"),
                    F.col("block_number"),
                    F.col("moved").alias("rebuilt"),
                ),
            )
        )
    ).withColumn("logged", zero)

    previous = _before(logged, logged, "delegate_address", "voting_power", "previous")
    by_log = logged.join(previous, ["delegate_address", "block_number"]).select(
        "delegate_address",
        "block_number",
        zero.alias("rebuilt"),
        (F.col("voting_power") - F.coalesce("previous", zero)).cast(AMOUNT).alias("logged"),
    )

    steps = (
        by_balance.unionByName(by_delegation)
        .unionByName(by_log)
        .where(F.col("delegate_address") != F.lit(ZERO_ADDRESS))
        .groupBy("delegate_address", "block_number")
        .agg(F.sum("rebuilt").cast(AMOUNT).alias("rebuilt"), F.sum("logged").cast(AMOUNT).alias("logged"))
        .where((F.col("rebuilt") != 0) | (F.col("logged") != 0))
    )
    totals = running_totals(
        steps,
        "delegate_address",
        "block_number",
        ["logged", "rebuilt"],
        ["logged_power", "rebuilt_power"],
    )
    return totals.select(
        "delegate_address",
        "block_number",
        "logged_power",
        "rebuilt_power",
        (F.col("logged_power") - F.col("rebuilt_power")).cast(AMOUNT).alias("difference"),
    )
