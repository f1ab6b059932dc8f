"""What became of an airdrop: claims, present balances, first sales and chosen delegates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.schemas import AMOUNT
from tokenledger.sources.tables import materialize


def airdrop_outcome(
    transfer_rows: DataFrame,
    delegations: DataFrame,
    current_balances: DataFrame,
    current_delegations: DataFrame,
    pool: str,
) -> DataFrame:
    """One row for each address that claimed from ``pool``, the account that paid the airdrop out.

    ``first_sent_block`` is when the claimant first passed on anything after its first claim, and
    ``claim_delegate`` the delegate it chose in the claim's transaction. Everything is brought to one
    row per claimant before it is joined.
    """
    transfer_rows = materialize(transfer_rows)
    place = F.struct("block_number", "log_index")
    claims = (
        transfer_rows.where((F.col("from_address") == F.lit(pool)) & (F.col("to_address") != F.lit(pool)))
        .groupBy(F.col("to_address").alias("claimant"))
        .agg(
            F.sum("value").cast(AMOUNT).alias("claimed"),
            F.min(F.struct(place.alias("place"), "transaction_hash")).alias("first"),
        )
    )
    claims = materialize(claims)
    sent = transfer_rows.where("value > 0 AND from_address <> to_address").select(
        F.col("from_address").alias("claimant"), "block_number", place.alias("sent")
    )
    first_sent = (
        sent.join(claims.select("claimant", "first.place"), "claimant")
        .where(F.col("sent") > F.col("place"))
        .groupBy("claimant")
        .agg(F.min("block_number").alias("first_sent_block"))
    )
    at_claim = (
        delegations.withColumnRenamed("delegator", "claimant")
        .join(claims.select("claimant", "first.transaction_hash"), ["claimant", "transaction_hash"])
        .groupBy("claimant")
        .agg(F.max_by("delegate", "log_index").alias("claim_delegate"))
    )
    balances = current_balances.select(
        F.col("address").alias("claimant"), F.col("current_balance").alias("balance")
    )
    kept = current_delegations.select(F.col("delegator").alias("claimant"), "delegate")
    return (
        claims.join(balances, "claimant")
        .join(first_sent, "claimant", "left")
        .join(at_claim, "claimant", "left")
        .join(kept, "claimant", "left")
        .select(
            "claimant",
            "claimed",
            F.col("first.place.block_number").alias("claim_block"),
            "balance",
            "first_sent_block",
            "claim_delegate",
            "delegate",
        )
    )
