"""Reports over the token's raw archive: approvals, airdrop claims and admin changes.

These kinds are not kept in the stored log; they are decoded from the node archive, with
repeated archive rows (same block hash and log index) counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.functions import wide
from tokenledger.functions.columns import amount, negate
from tokenledger.operators.relational import latest_per_key
from tokenledger.schemas import AMOUNT
from tokenledger.sources.logs import decode_logs


def token_logs(
    raw: DataFrame, event_specs: DataFrame, contract: str, *event_names: str
) -> DataFrame:
    """Decoded logs of one contract, each archive row once; of the named events if any are given.

    Other events are left out by topic before the shuffle that removes repeated rows.
    """
    mine = raw.where(F.lower("address") == F.lit(contract.lower()))
    if event_names:
        event_specs = event_specs.where(F.col("event_name").isin(*event_names))
        # The contract's list of events is short and fixed.
        topics = event_specs.select(F.lower("topic0").alias("_topic0"))
        first = F.lower(F.get("topics", F.lit(0)))
        mine = mine.join(F.broadcast(topics), first == F.col("_topic0"), "left_semi")
    once = mine.dropDuplicates(["block_hash", "log_index"])
    return decode_logs(once, event_specs)


def latest_approvals(logs: DataFrame) -> DataFrame:
    """The last approved allowance per (owner, spender), as exact decimal text."""
    approvals = logs.where(F.col("event_name") == "Approval").select(
        F.col("args")["owner"].alias("owner"),
        F.col("args")["spender"].alias("spender"),
        F.col("args")["value"].alias("value"),
        "block_number",
        "log_index",
    )
    return latest_per_key(
        approvals, ["owner", "spender"], [F.col("block_number").desc(), F.col("log_index").desc()]
    )


def airdrop_claims(logs: DataFrame) -> DataFrame:
    """Claims per claimant: count, exact total amount and first block."""
    claims = logs.where(F.col("event_name") == "Claim")
    return claims.groupBy(F.col("args")["claimant"].alias("claimant")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(amount(F.col("args")["amount"])).cast("decimal(38,0)").alias("amount"),
        F.min("block_number").alias("first_block"),
    )


def contract_admin_history(logs: DataFrame) -> DataFrame:
    """Ownership transfers and merkle-root changes, in chain order."""
    admin = logs.where(F.col("event_name").isin("OwnershipTransferred", "MerkleRootChanged"))
    return admin.select(
        "event_name",
        "block_number",
        "log_index",
        F.col("args")["previousOwner"].alias("previous_owner"),
        F.col("args")["newOwner"].alias("new_owner"),
        F.col("args")["merkleRoot"].alias("merkle_root"),
    ).orderBy("block_number", "log_index")


def token_changes(raw: DataFrame, event_specs: DataFrame) -> DataFrame:
    """What each address gained or lost of each token, over all contracts of the archive.

    Amounts may have 256 bits and sums more, so they are summed in limbs and come out as text. A
    self-transfer counts once. Sums are combined before the shuffle, so a busy address costs a row
    for each task.
    """
    specs = event_specs.where(F.col("event_name") == "Transfer")
    topics = F.broadcast(specs.select(F.lower("topic0").alias("_topic0")))
    some = raw.join(topics, F.lower(F.get("topics", F.lit(0))) == F.col("_topic0"), "left_semi")
    moved = decode_logs(some.dropDuplicates(["block_hash", "log_index"]), specs).select(
        "contract",
        "block_number",
        F.col("args")["from"].alias("sender"),
        F.col("args")["to"].alias("receiver"),
        wide.limbs(F.col("args")["value"]).alias("v"),
    )
    limbs = [f"l{i}" for i in range(wide.LIMBS)]
    own = F.col("sender") == F.col("receiver")
    debit = F.struct(
        F.col("sender").alias("address"),
        F.lit(1).alias("taking_part"),
        *[negate(F.col("v")[limb]).alias(limb) for limb in limbs],
    )
    credit = F.struct(
        F.col("receiver").alias("address"),
        F.when(own, 0).otherwise(1).alias("taking_part"),
        *[F.col("v")[limb].alias(limb) for limb in limbs],
    )
    changes = moved.select("contract", "block_number", F.inline(F.array(debit, credit)))
    sums = changes.groupBy("contract", "address").agg(
        F.sum("taking_part").alias("transfers"),
        *[F.sum(limb).cast(AMOUNT).alias(limb) for limb in limbs],
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    net = wide.render([F.col(limb) for limb in limbs]).alias("net_change")
    return sums.select("contract", "address", "transfers", net, "first_block", "last_block")
