"""How a token spread: who first sent it to each address, and where those chains of senders began.

Every address points to the sender of its first receipt, if that sender had the token before. These
pointers form trees. Each round looks up where the pointer's target points, so pointers reach twice
as far and a chain of a million addresses takes twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.schemas import ZERO_ADDRESS
from tokenledger.sources.tables import materialize


def first_receipts(transfer_rows: DataFrame) -> DataFrame:
    """``address``, ``first_sender`` and ``place`` in the chain of each address's first receipt.

    Transfers of nothing and to oneself don't count, and the zero address receives nothing. Each
    task keeps one row per address before the shuffle, so busy addresses cost no more than others.
    """
    moved = transfer_rows.where("value > 0 AND from_address <> to_address").where(
        F.col("to_address") != F.lit(ZERO_ADDRESS)
    )
    place = F.struct("block_number", "log_index")
    # The transaction hash only settles rows that no valid chain can tie.
    row = F.struct(place.alias("place"), "transaction_hash", "from_address")
    firsts = moved.groupBy(F.col("to_address").alias("address")).agg(F.min(row).alias("first"))
    return firsts.select(
        "address", F.col("first.from_address").alias("first_sender"), F.col("first.place").alias("place")
    )


def climbed(nodes: DataFrame) -> DataFrame:
    """The root, depth and number of descendants of each node of a forest.

    ``nodes`` has ``address`` and ``up``, its parent, null for a root. Returns ``address``,
    ``origin`` (the root), ``steps`` (the depth) and ``brought_in`` (the descendants).
    """
    root = F.col("up").isNull()
    state = nodes.select(
        "address",
        "up",
        F.when(root, F.col("address")).alias("origin"),
        F.when(root, 0).otherwise(1).cast("long").alias("steps"),
        F.lit(1).cast("long").alias("size"),
    )
    while True:
        # ``size`` counts a node and its descendants nearer than ``up`` is above it.
        state = materialize(state)
        climbing = state.where("up IS NOT NULL")
        if climbing.isEmpty():
            break
        ahead = state.select(
            F.col("address").alias("up"),
            F.col("up").alias("next"),
            F.col("origin").alias("found"),
            F.col("steps").alias("more"),
        )
        moved = climbing.join(ahead, "up").select(
            "address",
            F.col("next").alias("up"),
            F.col("found").alias("origin"),
            (F.col("steps") + F.col("more")).alias("steps"),
            "size",
        )
        below = climbing.groupBy(F.col("up").alias("address")).agg(F.sum("size").alias("below"))
        grown = F.col("size") + F.coalesce("below", F.lit(0))
        state = (
            moved.unionByName(state.where("up IS NULL"))
            .join(below, "address", "left")
            .select("address", "up", "origin", "steps", grown.alias("size"))
        )
    return state.select("address", "origin", "steps", (F.col("size") - 1).alias("brought_in"))


def holder_origins(transfer_rows: DataFrame) -> DataFrame:
    """Each address's first sender, where its chain of first senders began, and whom it brought in.

    The chain goes on from a first sender only if that one had received the token before; an address
    whose chain doesn't go on is an origin. ``brought_in`` counts the addresses whose chain runs
    through this one.
    """
    receipts = materialize(first_receipts(transfer_rows))
    senders = receipts.select(F.col("address").alias("up"), F.col("place").alias("sender_place"))
    earlier = (F.col("first_sender") == F.col("up")) & (F.col("sender_place") < F.col("place"))
    tree = climbed(receipts.join(senders, earlier, "left").select("address", "up"))
    return receipts.join(tree, "address").select(
        "address",
        "first_sender",
        F.col("place.block_number").alias("first_block"),
        "origin",
        "steps",
        "brought_in",
    )
