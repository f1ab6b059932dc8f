"""Token balances: transfers, balance history, current balances, rankings and snapshots.

The chain of work is: stored ``Transfer`` logs, a debit and a credit per transfer, the net
change per (address, block), then running sums per address. Current balances and snapshots
do not need the running sums: they are one grouped sum of the changes, which Spark combines
map-side before the shuffle, so a hot address costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.functions import wide
from tokenledger.functions.columns import (
    address,
    amount,
    hash_hex,
    negate,
    packed_address,
    tokens_text,
    unpacked_address,
)
from tokenledger.operators.relational import as_of, latest_per_key, running_totals
from tokenledger.operators.stored import stored_logs
from tokenledger.schemas import AMOUNT, ZERO_ADDRESS


def transfers(events: DataFrame) -> DataFrame:
    """Each stored transfer with lower-case parties and its exact amount."""
    t = stored_logs(events, "Transfer")
    return t.select(
        hash_hex("tx_key").alias("transaction_hash"),
        "log_index",
        address(F.col("a")["from"]).alias("from_address"),
        address(F.col("a")["to"]).alias("to_address"),
        amount(F.col("a")["value"]).alias("value"),
        "block_number",
    )


def balance_changes(transfer_rows: DataFrame) -> DataFrame:
    """A debit for the sender and a credit for the receiver of every transfer.

    Both rows come from one scan through ``inline``; a self-transfer gives both.
    """
    debit = F.struct(
        F.lit("debit").alias("side"),
        F.col("from_address").alias("address"),
        negate("value").alias("change"),
    )
    credit = F.struct(
        F.lit("credit").alias("side"),
        F.col("to_address").alias("address"),
        F.col("value").cast(AMOUNT).alias("change"),
    )
    return transfer_rows.select(
        "transaction_hash", "log_index", "block_number", F.inline(F.array(debit, credit))
    ).select("transaction_hash", "log_index", "side", "address", "change", "block_number")


def block_deltas(changes: DataFrame) -> DataFrame:
    """Net change per (address, block); rows that net to zero are kept."""
    deltas = changes.groupBy(packed_address("address").alias("address"), "block_number").agg(
        F.sum("change").cast(AMOUNT).alias("block_change")
    )
    return deltas.withColumn("address", unpacked_address("address"))


def running_balance(deltas: DataFrame) -> DataFrame:
    """Balance per address at the end of each block in which it changed."""
    return running_totals(
        deltas, "address", "block_number", ["block_change"], ["balance"]
    ).select("address", "block_number", "balance")


def balance_history(events: DataFrame) -> DataFrame:
    """Balance history with each row's net block change: address, block_number, block_change, balance."""
    deltas = block_deltas(balance_changes(transfers(events)))
    return running_totals(deltas, "address", "block_number", ["block_change"], ["balance"]).select(
        "address", "block_number", "block_change", "balance"
    )


def token_balances(events: DataFrame) -> DataFrame:
    """Balance history: one row per (address, block) with a debit or credit, and its ordinal."""
    deltas = block_deltas(balance_changes(transfers(events)))
    history = running_totals(
        deltas, "address", "block_number", ["block_change"], ["balance"], ordinal_col="unique_id"
    )
    return history.select("address", "block_number", "balance", "unique_id")


def current_token_balances(events: DataFrame) -> DataFrame:
    """Latest balance and the block it was reached in, per address; zero and negative kept."""
    changes = balance_changes(transfers(events))
    return changes.groupBy("address").agg(
        F.max("block_number").alias("latest_block_number"),
        F.sum("change").cast(AMOUNT).alias("current_balance"),
    )


def current_from_history(history: DataFrame) -> DataFrame:
    """Current balances from a balance history: its latest row per address."""
    latest = latest_per_key(history, ["address"], [F.col("block_number").desc()])
    return latest.select(
        "address",
        F.col("block_number").alias("latest_block_number"),
        F.col("balance").alias("current_balance"),
    )


def rank_top(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """The ``n`` largest positive ``value_col`` rows, ties by address, ranked 1, 2, ...

    Spark plans the limit as a per-partition top-n merged once, so at most ``n`` rows per
    partition move, and the ranking window sees at most ``n`` rows.
    """
    order = [F.col(value_col).desc(), F.col("address").asc()]
    top = df.where(F.col(value_col) > 0).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_holders(current: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` largest positive current balances; stored as ``top_1000_holders``."""
    return rank_top(
        current.select(
            "address",
            F.col("current_balance").alias("balance"),
            F.col("latest_block_number").alias("block_number"),
        ),
        "balance",
        n,
    ).select("address", "balance", "block_number", "rank")


def balance_snapshot(events: DataFrame, block: int) -> DataFrame:
    """Every address's balance at the end of ``block`` and its last change block up to it."""
    changes = balance_changes(transfers(events)).where(F.col("block_number") <= F.lit(block))
    return changes.groupBy("address").agg(
        F.sum("change").cast(AMOUNT).alias("balance"),
        F.max("block_number").alias("last_block"),
    )


def top_holders_at(events: DataFrame, block: int, n: int = 1000) -> DataFrame:
    """The ``n`` largest positive balances as of ``block``, ranked from 1."""
    return rank_top(balance_snapshot(events, block), "balance", n).select(
        "address", "balance", "last_block", "rank"
    )


def balance_changes_between(events: DataFrame, start: int, end: int) -> DataFrame:
    """Balances at two blocks and the change, for addresses that changed in (start, end]."""
    changes = balance_changes(transfers(events)).where(F.col("block_number") <= F.lit(end))
    zero = F.lit(0).cast(AMOUNT)
    return (
        changes.groupBy("address")
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("block_number") <= F.lit(start), F.col("change"))), zero
            ).cast(AMOUNT).alias("balance_before"),
            F.sum("change").cast(AMOUNT).alias("balance_after"),
            F.max("block_number").alias("_last"),
        )
        .where(F.col("_last") > F.lit(start))
        .select(
            "address",
            "balance_before",
            "balance_after",
            (F.col("balance_after") - F.col("balance_before")).cast(AMOUNT).alias("change"),
        )
    )


def balance_at(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Balance of each (address, block) probe at the end of that block; 0 before any change.

    Distinct probe points are looked up once and joined back, so repeated probes of a hot
    address add no work to the lookup.
    """
    history = running_balance(block_deltas(balance_changes(transfers(events))))
    p = probes.select("probe_id", address("address").alias("address"), "block_number")
    points = p.select("address", "block_number").distinct()
    found = as_of(history, points, "address", "block_number", "balance", "balance")
    return p.join(found, ["address", "block_number"], "left").select(
        "probe_id",
        "address",
        "block_number",
        F.coalesce("balance", F.lit(0).cast(AMOUNT)).alias("balance"),
    )


def to_tokens(current: DataFrame) -> DataFrame:
    """Current balances in whole tokens as exact decimal text."""
    return current.select(
        "address", "current_balance", tokens_text("current_balance").alias("tokens")
    )


def wide_token_balances(events: DataFrame) -> DataFrame:
    """Balance history exact for any 256-bit amounts, as decimal text.

    Amounts are split into three base-10^26 limbs; the limbs are summed separately (room for
    10^12 rows per sum) and carried once at the end.
    """
    t = stored_logs(events, "Transfer").select(
        address(F.col("a")["from"]).alias("from_address"),
        address(F.col("a")["to"]).alias("to_address"),
        wide.limbs(F.col("a")["value"]).alias("v"),
        "block_number",
    )
    debit = F.struct(
        F.col("from_address").alias("address"),
        *[negate(F.col("v")[f"l{i}"]).alias(f"l{i}") for i in range(wide.LIMBS)],
    )
    credit = F.struct(
        F.col("to_address").alias("address"),
        *[F.col("v")[f"l{i}"].alias(f"l{i}") for i in range(wide.LIMBS)],
    )
    limbs = [f"l{i}" for i in range(wide.LIMBS)]
    changes = t.select("block_number", F.inline(F.array(debit, credit)))
    deltas = changes.groupBy("address", "block_number").agg(
        *[F.sum(c).cast(AMOUNT).alias(c) for c in limbs]
    )
    out = running_totals(
        deltas, "address", "block_number", limbs, [f"r{c}" for c in limbs], ordinal_col="unique_id"
    )
    return out.select(
        "address",
        "block_number",
        wide.render([F.col(f"r{c}") for c in limbs]).alias("balance"),
        "unique_id",
    )


def supply_summary(events: DataFrame) -> DataFrame:
    """Minted, burned and circulating supply, holder counts and the last transfer block.

    One grouped pass per address, then one global aggregate over those rows.
    """
    per_address = (
        balance_changes(transfers(events))
        .groupBy("address")
        .agg(
            F.sum("change").alias("balance"),
            F.sum(F.when(F.col("side") == "debit", negate("change"))).alias("sent"),
            F.sum(F.when(F.col("side") == "credit", F.col("change"))).alias("received"),
            F.max("block_number").alias("last_block"),
        )
    )
    zero = F.lit(0).cast(AMOUNT)
    is_zero = F.col("address") == F.lit(ZERO_ADDRESS)
    summary = per_address.agg(
        F.coalesce(F.sum(F.when(is_zero, F.col("sent"))), zero).cast(AMOUNT).alias("minted"),
        F.coalesce(F.sum(F.when(is_zero, F.col("received"))), zero).cast(AMOUNT).alias("burned"),
        F.count_if(~is_zero & (F.col("balance") > 0)).alias("holders"),
        F.count_if(~is_zero & (F.col("balance") < 0)).alias("negative_accounts"),
        F.max("last_block").alias("last_block"),
    )
    return summary.select(
        "minted",
        "burned",
        (F.col("minted") - F.col("burned")).cast(AMOUNT).alias("supply"),
        "holders",
        "negative_accounts",
        "last_block",
    )
