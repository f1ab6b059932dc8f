"""Searches and key lookups over the stored log and the derived tables.

These are plain filters; over Parquet written sorted by the lookup key (see
``tokenledger.plans.store``) the range predicates prune row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.functions.columns import address, args_struct, is_json_object


def find_events(
    events: DataFrame,
    event_type: str | None = None,
    blocks: tuple[int, int] | None = None,
    args: dict[str, str] | None = None,
    contract: str | None = None,
) -> DataFrame:
    """Stored rows as stored, by type, inclusive block range, contract and argument values.

    Argument values compare ignoring case; rows whose arguments are not a JSON object never
    match an argument condition.
    """
    out = events
    if event_type is not None:
        out = out.where(F.col("event_type") == F.lit(event_type))
    if blocks is not None:
        out = out.where(F.col("block_number").between(blocks[0], blocks[1]))
    if contract is not None:
        out = out.where(F.lower("address") == F.lit(contract.lower()))
    if args:
        parsed = F.from_json("args", args_struct(tuple(args)))
        out = out.where(is_json_object("args"))
        for key, value in args.items():
            out = out.where(F.lower(parsed[key]) == F.lit(value.lower()))
    return out


def balances_changed_in_range(history: DataFrame, start: int, end: int) -> DataFrame:
    """Balance-history rows with block_number in [start, end]."""
    return history.where(F.col("block_number").between(start, end))


def holders_in_balance_range(current: DataFrame, low: int, high: int) -> DataFrame:
    """Current balances from ``low`` to ``high`` base units inclusive."""
    return current.where(
        F.col("current_balance").between(
            F.lit(Decimal(low)).cast("decimal(38,0)"), F.lit(Decimal(high)).cast("decimal(38,0)")
        )
    )


def holder_lookup(top: DataFrame, addresses: DataFrame) -> DataFrame:
    """Rank, balance and block among the top holders for a list of addresses."""
    wanted = addresses.select(address("address").alias("address")).distinct()
    return top.join(wanted, "address", "left_semi").select(
        "address", "rank", "balance", "block_number"
    )


def delegators_of_delegate(delegations: DataFrame, delegate: str) -> DataFrame:
    """The current delegations to ``delegate`` (compared ignoring case)."""
    return delegations.where(F.col("delegate") == F.lit(delegate.lower()))


def delegate_power_history(
    power: DataFrame, delegate: str, start: int, end: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """One delegate's voting-power rows with block_number in [start, end]."""
    rows = power.where(
        (F.col("delegate_address") == F.lit(delegate.lower()))
        & F.col("block_number").between(start, end)
    )
    return rows.select(*columns) if columns else rows
