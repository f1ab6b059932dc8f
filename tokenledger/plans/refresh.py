"""Keeping the derived tables up to date without reading the whole log again.

An update starts from the published tables and the log segments that came after them. New transfers
change an address's history from their block on, so only the rows from there on are worked out
anew, late transfers included; current balances, delegations and voting power take in the new rows.
What differs between two versions of a table can be written as inserts, updates and deletes, for a
copy elsewhere to apply.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenledger.functions.columns import packed_address, unpacked_address
from tokenledger.operators import balances, delegation, ingest
from tokenledger.operators.relational import as_of, latest_per_key, running_totals
from tokenledger.plans.store import (
    VIEW_ORDER,
    EventStore,
    prepare_append,
    prepare_block_times,
    prepare_views,
    write_table,
)
from tokenledger.schemas import AMOUNT
from tokenledger.sources.tables import materialize

# Key columns of each derived table and the amount it is about.
VIEW_KEYS = {
    "token_balances": (["address", "block_number"], "balance"),
    "current_token_balances": (["address"], "current_balance"),
    "top_1000_holders": (["rank"], "balance"),
    "delegate_power": (["delegate_address", "block_number", "log_index"], "voting_power"),
    "current_delegate_power": (["delegate_address"], "voting_power"),
    "current_delegations": (["delegator"], "delegator_balance"),
}

# Columns that change with every refresh and say nothing about a row.
REFRESH_COLUMNS = ("unique_id", "last_refreshed")


def updated_history(history: DataFrame, deltas: DataFrame) -> DataFrame:
    """A balance history (address, block_number, balance) after more block changes.

    ``deltas`` has one ``block_change`` per address and block. Rows before an address's first new
    block are taken over as they are.
    """
    deltas = materialize(deltas)
    added = running_totals(deltas, "address", "block_number", ["block_change"], ["added"])
    added = materialize(added.select("address", "block_number", "added"))
    first = deltas.groupBy("address").agg(F.min("block_number").alias("first_new"))

    old = history.select("address", "block_number", "balance").join(first, "address", "left")
    later = F.coalesce(F.col("block_number") >= F.col("first_new"), F.lit(False))
    untouched = old.where(~later).drop("first_new")
    moved = materialize(old.where(later).drop("first_new"))
    before = latest_per_key(
        old.where(F.col("block_number") < F.col("first_new")).drop("first_new"),
        ["address"],
        [F.col("block_number").desc()],
    )

    # Old rows gain what was added up to their block; new rows start from the old balance there.
    key, zero = ["address", "block_number"], F.lit(0).cast(AMOUNT)
    gained = as_of(added, moved.select(*key), "address", "block_number", "added", "added")
    moved_on = moved.join(gained, key).withColumn("balance", F.col("balance") + F.col("added"))
    fresh = added.join(moved, key, "left_anti")
    base = as_of(
        moved.unionByName(before), fresh.select(*key), "address", "block_number", "balance", "base"
    )
    fresh = fresh.join(base, key).withColumn("balance", F.coalesce("base", zero) + F.col("added"))
    rows = [untouched, *(df.select(*key, F.col("balance").cast(AMOUNT)) for df in (moved_on, fresh))]
    return reduce(DataFrame.unionByName, rows)


def updated_balances(current: DataFrame, deltas: DataFrame) -> DataFrame:
    """Current balances after more block changes."""
    new = deltas.groupBy("address").agg(
        F.sum("block_change").alias("change"), F.max("block_number").alias("last_block")
    )
    zero = F.lit(0).cast(AMOUNT)
    balance = F.coalesce("current_balance", zero) + F.coalesce("change", zero)
    return current.join(new, "address", "full").select(
        "address",
        F.greatest("latest_block_number", "last_block").alias("latest_block_number"),
        balance.cast(AMOUNT).alias("current_balance"),
    )


def updated_views(store: EventStore, state: dict, refreshed_at: dt.datetime) -> dict:
    """``state`` with derived tables that cover its whole log, written but not yet published.

    The published tables are brought up to date from the segments that they don't cover. Without
    such tables, or if a segment that they cover was replaced, they are computed from the log.
    """
    viewed = state.get("viewed_log")
    if viewed is None or not set(viewed) <= set(state["log"]):
        return prepare_views(store, state, refreshed_at)
    spark, old = store.spark, {name: store.spark.read.parquet(p) for name, p in state["views"].items()}
    times = store.block_times(state)
    new = store.segment_events([p for p in state["log"] if p not in viewed])
    new = materialize(ingest.backfill_timestamps(new, times))
    run = store.manifest.new_folder("views")
    paths = {name: f"{run}/{name}" for name in VIEW_ORDER}

    def write(name: str, df: DataFrame) -> DataFrame:
        return write_table(store, paths[name], name, df.select(*old[name].columns))

    def timed(df: DataFrame) -> DataFrame:
        stamp = delegation.refresh_stamp(refreshed_at)
        return ingest.backfill_timestamps(df, times).withColumn("last_refreshed", stamp)

    deltas = materialize(balances.block_deltas(balances.balance_changes(balances.transfers(new))))
    history = updated_history(old["token_balances"], deltas)
    history = running_totals(history, "address", "block_number", [], [], ordinal_col="unique_id")
    write("token_balances", history)
    current = write(
        "current_token_balances", updated_balances(old["current_token_balances"], deltas)
    )
    write("top_1000_holders", balances.top_holders(current, 1000))

    power = delegation.delegate_power(new, refreshed_at)
    write("delegate_power", timed(old["delegate_power"].unionByName(power)))
    latest_power = old["current_delegate_power"].unionByName(power)
    write("current_delegate_power", timed(delegation.current_delegate_power(latest_power)))

    latest = f"{run}/latest_delegations"
    stored = spark.read.parquet(state["latest_delegations"])
    changes = stored.unionByName(delegation.delegation_changes(new))
    changes = ingest.backfill_timestamps(delegation.latest_delegations(changes), times)
    changes.write.parquet(latest)
    write("current_delegations", delegation.with_balances(spark.read.parquet(latest), current))
    return {**state, "views": paths, "viewed_log": state["log"],
            "latest_delegations": latest, "changes": {}}


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that differ between two versions of a table, which have unique keys.

    ``change`` is ``insert``, ``update`` or ``delete``; ``before`` and ``after`` hold the whole row
    in either version, null where there is none. ``REFRESH_COLUMNS`` alone make no difference.
    """
    text = {k for k in keys if isinstance(new.schema[k].dataType, T.StringType)}
    # Keys travel once, addresses packed; the whole rows are put together again after the join.
    own = [(packed_address(k) if k in text else F.col(k)).alias(k) for k in keys]
    rest = [c for c in new.columns if c not in keys]
    a, b = (
        df.select(*own, F.struct(*rest).alias(side)) for df, side in ((old, "before"), (new, "after"))
    )
    telling = [c for c in rest if c not in REFRESH_COLUMNS]
    same = reduce(and_, [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in telling])
    change = (
        F.when(F.col("before").isNull(), "insert")
        .when(F.col("after").isNull(), "delete")
        .when(~same, "update")
    )
    both = a.join(b, keys, "full").withColumn("change", change).where(F.col("change").isNotNull())
    both = both.withColumns({k: unpacked_address(k) for k in text})

    def row(side: str, columns: list[str]) -> Column:
        fields = [F.col(c if c in keys else f"{side}.{c}").alias(c) for c in columns]
        return F.when(F.col(side).isNotNull(), F.struct(*fields)).alias(side)

    return both.select(*keys, "change", row("before", old.columns), row("after", new.columns))


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` with the inserts, updates and deletes of ``table_changes``."""
    rows = changes.where("after IS NOT NULL").select("after.*")
    return old.join(changes.select(*keys), keys, "left_anti").select(*old.columns).unionByName(rows)


def refresh_changes(store: EventStore, batch: DataFrame, block_headers: DataFrame) -> DataFrame:
    """Append a normalized batch, bring the six tables up to date, and say what changed in them.

    Log, block times, tables and the changes (``view_changes`` reads them) are published together.
    Returns one row per changed row with its amounts before and after. A store without published
    tables gets them first. A batch that adds nothing changes nothing.
    """
    now = dt.datetime.now(dt.timezone.utc)
    version, state = store.state()
    if state.get("viewed_log") is None:
        version = store.manifest.commit(version, prepare_views(store, state, now))
        state = store.state()[1]
    before = state["views"]
    folder, appended = prepare_append(store, state, batch, now)
    times = prepare_block_times(store, state | {"log": [*state["log"], folder]}, block_headers)
    if appended.isEmpty() and store.spark.read.parquet(times).isEmpty():
        return _change_report(store, {})
    state = state | {
        "log": [*state["log"], folder],
        "block_times": [*state["block_times"], times],
    }
    state = updated_views(store, state, now)
    run = store.manifest.new_folder("changes")
    changes = {name: f"{run}/{name}" for name in VIEW_KEYS}
    for name, (keys, _) in VIEW_KEYS.items():
        old, new = (store.spark.read.parquet(p[name]) for p in (before, state["views"]))
        table_changes(old, new, keys).write.parquet(changes[name])
    store.manifest.commit(version, state | {"changes": changes})
    return _change_report(store, changes)


def view_changes(store: EventStore, name: str) -> DataFrame:
    """What the last batch changed in a derived table, as ``table_changes`` gives it."""
    return store.spark.read.parquet(store.state()[1]["changes"][name])


def _change_report(store: EventStore, changes: dict[str, str]) -> DataFrame:
    schema = (
        "view string, row_key string, change string, "
        f"amount_before {AMOUNT.simpleString()}, amount_after {AMOUNT.simpleString()}"
    )
    out = store.spark.createDataFrame([], schema)
    for name, path in changes.items():
        keys, amount = VIEW_KEYS[name]
        out = out.unionByName(
            store.spark.read.parquet(path).select(
                F.lit(name).alias("view"),
                F.concat_ws("/", *[F.col(k).cast("string") for k in keys]).alias("row_key"),
                "change",
                F.col(f"before.{amount}").alias("amount_before"),
                F.col(f"after.{amount}").alias("amount_after"),
            )
        )
    return out
