"""The event store: an append-only log in immutable Parquet segments, plus derived tables.

A store is a folder with a manifest (see ``tokenledger.plans.manifest``) that lists:

* ``log``: the segments of the event log, oldest first. A segment may live outside the
  store, for instance an existing log taken over as the first segment;
* ``block_times``: segments of looked-up block times. Event files are never rewritten: a
  row's missing time is filled from these at read time;
* ``views``: the folders of the six derived tables of the last refresh; ``viewed_log`` names the
  segments that they cover, so that an update reads only newer ones;
* ``streams``: for each stream writing into the store, its last committed batch id;
* ``rejects``, ``removed``: raw logs that didn't decode, and rows that corrections took out;
* ``arguments``: the index of argument values of each log segment, once there is one;
* ``fetched``, ``lookups``: the blocks fetched from a node, and the last block-time lookups.

Every change writes new folders first and then commits one manifest version, so a failed
step leaves the store as it was, and the six derived tables change together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger.operators import balances, delegation, ingest
from tokenledger.plans.argument_index import with_argument_index
from tokenledger.plans.manifest import Manifest
from tokenledger.schemas import BLOCK_TIMES, CHAIN_EVENTS, NORMALIZED_COLUMNS, REJECTS
from tokenledger.sources.logs import decode_rejects
from tokenledger.sources.tables import materialize

# Derived tables, in dependency order, with the order their files are written in.
VIEW_ORDER = {
    "token_balances": ("block_number", "address"),
    "current_token_balances": ("address",),
    "top_1000_holders": ("rank",),
    "delegate_power": ("delegate_address", "block_number", "log_index"),
    "current_delegate_power": ("delegate_address",),
    "current_delegations": ("delegator",),
}


class EventStore:
    """A store folder and its published state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = Manifest(spark, self.root)

    @classmethod
    def open(cls, spark: SparkSession, root: str, base_log: str | None = None) -> "EventStore":
        """Open a store, creating it empty (or over an existing log) if it has no manifest."""
        store = cls(spark, root)
        if not store.manifest.exists():
            store.manifest.commit(
                0,
                {"log": [base_log] if base_log else [], "block_times": [], "views": {}, "streams": {}},
            )
        return store

    def state(self) -> tuple[int, dict]:
        return self.manifest.current()

    def _read(self, paths: list[str], schema) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def raw_events(self, state: dict | None = None) -> DataFrame:
        """The stored log as written, missing block times still NULL."""
        state = state if state is not None else self.state()[1]
        return self._read(state["log"], CHAIN_EVENTS)

    def block_times(self, state: dict | None = None) -> DataFrame:
        """Looked-up block times stored so far."""
        state = state if state is not None else self.state()[1]
        return self._read(state["block_times"], BLOCK_TIMES)

    def events(self, state: dict | None = None) -> DataFrame:
        """The stored log with missing block times filled from looked-up ones."""
        state = state if state is not None else self.state()[1]
        raw = self.raw_events(state)
        if not state["block_times"]:
            return raw
        return ingest.backfill_timestamps(raw, self.block_times(state))

    def view(self, name: str) -> DataFrame:
        """A published derived table."""
        path = self.state()[1]["views"].get(name)
        if path is None:
            raise KeyError(f"{name} has not been published yet")
        return self.spark.read.parquet(path)

    def register_views(self) -> list[str]:
        """Make the published tables queryable by name in the session's SQL; returns the names.

        They show the version published now; call this again after a refresh.
        """
        names = sorted(self.state()[1]["views"])
        for name in names:
            self.view(name).createOrReplaceTempView(name)
        return names

    def clean_up(self) -> list[str]:
        """Delete superseded tables and unfinished writes that this object made; returns them.

        The log and the current tables stay. Call it between passes, when no write is under way
        and no query still reads an earlier version of the tables.
        """
        return self.manifest.remove_unnamed()

    def rejects(self) -> DataFrame:
        """Raw logs that indexing passes could not decode, each with the first reason."""
        return self._read(self.state()[1].get("rejects", []), REJECTS)

    def segment_events(self, paths: list[str]) -> DataFrame:
        return self._read(paths, CHAIN_EVENTS)


def prepare_append(
    store: EventStore, state: dict, batch: DataFrame, appended_at: dt.datetime
) -> tuple[str, DataFrame]:
    """Write the rows of a normalized batch that the store lacks to a new, unpublished segment.

    Returns the segment folder and the rows as written. Ids continue from the stored maximum;
    ``block_timestamp`` is NULL and ``created_at`` is ``appended_at``. Any row of the batch that
    breaks a per-row rule of the log fails the append, even if its key is stored already.
    """
    # Decoding a batch may be most of the work, so its rows are checked and taken from one result.
    batch = materialize(batch.select(*NORMALIZED_COLUMNS))
    ingest.require_valid(batch)
    stored = store.raw_events(state)
    fresh = ingest.new_events(batch, stored)
    with_ids = ingest.assign_event_ids(fresh, stored)
    rows = ingest.guarded(
        with_ids.withColumn("block_timestamp", F.lit(None).cast("long")).withColumn(
            "created_at", F.lit(appended_at).cast("timestamp")
        )
    ).select(*CHAIN_EVENTS.fieldNames())
    folder = store.manifest.new_folder("log")
    rows.sortWithinPartitions("event_type", "block_number", "log_index").write.parquet(folder)
    return folder, store.segment_events([folder])


def prepare_block_times(store: EventStore, state: dict, looked_up: DataFrame) -> str | None:
    """Write looked-up times of blocks that still lack one to a new, unpublished segment."""
    missing = ingest.missing_timestamp_blocks(store.raw_events(state), store.block_times(state))
    found = ingest.block_times_unique(looked_up).join(missing, "block_number", "left_semi")
    folder = store.manifest.new_folder("block_times")
    found.sortWithinPartitions("block_number").write.parquet(folder)
    return folder


def prepare_rejects(
    store: EventStore, state: dict, raw: DataFrame, event_specs: DataFrame, contract: str
) -> dict:
    """``state`` with the contract's raw logs that don't decode, each with its reason, written."""
    folder = store.manifest.new_folder("rejects")
    mine = raw.where(F.lower("address") == F.lit(contract.lower()))
    decode_rejects(mine, event_specs).write.parquet(folder)
    return {**state, "rejects": [*state.get("rejects", []), folder]}


def write_table(store: EventStore, path: str, name: str, df: DataFrame) -> DataFrame:
    """Write a derived table in its stored order and read it back, which cuts the lineage.

    Rows are computed once, before the sort, which looks at its input twice.
    """
    materialize(df).orderBy(*VIEW_ORDER[name]).write.parquet(path)
    return store.spark.read.parquet(path)


def prepare_views(store: EventStore, state: dict, refreshed_at: dt.datetime) -> dict:
    """Compute the six derived tables from the whole log into one unpublished run folder.

    Returns ``state`` with the new tables, the log segments that they cover and, for later
    updates, each delegator's latest delegation with its place in the chain.
    """
    events, times = store.raw_events(state), store.block_times(state)
    run = store.manifest.new_folder("views")
    paths = {name: f"{run}/{name}" for name in VIEW_ORDER}

    def write(name: str, df: DataFrame) -> DataFrame:
        return write_table(store, paths[name], name, df)

    def timed(df: DataFrame) -> DataFrame:
        # Only the few columns of a table meet the block times, not whole logs.
        return ingest.backfill_timestamps(df, times) if state["block_times"] else df

    history = write("token_balances", balances.token_balances(events))
    current = write("current_token_balances", balances.current_from_history(history))
    write("top_1000_holders", balances.top_holders(current, 1000))
    power = write("delegate_power", timed(delegation.delegate_power(events, refreshed_at)))
    write("current_delegate_power", delegation.current_delegate_power(power))
    latest = f"{run}/latest_delegations"
    changes = delegation.latest_delegations(delegation.delegation_changes(events))
    timed(changes).write.parquet(latest)
    delegations = delegation.with_balances(store.spark.read.parquet(latest), current)
    write("current_delegations", delegations)
    return {**state, "views": paths, "viewed_log": state["log"],
            "latest_delegations": latest, "changes": {}}


def refresh_views(
    store: EventStore, refreshed_at: dt.datetime | None = None
) -> DataFrame:
    """Recompute the six derived tables from the stored log and publish them together.

    Returns one row per published table with its row count.
    """
    version, state = store.state()
    state = prepare_views(store, state, refreshed_at or dt.datetime.now(dt.timezone.utc))
    store.manifest.commit(version, state)
    return view_counts(store.spark, state["views"])


def view_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row counts of written tables, as (view, row_count)."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view"), "row_count"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_events(
    store: EventStore, batch: DataFrame, appended_at: dt.datetime | None = None
) -> DataFrame:
    """Idempotent append of a normalized batch; returns the rows appended by this call.

    Keys already stored, and repeats within the batch, are skipped; the stored row wins.
    Nothing is visible until the manifest commit, so a failed append changes nothing.
    """
    appended_at = appended_at or dt.datetime.now(dt.timezone.utc)
    version, state = store.state()
    folder, rows = prepare_append(store, state, batch, appended_at)
    state = {**state, "log": state["log"] + [folder]}
    if "arguments" in state:
        state = with_argument_index(store, state)
    store.manifest.commit(version, state)
    return rows
