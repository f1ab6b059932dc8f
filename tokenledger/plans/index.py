"""Indexing passes over an event store: first build, catch-up pass and time backfill.

Each pass writes its new segments and derived tables first and commits them with one
manifest version at the end, so a pass that fails or is stopped leaves the store as it was,
and running it again appends only what is still missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.operators import archive, ingest
from tokenledger.plans import coverage
from tokenledger.plans.argument_index import with_argument_index
from tokenledger.plans.refresh import updated_views
from tokenledger.plans.store import (
    EventStore,
    prepare_append,
    prepare_block_times,
    prepare_rejects,
)
from tokenledger.schemas import STORED_KINDS
from tokenledger.sources import headers as header_source
from tokenledger.sources.logs import fetch_logs, normalize_decoded, normalize_events
from tokenledger.sources.tables import materialize


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _finish_pass(
    store: EventStore, version: int, state: dict, batch: DataFrame, block_headers: DataFrame
) -> DataFrame:
    """Append ``batch``, fill block times, rebuild the derived tables, publish; return new rows."""
    now = _now()
    folder, appended = prepare_append(store, state, batch, now)
    state = {**state, "log": state["log"] + [folder]}
    times = prepare_block_times(store, state, block_headers)
    state = {**state, "block_times": state["block_times"] + [times]}
    if "arguments" in state:
        state = with_argument_index(store, state)
    store.manifest.commit(version, updated_views(store, state, now))
    return ingest.backfill_timestamps(appended, store.block_times(state))


def fetched_batch(
    decoded: DataFrame,
    cursors: DataFrame,
    head: int,
) -> DataFrame:
    """Decoded logs of each kind from its resume point through ``head``.

    ``cursors`` has one row per stored kind, so broadcasting it is bounded.
    """
    joined = decoded.join(
        F.broadcast(cursors.withColumnRenamed("event_type", "event")), "event"
    )
    return joined.where(
        (F.col("blockNumber") >= F.col("next_block")) & (F.col("blockNumber") <= F.lit(head))
    ).drop("next_block")


def incremental_index(
    store: EventStore,
    decoded: DataFrame,
    block_headers: DataFrame,
    start_block: int,
    head: int,
    kinds: Sequence[str] = STORED_KINDS,
) -> DataFrame:
    """One catch-up pass: resume per kind, append new logs, fill times, refresh, publish.

    Returns the appended rows with their block times where known.
    """
    version, state = store.state()
    cursors = ingest.resume_points(store.raw_events(state), start_block, kinds)
    batch = normalize_events(fetched_batch(decoded, cursors, head))
    return _finish_pass(store, version, state, batch, block_headers)


def initial_index(
    store: EventStore,
    raw: DataFrame,
    event_specs: DataFrame,
    block_headers: DataFrame,
    contract: str,
    start_block: int,
    head: int,
    kinds: Sequence[str] = STORED_KINDS,
) -> DataFrame:
    """First build of a store from the raw archive; an existing store is kept as it is.

    Returns the stored log.
    """
    version, state = store.state()
    if state["log"] or state["views"]:
        return store.events(state)
    logs = archive.token_logs(raw, event_specs, contract).where(
        F.col("event_name").isin(list(kinds))
        & F.col("block_number").between(start_block, head)
    )
    state = prepare_rejects(store, state, raw, event_specs, contract)
    _finish_pass(store, version, state, normalize_decoded(logs), block_headers)
    return store.events()


def backfill_block_times(store: EventStore, block_headers: DataFrame) -> DataFrame:
    """Look up blocks whose stored rows lack a time, store the times found, report all.

    A block is asked once while neither its rows nor an earlier lookup give its time; failures
    are reported and retried by the next run, as they are not stored.
    """
    version, state = store.state()
    requested = ingest.missing_timestamp_blocks(store.raw_events(state), store.block_times(state))
    results = header_source.lookup_block_times(requested, block_headers)
    state, written = _store_lookups(store, state, results)
    store.manifest.commit(version, state)
    return written


def _store_lookups(store: EventStore, state: dict, results: DataFrame) -> tuple[dict, DataFrame]:
    """``state`` with the times that were found and how many lookups succeeded and failed."""
    folder = store.manifest.new_folder("lookups")
    results.sortWithinPartitions("block_number").write.parquet(folder)
    written = store.spark.read.parquet(folder)
    found = store.manifest.new_folder("block_times")
    times = written.where(F.col("error").isNull()).select("block_number", "block_timestamp")
    times.write.parquet(found)
    counts = header_source.lookup_summary(written).first().asDict()
    return {**state, "block_times": [*state["block_times"], found], "lookups": counts}, written


def update(
    store: EventStore,
    fetch,
    fetch_time,
    start_block: int,
    head: int,
    kinds: Sequence[str] = STORED_KINDS,
    chunk_size: int = 100_000,
    skip_failed: bool = False,
) -> DataFrame:
    """One catch-up pass against a node: fetch missing ranges, append, look up times, refresh.

    ``fetch(event_type, start, end)`` returns decoded logs of a block range and
    ``fetch_time(block_number)`` a block's Unix time; both run in the tasks. Failed time
    lookups stay NULL and are asked again by the next pass; a failed log fetch fails the pass,
    which then leaves the store as it was. Returns the appended rows.
    """
    version, state = store.state()
    covered = state.get("fetched")
    if covered is None:
        cursors = ingest.resume_points(store.raw_events(state), start_block, kinds).collect()
        covered = {r.event_type: [[start_block, r.next_block - 1]] for r in cursors}
    wanted = {k: coverage.without([[start_block, head]], covered.get(k, [])) for k in kinds}
    ranges = coverage.fetch_ranges(store.spark, wanted, chunk_size)
    fetched = materialize(fetch_logs(ranges, fetch, keep_failures=skip_failed))
    failed: dict[str, list] = {}
    if skip_failed:
        for row in fetched.where("failed IS NOT NULL").select("failed.*").collect():
            failed.setdefault(row.event_type, []).append([row.first, row["last"]])
        fetched = fetched.where("failed IS NULL").drop("failed")
    state = state | {
        "fetched": {
            **covered,
            **{
                k: coverage.merged([*covered.get(k, []), *coverage.without(v, failed.get(k, []))])
                for k, v in wanted.items()
            },
        }
    }
    now = _now()
    folder, appended = prepare_append(store, state, normalize_events(fetched), now)
    state = {**state, "log": state["log"] + [folder]}
    requested = ingest.missing_timestamp_blocks(store.raw_events(state), store.block_times(state))
    state, _ = _store_lookups(store, state, header_source.fetch_block_times(requested, fetch_time))
    if "arguments" in state:
        state = with_argument_index(store, state)
    store.manifest.commit(version, updated_views(store, state, now))
    return ingest.backfill_timestamps(appended, store.block_times(state))
