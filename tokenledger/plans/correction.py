"""Correcting the stored log where a better source shows it wrong.

A source that is right for some blocks (a fresh fetch after a chain reorganisation, or the node's
archive) is compared with the stored log by key. Stored rows of those blocks that the source lacks
or gives differently are taken out, and logs that the store lacks are put in. Event files are
immutable, so only files that hold a row to take out are written again, without it; all other files
stay as they are. Removed rows go to a table of their own. The corrected log, its block times and
the six derived tables are published by one manifest version, or not at all.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenledger.functions.columns import hash_hex, hash_key
from tokenledger.operators import archive, ingest
from tokenledger.operators.relational import latest_per_key
from tokenledger.plans.store import EventStore, prepare_block_times, prepare_views
from tokenledger.schemas import CHAIN_EVENTS, NORMALIZED_COLUMNS, STORED_KINDS
from tokenledger.sources.logs import normalize_decoded, normalize_events
from tokenledger.sources.tables import materialize

KEY = ["event_type", "tx_key", "log_index"]


def _one_per_key(logs: DataFrame) -> DataFrame:
    """Normalized logs with their ``tx_key``, each key once."""
    keyed = logs.select(*NORMALIZED_COLUMNS, hash_key("transaction_hash").alias("tx_key"))
    return latest_per_key(keyed, KEY, [F.col("block_number"), F.col("block_hash"), F.col("args")])


def _blocks_within(blocks: DataFrame, covered: DataFrame) -> DataFrame:
    """Those of ``blocks`` (``block_number``) that lie in a ``covered`` range.

    The last range that starts at or before a block is the only one that can hold it. Ranges are
    cut at groups of blocks, so that no window sees more than one group.
    """
    size = ingest.ID_BLOCK_GROUP
    group = lambda c: F.floor(F.col(c) / size)
    starts = covered.select(
        F.explode(F.sequence(group("first_block"), group("last_block"))).alias("_group"),
        "first_block",
        F.col("last_block").alias("_last"),
    )
    starts = starts.select(
        "_group", F.greatest("first_block", F.col("_group") * size).alias("block_number"), "_last"
    )
    asked = blocks.select(
        group("block_number").alias("_group"), "block_number", F.lit(None).cast("long").alias("_last")
    )
    order = Window.partitionBy("_group").orderBy("block_number", F.col("_last").isNull())
    latest = F.last("_last", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = starts.unionByName(asked).withColumn("_latest", latest)
    return found.where("_last IS NULL AND _latest >= block_number").select("block_number")


def compare_log(stored: DataFrame, truth: DataFrame, covered: DataFrame) -> DataFrame:
    """What is wrong with the stored log, row by row.

    ``truth`` holds each right log once and ``covered`` the blocks (``first_block``,
    ``last_block``, not overlapping) for which it is complete. Returns the stored rows of these
    blocks or with a key of ``truth``, and the logs that have no right row, with

    * ``stored_id``: the stored row's id, null for a log to put in;
    * ``action``: ``keep``, ``remove`` or ``add``;
    * ``known``: whether ``truth`` has the key.

    Of several right rows with one key, the one with the lowest id stays.
    """
    rows = stored.withColumn("tx_key", hash_key("transaction_hash"))
    within = materialize(_blocks_within(stored.select("block_number").distinct(), covered))
    # The outer bounds reach the scan, which then skips files of other blocks.
    low, high = covered.agg(F.min("first_block"), F.max("last_block")).first()
    inside = rows.where(F.col("block_number").between(low, high))
    inside = inside.join(within, "block_number", "left_semi")
    elsewhere = rows.join(truth.select(*KEY), KEY, "left_semi")
    elsewhere = elsewhere.join(within, "block_number", "left_anti")
    # Stored and right logs of a key meet in one window; a right log counts as a row of its own
    # only if nothing is stored under its key.
    given = truth.select(*KEY, F.struct(*NORMALIZED_COLUMNS).alias("_given"))
    by_key = Window.partitionBy(*KEY)
    both = inside.unionByName(elsewhere).unionByName(given, allowMissingColumns=True)
    both = both.withColumns(
        {"_right": F.max("_given").over(by_key), "_stored": F.count("id").over(by_key)}
    )
    both = both.where("id IS NOT NULL OR _stored = 0").drop("_given", "_stored")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_right.{c}")) for c in NORMALIZED_COLUMNS])
    same = F.col("id").isNotNull() & F.col("_right").isNotNull() & same
    both = both.withColumn("_same", same).withColumns(
        {
            "_turn": F.row_number().over(by_key.orderBy(F.desc("_same"), "id")),
            "_found": F.max("_same").over(by_key),
        }
    )
    # A log without a right row is put in once, beside the removal of its wrong rows.
    keep = F.col("_same") & (F.col("_turn") == 1)
    missing = F.col("_right").isNotNull() & ~F.col("_found") & (F.col("_turn") == 1)
    actions = F.array_compact(
        F.array(
            F.when(F.col("id").isNotNull(), F.when(keep, F.lit("keep")).otherwise(F.lit("remove"))),
            F.when(missing, F.lit("add")),
        )
    )
    both = both.withColumn("action", F.explode(actions))
    chosen = lambda c: F.when(F.col("action") == "add", F.col(f"_right.{c}")).otherwise(F.col(c))
    added = F.col("action") == "add"
    return both.select(
        *KEY,
        F.when(~added, F.col("id")).alias("stored_id"),
        "action",
        F.col("_right").isNotNull().alias("known"),
        *[chosen(c).alias(c) for c in NORMALIZED_COLUMNS if c not in KEY],
        *[F.when(~added, F.col(c)).alias(c) for c in ("block_timestamp", "created_at")],
        F.when(~added, F.col("_file")).alias("_file"),
    )


def _with_files(store: EventStore, paths: list[str]) -> DataFrame:
    if not paths:
        return store.raw_events({"log": []}).withColumn("_file", F.lit(None).cast("string"))
    log = store.spark.read.schema(CHAIN_EVENTS).parquet(*paths)
    return log.select("*", F.col("_metadata.file_path").alias("_file"))


def _plain(path: str) -> str:
    """A file's path as plain text, whichever way its local scheme is written."""
    return re.sub("^file:/+", "/", unquote(path))


def _without(store: EventStore, log: list[str], files: set[str]) -> tuple[list[str], list[str]]:
    """The log's paths without ``files``, and the paths of those files.

    A folder that holds one of them is listed by its remaining files.
    """
    wrong = {_plain(f) for f in files}
    kept, gone = [], []
    for path in log:
        parts = [_plain(p) for p in store.segment_events([path]).inputFiles()] if wrong else []
        if wrong.isdisjoint(parts):
            kept.append(path)
            continue
        for part in parts:
            name = part.rsplit("/", 1)[-1]
            whole = path if path.endswith(f"/{name}") else f"{path.rstrip('/')}/{name}"
            (gone if part in wrong else kept).append(whole)
    return kept, gone


def correct_log(
    store: EventStore, truth: DataFrame, covered: DataFrame, block_headers: DataFrame
) -> DataFrame:
    """Make the stored log agree with ``truth`` on the ``covered`` blocks; returns the comparison.

    A log that agrees already is left alone: nothing is written and no version published.
    """
    version, state = store.state()
    spark, now = store.spark, dt.datetime.now(dt.timezone.utc)
    folder = store.manifest.new_folder("comparisons")
    truth = materialize(_one_per_key(truth))
    compare_log(_with_files(store, state["log"]), truth, covered).write.parquet(folder)
    found = spark.read.parquet(folder)
    removed, added = found.where("action = 'remove'"), found.where("action = 'add'")
    if not found.where("action <> 'keep'").take(1):
        return found

    log, affected = _without(
        store, state["log"], {r[0] for r in removed.select("_file").distinct().collect()}
    )
    gone = removed.select(F.col("stored_id").alias("id"))
    new = []
    if affected:
        rest = store.segment_events(affected).join(gone, "id", "left_anti")
        new.append(store.manifest.new_folder("log"))
        rest.select(*CHAIN_EVENTS.fieldNames()).sortWithinPartitions(
            "event_type", "block_number", "log_index"
        ).write.parquet(new[-1])
        archived = store.manifest.new_folder("removed")
        removed.withColumnRenamed("stored_id", "id").select(
            *CHAIN_EVENTS.fieldNames(), F.lit(now).cast("timestamp").alias("removed_at")
        ).write.parquet(archived)
        state = {**state, "removed": [*state.get("removed", []), archived]}
    rows = ingest.assign_event_ids(
        added.select(*NORMALIZED_COLUMNS), store.raw_events(store.state()[1])
    )
    rows = ingest.guarded(
        rows.withColumn("block_timestamp", F.lit(None).cast("long")).withColumn(
            "created_at", F.lit(now).cast("timestamp")
        )
    )
    new.append(store.manifest.new_folder("log"))
    rows.select(*CHAIN_EVENTS.fieldNames()).sortWithinPartitions(
        "event_type", "block_number", "log_index"
    ).write.parquet(new[-1])

    state = {**state, "log": [*log, *new]}
    times = prepare_block_times(store, state, block_headers)
    state = {**state, "block_times": [*state["block_times"], times]}
    store.manifest.commit(version, prepare_views(store, state, now))
    return found


def removed_events(store: EventStore) -> DataFrame:
    """Rows that corrections took out of the log, with the time of their removal."""
    paths = store.state()[1].get("removed", [])
    schema = T.StructType([*CHAIN_EVENTS, T.StructField("removed_at", T.TimestampType())])
    if not paths:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*paths)


def _per_key(found: DataFrame) -> DataFrame:
    """One row per key of a comparison: what was stored, what the source has, and their blocks."""
    stored = F.col("stored_id").isNotNull()
    return found.groupBy(*KEY).agg(
        F.max("known").alias("known"),
        F.max(stored).alias("stored"),
        F.max(F.col("action") == "add").alias("put_in"),
        F.min(F.when(stored, F.col("block_number"))).alias("stored_block"),
        F.min(F.when(F.col("action") != "remove", F.col("block_number"))).alias("right_block"),
    )


def reorg_catch_up(store: EventStore, decoded: DataFrame, block_headers: DataFrame) -> DataFrame:
    """Replace the log's newest blocks by a fresh fetch, after a chain reorganisation.

    ``decoded`` is right for every block from its lowest one on. Returns one row per key of the
    fetched or replaced logs with its ``outcome``: ``removed``, ``added`` or ``kept``. An empty
    fetch changes nothing.
    """
    first = decoded.agg(F.min("blockNumber")).first()[0]
    last = store.raw_events().agg(F.max("block_number")).first()[0] or 0
    first = last + 1 if first is None else first
    covered = store.spark.range(1).select(
        F.lit(first).cast("long").alias("first_block"),
        F.lit(max(first, last)).cast("long").alias("last_block"),
    )
    found = _per_key(correct_log(store, normalize_events(decoded), covered, block_headers))
    outcome = F.when(~F.col("known"), "removed").when(~F.col("stored"), "added").otherwise("kept")
    return found.select(
        "event_type",
        hash_hex("tx_key").alias("transaction_hash"),
        "log_index",
        F.when(F.col("known"), F.col("right_block")).otherwise(F.col("stored_block")).alias("block_number"),
        outcome.alias("outcome"),
    )


def repair_log(
    store: EventStore,
    raw: DataFrame,
    event_specs: DataFrame,
    block_headers: DataFrame,
    contract: str,
    kinds: Sequence[str] = STORED_KINDS,
) -> DataFrame:
    """Mend the stored log by the node's archive, which is complete for every block it has.

    Returns one row per faulty key: ``missing`` from the store, ``damaged`` in it, or ``surplus``.
    Intact rows keep their ids.
    """
    logs = archive.token_logs(raw, event_specs, contract)
    truth = normalize_decoded(logs.where(F.col("event_name").isin(list(kinds))))
    blocks = raw.select(F.col("block_number").alias("first_block")).distinct()
    covered = blocks.withColumn("last_block", F.col("first_block"))
    found = _per_key(correct_log(store, truth, covered, block_headers))
    fault = (
        F.when(~F.col("known"), "surplus").when(~F.col("stored"), "missing").when(F.col("put_in"), "damaged")
    )
    return found.withColumn("fault", fault).where("fault IS NOT NULL").select(
        "event_type",
        hash_hex("tx_key").alias("transaction_hash"),
        "log_index",
        F.when(F.col("known"), F.col("right_block")).otherwise(F.col("stored_block")).alias("block_number"),
        "fault",
    )
