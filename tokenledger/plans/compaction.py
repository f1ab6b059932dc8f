"""Rewriting the small files that indexing passes leave in the log into few large ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.plans.store import EventStore
from tokenledger.schemas import CHAIN_EVENTS

FILE_BYTES = 256 << 20


def _files(store: EventStore, path: str) -> list[tuple[str, int]]:
    """The data files of a log segment with their sizes."""
    at = store.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration())
    if not files.getFileStatus(at).isDirectory():
        return [(path, files.getFileStatus(at).getLen())]
    found = [(f.getPath().getName(), f.getLen()) for f in files.listStatus(at)]
    return [(f"{path}/{name}", size) for name, size in found if name[0] not in "._"]


def _by_type(store: EventStore, log: list[str]) -> DataFrame:
    """Rows and data files of each event type."""
    rows = store.segment_events(log)
    if log:
        rows = rows.select("event_type", F.col("_metadata.file_path").alias("file"))
    else:
        rows = rows.select("event_type", F.lit("").alias("file"))
    per_file = rows.groupBy("event_type", "file").count()
    return per_file.groupBy("event_type").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("files")
    )


def _merged(events: DataFrame, files: int) -> DataFrame:
    """``events`` in chain order in so many parts.

    Dealt out even for one part, so that many tasks read the small files and not one all of them.
    """
    return events.select(*CHAIN_EVENTS.fieldNames()).repartitionByRange(
        files, "block_number"
    ).sortWithinPartitions("block_number", "log_index")


def compact_log(store: EventStore, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the log's files below half of ``file_bytes`` by event type and block range.

    No row changes. Larger files stay where they are. The merged files replace the small ones in one
    manifest version, so an interrupted run changes nothing, and readers that began earlier keep
    theirs until the next clean-up. Returns rows and files before and after for each event type.
    """
    version, state = store.state()
    log, before = state["log"], _by_type(store, state["log"]).collect()  # one row for each type
    parts = {path: _files(store, path) for path in log}
    small = [file for files in parts.values() for file in files if file[1] < file_bytes / 2]
    if len(small) > 1:
        kept = []
        for path, files in parts.items():
            large = [name for name, size in files if size >= file_bytes / 2]
            kept += [path] if len(large) == len(files) else large
        rows = store.segment_events([name for name, _ in small])
        counts = _by_type(store, [name for name, _ in small]).collect()
        share = sum(size for _, size in small) / max(sum(c.row_count for c in counts), 1)
        for c in counts:
            wanted = min(c.files, max(1, math.ceil(c.row_count * share / file_bytes)))
            mine = rows.where(F.col("event_type").eqNullSafe(F.lit(c.event_type)))
            kept.append(store.manifest.new_folder("log"))
            _merged(mine, wanted).write.parquet(kept[-1])
        # Derived tables that covered the whole log still do.
        viewed = kept if state.get("viewed_log") == log else None
        store.manifest.commit(version, {**state, "log": kept, "viewed_log": viewed})
        log = kept
    files = {c.event_type: c.files for c in before}
    was = store.spark.createDataFrame(list(files.items()), "of string, files_before long")
    return _by_type(store, log).join(
        F.broadcast(was), F.col("event_type").eqNullSafe(F.col("of"))
    ).select("event_type", "row_count", "files_before", F.col("files").alias("files_after"))
