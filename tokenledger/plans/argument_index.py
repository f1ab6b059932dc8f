"""An index of the log's argument values, so that a search reads only files that hold them.

For each segment of the log it has a small table of its own with a row for each argument value and
data file: where the value occurs, from which block to which, and how often. Amounts aren't
indexed, as nearly every log has its own. The tables are sorted by value and have Bloom filters, so
a lookup reads little of them. Segments without an index, for instance after a compaction, are
searched in full until ``index_arguments`` runs again; results are the same either way.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.functions.columns import args_struct
from tokenledger.operators import search
from tokenledger.schemas import AMOUNT_ARGS, KIND_ARGS

if TYPE_CHECKING:
    from tokenledger.plans.store import EventStore

INDEXED_ARGS = tuple(sorted({k for keys in KIND_ARGS.values() for k in keys} - set(AMOUNT_ARGS)))


def argument_places(events: DataFrame) -> DataFrame:
    """``argument``, ``value`` (lower case), ``event_type``, ``file``, ``first_block``,
    ``last_block`` and ``logs`` for each argument value in each data file of ``events``."""
    parsed = F.from_json("args", args_struct(INDEXED_ARGS))
    entries = [
        F.struct(F.lit(k).alias("argument"), F.lower(parsed[k]).alias("value")) for k in INDEXED_ARGS
    ]
    placed = events.select(
        "event_type",
        "block_number",
        F.col("_metadata.file_name").alias("file"),
        F.inline(F.array(*entries)),
    )
    return (
        placed.where(F.col("value").isNotNull())
        .groupBy("argument", "value", "event_type", "file")
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.count(F.lit(1)).alias("logs"),
        )
    )


def _by_value(places: DataFrame) -> DataFrame:
    """``places`` with each value in one file, sorted within it.

    They are dealt out by hash, as ranges would send a sample of each segment to Spark's driver.
    """
    return places.repartition("value").sortWithinPartitions("value")


def with_argument_index(store: EventStore, state: dict) -> dict:
    """``state`` with an index written for each log segment that lacks one."""
    known = state.get("arguments", {})
    index = {path: known[path] for path in state["log"] if path in known}
    for path in state["log"]:
        if path not in index:
            folder = store.manifest.new_folder("arguments")
            places = argument_places(store.segment_events([path]))
            _by_value(places).write.option(
                "parquet.bloom.filter.enabled#value", "true"
            ).parquet(folder)
            index[path] = folder
    return {**state, "arguments": index}


def index_arguments(store: EventStore) -> None:
    """Index the segments of the log that lack it. From then on, appends index what they add."""
    version, state = store.state()
    store.manifest.commit(version, with_argument_index(store, state))


def _files(
    store: EventStore,
    index: dict[str, str],
    event_type: str | None,
    blocks: tuple[int, int] | None,
    args: dict[str, str],
) -> list[str]:
    """The data files of the indexed segments that may hold a log with all of ``args``."""
    segments = {folder.rsplit("/", 1)[-1]: path for path, folder in index.items()}
    places = store.spark.read.parquet(*index.values()).withColumn(
        "segment", F.element_at(F.split("_metadata.file_path", "/"), -2)
    )
    wanted = F.lit(False)
    for key, value in args.items():
        wanted = wanted | ((F.col("argument") == key) & (F.col("value") == value.lower()))
    places = places.where(wanted)
    if event_type is not None:
        places = places.where(F.col("event_type") == F.lit(event_type))
    if blocks is not None:
        places = places.where((F.col("last_block") >= blocks[0]) & (F.col("first_block") <= blocks[1]))
    found = (
        places.groupBy("segment", "file", "event_type")
        .agg(F.count_distinct("argument").alias("met"))
        .where(F.col("met") == len(args))
        .select("segment", "file")
        .distinct()
    )
    # File names only: Spark's driver lists the files of every table it reads.
    paths = ((segments[r["segment"]], r["file"]) for r in found.collect())
    return sorted(path if path.endswith(f"/{file}") else f"{path}/{file}" for path, file in paths)


def find_events(
    store: EventStore,
    event_type: str | None = None,
    blocks: tuple[int, int] | None = None,
    args: dict[str, str] | None = None,
    contract: str | None = None,
) -> DataFrame:
    """``search.find_events`` over the store's log, reading only files that may hold the values."""
    _, state = store.state()
    indexed = {k: v for k, v in (args or {}).items() if k in INDEXED_ARGS}
    index = {path: folder for path, folder in state.get("arguments", {}).items() if path in state["log"]}
    paths = state["log"]
    if indexed and index:
        paths = [path for path in paths if path not in index]
        paths += _files(store, index, event_type, blocks, indexed)
    return search.find_events(store.segment_events(paths), event_type, blocks, args, contract)
