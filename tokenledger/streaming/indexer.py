"""A restartable stream that indexes the raw archive into an event store.

Raw log files are read as a stream. Each micro-batch keeps the token contract's logs of the
stored kinds that decode, appends the keys the store lacks (ids above the stored maximum),
fills block times from looked-up headers, updates the derived tables and publishes all of it
with one manifest version that also records the batch id. A batch replayed after a restart is
skipped, and keys stored earlier are skipped anyway, so there is no loss and no repeat. No
watermark is used: late logs are kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenledger.plans.refresh import updated_views
from tokenledger.plans.store import (
    EventStore,
    prepare_append,
    prepare_block_times,
    prepare_rejects,
)
from tokenledger.schemas import RAW_LOGS, STORED_KINDS
from tokenledger.sources.logs import decode_logs, normalize_decoded
from tokenledger.sources.tables import stream_id


def raw_log_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int = 1
) -> DataFrame:
    """Raw log files in ``folder`` read as a stream with the fixed raw schema."""
    return (
        spark.readStream.schema(RAW_LOGS)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


class StoreIndexer:
    """The ``foreachBatch`` step appending one micro-batch of raw logs to a store."""

    def __init__(
        self,
        store: EventStore,
        event_specs: DataFrame,
        block_headers: DataFrame,
        contract: str,
        name: str = "raw_logs",
        kinds: Sequence[str] = STORED_KINDS,
        refresh: bool = True,
    ):
        self.store = store
        self.event_specs = event_specs
        self.block_headers = block_headers
        self.contract = contract.lower()
        self.name = name
        self.kinds = list(kinds)
        self.refresh = refresh
        self.checkpoint = ""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version, state = self.store.state()
        streams = state.get("streams", {})
        # Batch numbers restart with a new checkpoint, so they only compare within one stream.
        stream = stream_id(self.store.spark, self.checkpoint) if self.checkpoint else ""
        last = streams.get(self.name, {})
        if last.get("stream") == stream and batch_id <= last["batch"]:
            return
        mine = batch.where(F.lower("address") == F.lit(self.contract))
        decoded = decode_logs(mine, self.event_specs).where(F.col("event_name").isin(self.kinds))
        state = prepare_rejects(self.store, state, batch, self.event_specs, self.contract)
        now = dt.datetime.now(dt.timezone.utc)
        folder, _ = prepare_append(self.store, state, normalize_decoded(decoded), now)
        state = {**state, "log": state["log"] + [folder]}
        times = prepare_block_times(self.store, state, self.block_headers)
        state = {**state, "block_times": state["block_times"] + [times]}
        if self.refresh:
            state = updated_views(self.store, state, now)
        state["streams"] = {**streams, self.name: {"stream": stream, "batch": batch_id}}
        self.store.manifest.commit(version, state)


def start_store_indexer(
    raw_stream: DataFrame, indexer: StoreIndexer, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the indexing stream; ``checkpoint`` must be on storage shared by the cluster."""
    indexer.checkpoint = checkpoint
    writer = raw_stream.writeStream.foreachBatch(indexer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
