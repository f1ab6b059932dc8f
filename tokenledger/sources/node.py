"""A node's logs as a Spark data source, for batch reads and for streams that follow the chain.

After ``register_node(spark, fetch, head)``, ``spark.read.format("node_logs")`` reads a range of
blocks and ``spark.readStream.format("node_logs")`` goes on with each new block. A stream's offset is
the next block to fetch, so it restarts from its checkpoint without a gap. Options: ``start`` (first
block), ``end`` (last block of a batch read; by default the head), ``chunk`` (blocks asked for at once)
and ``confirmations`` (newest blocks left alone, as they may still be replaced).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from tokenledger.schemas import CHUNK_SIZE, DECODED_LOGS, STORED_KINDS
from tokenledger.sources.logs import log_reader


def register_node(
    spark: SparkSession,
    fetch: Callable[[str, int, int], Iterable[dict]],
    head: Callable[[], int],
    kinds: Sequence[str] = STORED_KINDS,
    name: str = "node_logs",
) -> None:
    """Register the data source ``name``, whose rows are a node's decoded logs of the given kinds.

    ``fetch(event_type, start, end)`` returns the logs of an inclusive block range and runs in the
    tasks; ``head()`` returns the node's newest block. A range that fails, for instance as it has more
    logs than the node returns at once, is fetched in halves; a single block that fails ends the read.
    """
    decoded, schema, chunk_size = log_reader(), DECODED_LOGS, CHUNK_SIZE

    def in_halves(kind, start, end):
        try:
            return [decoded(log) for log in fetch(kind, start, end)]
        except Exception:
            if start >= end:
                raise
        middle = (start + end) // 2
        return in_halves(kind, start, middle) + in_halves(kind, middle + 1, end)

    def ranges(start, end, chunk):
        """Partitions for the blocks from ``start`` to before ``end``."""
        return [
            InputPartition((kind, first, min(first + chunk, end) - 1))
            for kind in kinds
            for first in range(start, end, chunk)
        ]

    def rows(partition):
        for log in in_halves(*partition.value):
            yield tuple(log[field.name] for field in schema)

    class Blocks:
        def __init__(self, options):
            self.start = int(options.get("start", 0))
            self.end = options.get("end")
            self.chunk = int(options.get("chunk", chunk_size))
            self.confirmations = int(options.get("confirmations", 0))
            self.latest = self.start

        def next_block(self):
            return head() - self.confirmations + 1

    class BatchReader(Blocks, DataSourceReader):
        def partitions(self):
            end = self.next_block() if self.end is None else int(self.end) + 1
            return ranges(self.start, end, self.chunk) or [InputPartition(None)]

        def read(self, partition):
            return iter(()) if partition.value is None else rows(partition)

    class StreamReader(Blocks, DataSourceStreamReader):
        def initialOffset(self):
            return {"block": self.start}

        def latestOffset(self):
            # A node behind a load balancer may answer with an older head than before.
            self.latest = max(self.latest, self.next_block())
            return {"block": self.latest}

        def partitions(self, start, end):
            return ranges(start["block"], end["block"], self.chunk)

        def read(self, partition):
            return rows(partition)

    class NodeLogs(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema

        def reader(self, schema):
            return BatchReader(self.options)

        def streamReader(self, schema):
            return StreamReader(self.options)

    spark.dataSource.register(NodeLogs)
