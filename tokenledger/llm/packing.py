"""Best-fit packing of documents into training sequences of a fixed length.

Only the lengths matter for a good packing, and there are no more distinct lengths than tokens
in a sequence. So the packing is solved on the histogram of lengths, whose size is bounded
whatever the number of documents: Martello and Toth's dominance rules first fix every small set
that is provably at least as good as any other, then best fit places what remains. Equal
sequences are planned together as one run, and documents find their run by their rank among
those of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.llm.token_ids import ID_TYPE, encoder
from tokenledger.sources.tables import fresh_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RANK_BITS = 44


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, each document followed by ``end_id``.

    Only a longer document is cut; its first piece takes the remainder, the others are full.
    A null or empty text is the end id alone. ``ids_crc32`` is the checksum of a piece's ids as
    little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        for batch in batches:
            rows = []
            coded = tokens.encode(batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), coded):
                ids += end
                total = len(ids) // ID_TYPE.itemsize
                first = (total - 1) % capacity + 1
                stops = range(first, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = stop - (capacity if piece else first)
                    part = ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Plan:
    """Runs of equal sequences: which ranks of each length go where.

    A slot says that ``count`` items of ``length``, from rank ``first`` on, go to the sequences
    from ``sequence`` on, one each, at ``offset``.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.slots: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._used = np.zeros(capacity + 1, dtype=np.int64)

    def open(self, count: int) -> int:
        """Number ``count`` new sequences; returns the first."""
        self.sequences += count
        return self.sequences - count

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        if count:
            self.slots.append((length, int(self._used[length]), count, sequence, offset))
            self._used[length] += count

    def fix(self, lengths: list[int], count: int) -> None:
        """``count`` new sequences, each of exactly these lengths."""
        sequence, offset = self.open(count), 0
        for length in lengths:
            self.place(length, count, sequence, offset)
            offset += length


def fix_dominating_sets(counts: np.ndarray, plan: Plan) -> None:
    """Fix, from the longest length down, every set that no other set with that length beats.

    With room ``r`` beside an item: nothing fits, so it stays alone; or an item of exactly ``r``
    exists; or only one more item can fit, so the largest such is best; or at most two can fit
    and no pair holds more than the largest single one. ``counts`` keeps what is left.
    """
    capacity = plan.capacity
    for length in range(capacity, 0, -1):
        while counts[length]:
            room = capacity - length
            counts[length] -= 1  # one of them is being placed; the rest may stand beside it
            present = np.flatnonzero(counts)
            smallest = [int(s) for s in present[:3] for _ in range(min(3, int(counts[s])))][:3]
            counts[length] += 1
            inside = present[present <= room]
            if not len(inside):
                alone = int(counts[length]) if length > room else 1
                plan.fix([length], alone)
                counts[length] -= alone
                continue
            best = int(inside[-1])
            if best != room and sum(smallest[:2]) <= room:
                if len(smallest) == 3 and sum(smallest) <= room:
                    break
                if largest_pair(counts, length, room) > best:
                    break
            if best == length:
                count = int(counts[length]) // 2
            else:
                count = int(min(counts[length], counts[best]))
            # In bulk only where the choice can't change as items go: an exact fit.
            count = count if best == room else 1
            plan.fix([length, best], count)
            counts[length] -= count
            counts[best] -= count


def largest_pair(counts: np.ndarray, taken: int, room: int) -> int:
    """The largest sum up to ``room`` of two items left when one of length ``taken`` is gone."""
    left = counts.copy()
    left[taken] -= 1
    sizes = np.flatnonzero(left[: room + 1])
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        pair = int(sizes[low] + sizes[high])
        if pair > room or (low == high and left[sizes[low]] < 2):
            high -= 1
        else:
            best, low = max(best, pair), low + 1
    return best


def best_fit(counts: np.ndarray, plan: Plan) -> None:
    """Place the lengths in falling order, each where it leaves the least room.

    Sequences with the same room are kept as runs, so the steps depend on the number of
    distinct lengths and not on the number of items.
    """
    rooms: list[int] = []  # rising
    runs: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, count)

    def keep(room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in runs:
                insort(rooms, room)
                runs[room] = []
            heapq.heappush(runs[room], (sequence, count))

    for length in range(plan.capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, count = heapq.heappop(runs[room])
                if not runs[room]:
                    del runs[room]
                    rooms.pop(at)
            else:
                room = plan.capacity
                count = -(-left // (room // length))
                sequence = plan.open(count)
            each = room // length  # the fullest sequence that still fits is always the last used
            full = min(count, left // each)
            for i in range(each):
                plan.place(length, full, sequence, plan.capacity - room + i * length)
            keep(room - each * length, sequence, full)
            left -= full * each
            if full < count:
                for i in range(left):
                    plan.place(length, 1, sequence + full, plan.capacity - room + i * length)
                keep(room - left * length, sequence + full, 1)
                keep(room, sequence + full + 1, count - full - 1)
                left = 0
        counts[length] = 0


def plan_packing(histogram: dict[int, int], capacity: int) -> Plan:
    """A packing of so many items of each length (1 to ``capacity``)."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    plan = Plan(capacity)
    fix_dominating_sets(counts, plan)
    best_fit(counts, plan)
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the plan needs.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); repeated rows are
    packed once each. It is read twice, so it should be a stored table. A length that a third of
    all pieces share is ranked in many buckets, not in one task.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = np.array(sorted(plan_packing(histogram, capacity).slots), dtype=np.int64).reshape(-1, 5)
    keys = (slots[:, 0] << RANK_BITS) + slots[:, 1]

    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").count()
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sizes = sizes.select(
        "length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(sizes, ["length", "bucket"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .select(*pieces.columns, "rank")
    )

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = frame.pop("rank").to_numpy(np.int64)
            wanted = (frame["length"].to_numpy(np.int64) << RANK_BITS) + rank
            slot = slots[np.searchsorted(keys, wanted, side="right") - 1]
            yield frame.assign(sequence_id=slot[:, 3] + rank - slot[:, 1], offset=slot[:, 4])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(placed, f"{schema}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them: one row per piece with its place.

    The pieces are stored in the shared work folder, so that texts are tokenized once. An empty
    table gives no rows. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    token_pieces(docs, tokenizer_file, end_id, capacity).write.parquet(path)
    return pack(spark.read.schema(PIECES).parquet(path), capacity)
