"""Token-id files compressed with a static range asymmetric numeral system (rANS).

``write_token_file`` tokenizes documents in id order and writes segments of a few million ids.
A segment has one frequency table, shared by its blocks; each block is coded by itself over
interleaved lanes, whose states are saved at checkpoints. A reader can start at any checkpoint,
and every stretch between two checkpoints has a checksum. Segments are rows of a Parquet table,
so Spark commits them atomically and decodes them in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenledger.llm.token_ids import ID_TYPE, encoder

LANES = 1024
CHECKPOINT_STEPS = 128
BLOCK_STEPS = 256
SEGMENT_TOKENS = 2_000_000
LOWEST = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)

SEGMENT_SCHEMA = (
    "part long, part_start long, n_tokens long, doc_ids array<long>, lengths array<int>,"
    " scale_bits int, symbols binary, frequencies binary,"
    " blocks array<struct<n_tokens:int,words:binary,"
    "checkpoints:array<struct<step:int,word:int,states:binary,crc32:long>>>>"
)
ARROW_SEGMENT = pa.schema(
    [
        ("part", pa.int64()),
        ("part_start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("scale_bits", pa.int32()),
        ("symbols", pa.binary()),
        ("frequencies", pa.binary()),
        (
            "blocks",
            pa.list_(
                pa.struct(
                    [
                        ("n_tokens", pa.int32()),
                        ("words", pa.binary()),
                        (
                            "checkpoints",
                            pa.list_(
                                pa.struct(
                                    [
                                        ("step", pa.int32()),
                                        ("word", pa.int32()),
                                        ("states", pa.binary()),
                                        ("crc32", pa.int64()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def frequency_table(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """``(scale_bits, symbols, frequencies)``: the ids that occur, ascending, and their shares
    of ``2**scale_bits``, each at least 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    bits = max(16, int(len(symbols)).bit_length() + 2)
    total = 1 << bits
    shares = np.maximum(1, counts * (total - len(symbols)) // max(1, counts.sum()))
    spare = total - int(shares.sum())
    # What rounding left over goes to the most frequent id.
    if len(shares):
        shares[np.argmax(shares)] += spare
    return bits, symbols.astype(ID_TYPE), shares.astype(ID_TYPE)


class Coder:
    """Encodes and decodes blocks by one frequency table."""

    def __init__(self, bits: int, symbols: np.ndarray, frequencies: np.ndarray):
        self.bits = np.uint64(bits)
        self.symbols = symbols
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.frequencies)[:-1]]).astype(np.uint64)
        self.limits = self.frequencies << np.uint64(63 - bits)
        self._slots: np.ndarray | None = None
        self._ranks: np.ndarray | None = None

    def encode(self, ids: np.ndarray) -> dict:
        """One block: its words and checkpoints, the first of them at its start."""
        if self._ranks is None:
            self._ranks = np.zeros(int(self.symbols.max(initial=0)) + 1, dtype=np.uint32)
            self._ranks[self.symbols] = np.arange(len(self.symbols), dtype=np.uint32)
        ranks = self._ranks[ids]
        steps = -(-len(ids) // LANES)
        state = np.full(LANES, LOWEST, dtype=np.uint64)
        words: list[np.ndarray] = []
        written, saved = 0, []
        for step in range(steps - 1, -1, -1):
            at = ranks[step * LANES : (step + 1) * LANES]
            x, f = state[: len(at)], self.frequencies[at]
            full = x >= self.limits[at]
            out = x[full]
            words.append(out.astype(ID_TYPE))
            written += len(out)
            x[full] = out >> WORD_BITS
            whole = x // f
            state[: len(at)] = (whole << self.bits) + (x - whole * f) + self.starts[at]
            if step % CHECKPOINT_STEPS == 0:
                part = ids[step * LANES : (step + CHECKPOINT_STEPS) * LANES]
                crc = zlib.crc32(part.astype(ID_TYPE).tobytes())
                saved.append((step, written, state.astype("<u8").tobytes(), crc))
        return {
            "n_tokens": len(ids),
            "words": np.concatenate(words[::-1] or [np.zeros(0, ID_TYPE)]).tobytes(),
            "checkpoints": [
                {"step": s, "word": written - w, "states": x, "crc32": c}
                for s, w, x, c in reversed(saved)
            ],
        }

    def decode(self, block: dict, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from checkpoint ``first`` up to checkpoint ``last`` (by default the end)."""
        if self._slots is None:
            self._slots = np.repeat(
                np.arange(len(self.symbols), dtype=np.uint32), self.frequencies.astype(np.int64)
            )
        words = np.frombuffer(block["words"], dtype=ID_TYPE)
        mask, out = np.uint64((1 << int(self.bits)) - 1), []
        for point in block["checkpoints"][first:last]:
            state = np.frombuffer(point["states"], dtype="<u8").copy()
            begin, word = point["step"] * LANES, point["word"]
            end = min(block["n_tokens"], begin + CHECKPOINT_STEPS * LANES)
            ids = np.empty(end - begin, dtype=ID_TYPE)
            for at in range(0, end - begin, LANES):
                x = state[: min(LANES, end - begin - at)]
                slot = x & mask
                rank = self._slots[slot]
                ids[at : at + len(x)] = self.symbols[rank]
                x[:] = self.frequencies[rank] * (x >> self.bits) + slot - self.starts[rank]
                low = np.flatnonzero(x < LOWEST)
                x[low] = (x[low] << WORD_BITS) | words[word : word + len(low)]
                word += len(low)
            if zlib.crc32(ids.tobytes()) != point["crc32"]:
                raise ValueError("a token block is damaged: its checksum differs")
            out.append(ids)
        return np.concatenate(out or [np.zeros(0, ID_TYPE)])


def encode_segment(ids: np.ndarray) -> dict:
    """The shared table and the blocks of one run of ids."""
    bits, symbols, frequencies = frequency_table(ids)
    coder, size = Coder(bits, symbols, frequencies), BLOCK_STEPS * LANES
    return {
        "n_tokens": len(ids),
        "scale_bits": bits,
        "symbols": symbols.tobytes(),
        "frequencies": frequencies.tobytes(),
        "blocks": [coder.encode(ids[at : at + size]) for at in range(0, len(ids), size)],
    }


def decode_segment(segment: dict) -> np.ndarray:
    """All ids of a segment."""
    coder = Coder(
        segment["scale_bits"],
        np.frombuffer(segment["symbols"], dtype=ID_TYPE),
        np.frombuffer(segment["frequencies"], dtype=ID_TYPE),
    )
    return np.concatenate(
        [coder.decode(b) for b in segment["blocks"]] or [np.zeros(0, dtype=ID_TYPE)]
    )


def write_token_file(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the ids of every text to the new folder ``path``, in ascending id order.

    ``end_id`` follows each document. A null or empty text gives the end id alone. Rows with
    equal ids are all written, next to each other. An empty table writes an empty file.
    """
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        part, start, size = None, 0, 0
        doc_ids: list[int | None] = []
        data: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal start, size
            row = encode_segment(np.frombuffer(b"".join(data), dtype=ID_TYPE)) | {
                "part": part,
                "part_start": start,
                "doc_ids": list(doc_ids),
                "lengths": [len(x) // ID_TYPE.itemsize for x in data],
            }
            start, size = start + row["n_tokens"], 0
            doc_ids.clear()
            data.clear()
            return pa.RecordBatch.from_pylist([row], schema=ARROW_SEGMENT)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            if part is None and ids:
                part = ids[0]
            for doc_id, coded in zip(ids, tokens.encode(batch.column(1))):
                doc_ids.append(doc_id)
                data.append(coded + end)
                size += len(data[-1]) // ID_TYPE.itemsize
                if size >= SEGMENT_TOKENS:
                    yield flush()
            # Arrow would keep the memory of its tables, which the segments and other workers need.
            pa.default_memory_pool().release_unused()
        if data:
            yield flush()

    (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(segments, SEGMENT_SCHEMA)
        .write.parquet(path)
    )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids`` (binary, little-endian unsigned 32-bit, with the end id)."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                data = decode_segment(segment).tobytes()
                cuts = np.concatenate([[0], np.cumsum(segment["lengths"], dtype=np.int64)])
                places = (cuts * ID_TYPE.itemsize).tolist()
                for at in range(0, len(segment["doc_ids"]), 1000):
                    ids = segment["doc_ids"][at : at + 1000]
                    near = places[at : at + len(ids) + 1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([segment["part"]] * len(ids), pa.int64()),
                            pa.array(ids, pa.int64()),
                            pa.array(cuts[at : at + len(ids)] + segment["part_start"]),
                            pa.array([data[a:b] for a, b in zip(near, near[1:])], pa.binary()),
                        ],
                        names=["part", "doc_id", "place", "ids"],
                    )

    # One row for each partition that was written, so this stays small enough to broadcast.
    parts = stored.groupBy(F.col("part").alias("of_part")).agg(F.sum("n_tokens").alias("n"))
    order = Window.orderBy(F.asc_nulls_first("of_part")).rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("of_part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    read = stored.mapInArrow(documents, "part long, doc_id long, place long, ids binary")
    return read.join(F.broadcast(before), F.col("part").eqNullSafe(F.col("of_part"))).select(
        "doc_id", (F.col("place") + F.col("before")).alias("start"), "ids"
    )
