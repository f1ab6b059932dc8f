"""Packing by patterns of lengths: documents fill training sequences without padding.

Only lengths matter for the plan, so it is made on the histogram of lengths in steps of a 64th of a
sequence, a table of fixed size. Non-negative least squares finds how often to use each pattern of
up to four lengths that together fill a sequence, so that the patterns use up the histogram. The
counts are rounded down and documents take their places by rank.

What is left over, and the few documents held back for it, are laid end to end on one line, as are
the gaps that the patterns leave and as many new sequences as are needed. Where the two lines meet
decides where those documents are cut. A last, shorter sequence is split into powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.llm.token_ids import ID_TYPE, encoder
from tokenledger.sources.tables import fresh_dir

#: Lengths are planned in so many steps a sequence, with so many lengths in a pattern.
STEPS, DEPTH = 64, 4
#: Both lines are cut at multiples of so many tokens, so that tasks work on separate stretches.
STRETCH = 1 << 18
#: Documents left over are chosen by a hash of so many values.
SHARES = 256

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
ORDER = ("doc_id", "start", "length", "ids_crc32")
RESULT = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, each document followed by ``end_id``.

    All pieces of a document but the last are full. A null or empty text is the end id alone. The
    ids of a full piece are left out (null), as it is never cut.
    """
    end, full = np.array([end_id], dtype=ID_TYPE).tobytes(), capacity * ID_TYPE.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for coded in tokens.encode_parts(batch.column(1)):
                rows = []
                for ids in coded:
                    ids, doc_id = ids + end, next(doc_ids)
                    total = len(ids) // ID_TYPE.itemsize
                    for at in range(0, len(ids), full):
                        part = ids[at : at + full]
                        length = len(part) // ID_TYPE.itemsize
                        kept = part if length < capacity else None
                        start = at // ID_TYPE.itemsize
                        rows.append((doc_id, start, length, zlib.crc32(part), total, kept))
                types = [pa.int64()] * 5 + [pa.binary()]
                columns = list(zip(*rows)) or [()] * len(types)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def least_squares(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The non-negative ``x`` for which ``patterns @ x`` is closest to ``wanted``.

    The active-set method: the most useful column joins a plain least-squares fit, and columns
    that turn negative leave it. At most one column for each row of ``patterns`` stays in use.
    """
    n = patterns.shape[1]
    x, used = np.zeros(n), np.zeros(n, dtype=bool)
    slope = patterns.T @ wanted
    enough = 1e-9 * max(1.0, float(np.abs(slope).max(initial=0)))
    for _ in range(3 * n):
        slope = np.where(used, -np.inf, patterns.T @ (wanted - patterns @ x))
        if slope.max(initial=-np.inf) <= enough:
            break
        used[slope.argmax()] = True
        while True:
            fit = np.zeros(n)
            fit[used] = np.linalg.lstsq(patterns[:, used], wanted, rcond=None)[0]
            low = used & (fit <= 0)
            if not low.any():
                break
            x += (x[low] / np.maximum(x[low] - fit[low], 1e-300)).min() * (fit - x)
            used &= x > 1e-12
            x[~used] = 0
        x = fit
    return x


def plan_patterns(counts: np.ndarray, tokens: int, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns and how often to use each, for ``counts[i]`` documents of up to ``i`` steps.

    ``tokens`` is what all these documents hold. They fill no more sequences than that, so that
    the documents left over can close every gap in the patterns.
    """
    steps = len(counts) - 1
    some_left = counts > 0
    patterns = [
        [*some, steps - sum(some)]
        for depth in range(DEPTH)
        for some in combinations_with_replacement(np.flatnonzero(some_left).tolist(), depth)
        if sum(some) + (some[-1] if some else 1) <= steps and some_left[steps - sum(some)]
    ]
    if not patterns:
        return []
    table = np.array([np.bincount(p, minlength=steps + 1) for p in patterns], dtype=np.int64)
    times = least_squares(table.T.astype(float), counts.astype(float))
    times *= min(1.0, tokens / capacity / max(times.sum(), 1e-9))
    left, plan = counts.copy(), []
    for i in np.argsort(-times, kind="stable").tolist():
        at = np.flatnonzero(table[i])
        count = min(int(times[i] + 1e-6), int((left[at] // table[i][at]).min()))
        if count:
            left -= count * table[i]
            plan.append((patterns[i], count))
    return plan


def _before(df: DataFrame, value: str, name: str, *groups: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows before each one, in a fixed order.

    Rows are dealt to buckets, summed within each and then over the buckets before, so no task
    holds a whole group.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in (*ORDER, "sequence_id") if c in df.columns]
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    zero = F.lit(0).cast("long")
    up_to_here = Window.unboundedPreceding, -1
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(*up_to_here)
    totals = dealt.groupBy(*groups, "_bucket").agg(F.sum(value).alias("_sum")).select(
        *groups, "_bucket", F.coalesce(F.sum("_sum").over(earlier), zero).alias("_earlier")
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(*up_to_here)
    return (
        dealt.withColumn(name, F.coalesce(F.sum(value).over(within), zero))
        .join(totals, [*groups, "_bucket"])
        .withColumn(name, F.col(name) + F.col("_earlier"))
        .drop("_bucket", "_earlier")
    )


def _by_stretch(line: DataFrame, length: str, *moving: str) -> DataFrame:
    """Intervals ``[place, place + length)`` cut at the borders of stretches.

    The columns ``moving`` grow along an interval, as ``place`` does.
    """
    last = F.floor((F.col("place") + F.col(length) - 1) / STRETCH)
    first = F.floor(F.col("place") / STRETCH)
    cut = line.withColumn("stretch", F.explode(F.sequence(first, last)))
    ahead = F.greatest(F.col("stretch") * STRETCH - F.col("place"), F.lit(0))
    return cut.withColumns({c: F.col(c) + ahead for c in ("place", *moving)})


def fill_line(left: DataFrame, gaps: DataFrame) -> DataFrame:
    """Cut the documents of ``left`` where the gaps end that they fill one after the other.

    ``left`` has ``PIECES`` and ``place``, their place on the line; ``gaps`` has ``sequence_id``,
    ``offset``, ``room`` and ``place``.
    """
    piece = F.struct("doc_id", "start", "length", "doc_tokens", "ids")
    documents = left.select("place", "length", piece.alias("piece"), F.col("start").alias("at"))
    documents = _by_stretch(documents, "length", "at").select(
        "stretch", "place", "piece", (F.col("at") - F.col("place")).alias("shift")
    )
    spaces = _by_stretch(gaps, "room", "offset").select(
        "stretch", "place", "sequence_id", (F.col("offset") - F.col("place")).alias("move")
    )
    line = documents.unionByName(spaces, allowMissingColumns=True)
    along = Window.partitionBy("stretch").orderBy("place")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = {
        c: F.last(c, ignorenulls=True).over(so_far)
        for c in ("piece", "shift", "sequence_id", "move")
    }
    edge = (F.col("stretch") + 1) * STRETCH
    parts = line.withColumns({**latest, "until": F.coalesce(F.lead("place").over(along), edge)})
    start = F.col("place") + F.col("shift")
    ends = F.least(F.col("until") + F.col("shift"), F.col("piece.start") + F.col("piece.length"))
    width = ID_TYPE.itemsize
    taken = F.substring(
        F.col("piece.ids"),
        ((F.col("from") - F.col("piece.start")) * width + 1).cast("int"),
        (F.col("length") * width).cast("int"),
    )
    return (
        parts.withColumns({"from": start, "length": ends - start})
        .where("length > 0 AND sequence_id IS NOT NULL")
        .select(
            "piece.doc_id",
            F.col("from").alias("start"),
            "length",
            F.crc32(taken).alias("ids_crc32"),
            "piece.doc_tokens",
            "sequence_id",
            (F.col("place") + F.col("move")).alias("offset"),
        )
    )


def _last_sequences(first: int, place: int, tokens: int) -> list[tuple[int, int, int, int]]:
    """Sequences for the last ``tokens``, each as long as the greatest power of two that fits."""
    out = []
    while tokens:
        room = 1 << (tokens.bit_length() - 1)
        out.append((first + len(out), 0, room, place))
        place, tokens = place + room, tokens - room
    return out


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """The places of ``pieces`` (a stored table as of ``document_pieces``) in sequences."""
    spark = pieces.sparkSession
    step = -(-capacity // STEPS)
    full = F.col("length") == capacity
    pieces = pieces.withColumns(
        {
            "steps": F.when(full, 0).otherwise(F.ceil(F.col("length") / step)).cast("int"),
            "share": F.pmod(F.hash(*ORDER), F.lit(SHARES)),
        }
    )
    counts = np.zeros((-(-capacity // step) + 1, SHARES), dtype=np.int64)
    tokens = np.zeros_like(counts)
    sizes = pieces.groupBy("steps", "share").agg(F.count("*").alias("n"), F.sum("length").alias("t"))
    for row in sizes.collect():
        counts[row["steps"], row["share"]] = row["n"]
        tokens[row["steps"], row["share"]] = row["t"]
    full_pieces, counts[0], tokens[0] = int(counts[0].sum()), 0, 0

    # Which ranks of each length stand where in which sequences: at most some hundred rows.
    slots, sequences = [(0, 0, full_pieces, 0, 0)], full_pieces
    used = np.zeros(len(counts), dtype=np.int64)
    for pattern, count in plan_patterns(counts.sum(axis=1), int(tokens.sum()), capacity):
        for position, length in enumerate(pattern):
            slots.append((length, int(used[length]), count, sequences, position))
            used[length] += count
        sequences += count
    # Of each length, the documents in the first shares are left over for the line.
    over = counts.sum(axis=1) - used
    shares = (np.cumsum(counts, axis=1) < over[:, None]).sum(axis=1) + (over > 0)
    left_over = F.col("share") < F.get(F.lit(shares.tolist()), F.col("steps"))
    line_tokens = int(tokens[np.arange(SHARES) < shares[:, None]].sum())

    table = spark.createDataFrame(
        slots, "of_steps int, first long, count long, sequence long, position int"
    )
    whole = pieces.where(~left_over).drop("ids", "share").withColumn("one", F.lit(1))
    whole = _before(whole, "one", "rank", "steps").join(F.broadcast(table), (
        (F.col("steps") == F.col("of_steps"))
        & (F.col("rank") >= F.col("first"))
        & (F.col("rank") < F.col("first") + F.col("count"))
    ))
    whole = whole.withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
    earlier = Window.partitionBy("sequence_id").orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0).cast("long"))
    path = fresh_dir(spark, "places")
    whole.withColumn("offset", offset).select(*RESULT).write.parquet(path)
    whole = spark.read.parquet(path)
    if not line_tokens:
        return whole

    gaps = whole.groupBy("sequence_id").agg(F.sum("length").alias("offset"))
    gaps = gaps.withColumn("room", capacity - F.col("offset")).where("room > 0")
    gap_tokens = gaps.agg(F.sum("room")).first()[0] or 0
    new, rest = divmod(line_tokens - gap_tokens, capacity)
    i, lit = F.col("id"), lambda n: F.lit(n).cast("long")
    gaps = _before(gaps, "room", "place").select("sequence_id", "offset", "room", "place")
    gaps = gaps.union(
        spark.range(new).select(
            i + sequences, lit(0), lit(capacity), i * capacity + gap_tokens
        )
    ).union(
        spark.createDataFrame(
            _last_sequences(sequences + new, gap_tokens + new * capacity, rest), gaps.schema
        )
    )
    left = _before(pieces.where(left_over).drop("steps", "share"), "length", "place")
    return whole.unionByName(fill_line(left, gaps))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them: one row per piece with its place.

    Every id lies in exactly one piece. A null or empty text is its end id alone, longer documents
    than a sequence are cut, rows with equal ids are packed once each, and an empty table gives no
    rows. Other columns of ``docs`` are ignored. The pieces are stored in the shared work folder,
    so that texts are tokenized once.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    pieces = document_pieces(docs, tokenizer_file, end_id, capacity)
    pieces.write.option("compression", "zstd").parquet(path)
    return pack(spark.read.schema(PIECES).parquet(path), capacity)
