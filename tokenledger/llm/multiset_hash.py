"""Order-free fingerprints of documents that can be kept up to date paragraph by paragraph.

A paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, each lane modulo a power of two. So the order of paragraphs does not
matter, and adding or removing one adds or subtracts its vector (``combine``, ``remove``).

The vector has two parts. Six lanes of 40 bits hash the whole paragraph: they tell whether two
documents have the same paragraphs. Another 120 lanes of 16 bits sum random bits of its clauses: the
difference of two such sums tells how much two documents have in common (``likeness``).
Everything runs in built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.llm.texts import whole_text

STRONG_LANES = 6
STRONG_BITS = (1 << 40) - 1
#: Each long of the second part holds three lanes of 16 bits, 20 bits apart, so that sums of up
#: to 2**20 clauses cannot run from one lane into the next.
LANE_AT = (0, 20, 40)
SAMPLED_LONGS = 40
ONE_PER_LANE = sum(1 << at for at in LANE_AT)
LANE_BITS = sum(0xFFFF << at for at in LANE_AT)
PARAGRAPHS_AT_ONCE = 1 << 12
CLAUSES_AT_ONCE = 1 << 7
CLAUSE_END = r"[^\p{L}\p{N}\s'-]+\s*"


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _vector_parts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Partial sums of each text's clause and paragraph vectors."""
    digest = F.sha2("paragraph", 256)
    paragraphs = texts.select(
        *keys, F.posexplode(F.split("text", "\n")).alias("paragraph_no", "paragraph")
    ).select(
        *keys,
        "paragraph_no",
        *[
            F.xxhash64(F.lit(i), digest).bitwiseAND(_long(STRONG_BITS)).alias(f"_p{i}")
            for i in range(STRONG_LANES)
        ],
        F.split("paragraph", CLAUSE_END).alias("clauses"),
    )
    clauses = paragraphs.select(
        *keys,
        (F.col("paragraph_no") / PARAGRAPHS_AT_ONCE).cast("long").alias("_a"),
        *[f"_p{i}" for i in range(STRONG_LANES)],
        F.posexplode("clauses").alias("clause_no", "clause"),
    )
    hashes = -(-SAMPLED_LONGS // 20)
    hashed = clauses.select(
        *keys,
        "_a",
        (F.col("clause_no") / CLAUSES_AT_ONCE).cast("long").alias("_b"),
        *[
            F.when(F.col("clause_no") == 0, F.col(f"_p{i}")).otherwise(_long(0)).alias(f"_p{i}")
            for i in range(STRONG_LANES)
        ],
        (F.col("clause") != "").cast("long").alias("_n"),
        *[
            F.when(F.col("clause") != "", F.xxhash64(F.lit(i), "clause"))
            .otherwise(_long(0))
            .alias(f"_h{i}")
            for i in range(hashes)
        ],
    )
    sampled = [
        F.sum(F.shiftrightunsigned(f"_h{i // 20}", i % 20).bitwiseAND(_long(ONE_PER_LANE)))
        for i in range(SAMPLED_LONGS)
    ]
    strong = [F.sum(f"_p{i}") for i in range(STRONG_LANES)]
    return hashed.groupBy(*keys, "_a", "_b").agg(
        F.array(*strong, *sampled, F.sum("_n")).alias("part")
    )


def _reduced(vector: Column) -> Column:
    """Every lane modulo its power of two; the last entry, the number of clauses, stays."""
    return F.transform(
        vector,
        lambda x, i: F.when(i < STRONG_LANES, x.bitwiseAND(_long(STRONG_BITS)))
        .when(i < STRONG_LANES + SAMPLED_LONGS, x.bitwiseAND(_long(LANE_BITS)))
        .otherwise(x),
    )


def combine(left: Column, right: Column) -> Column:
    """The fingerprint vector of two texts' paragraphs together."""
    return _reduced(F.zip_with(left, right, lambda a, b: a + b))


def remove(left: Column, right: Column) -> Column:
    """The fingerprint vector of a text without some of its paragraphs, whose vector is ``right``."""
    # Each lane of 16 bits gets one more, so that none borrows from the next.
    sampled = lambda i: (i >= STRONG_LANES) & (i < STRONG_LANES + SAMPLED_LONGS)
    spare = lambda x, i: F.when(sampled(i), x + _long(ONE_PER_LANE << 16)).otherwise(x)
    return _reduced(F.transform(F.zip_with(left, right, lambda a, b: a - b), spare))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``vector``, the fingerprint of each ``text``; a key names one text.

    If ``texts`` is already partitioned by one of ``keys``, no further shuffle is needed.
    """
    parts = _vector_parts(texts, keys).groupBy(*keys).agg(F.collect_list("part").alias("_parts"))
    total = F.reduce(
        F.slice("_parts", 2, 1 << 30),
        _reduced(F.element_at("_parts", 1)),
        lambda total, part: combine(total, _reduced(part)),
    )
    return parts.select(*keys, total.alias("vector"))


def vector_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.sha2(F.array_join(F.transform(vector, F.hex), ","), 256)


def likeness(left: Column, right: Column) -> Column:
    """About the share of clauses that two fingerprinted texts have in common, from 0 to 1.

    With +1 or -1 for each random bit, the expected squared difference of two lanes is the
    number of clauses that only one of the texts has. Equal fingerprints give exactly 1.
    """
    clauses_left, clauses_right = F.element_at(left, -1), F.element_at(right, -1)
    more = clauses_left - clauses_right

    def squares(a: Column, b: Column) -> Column:
        lanes = []
        for at in LANE_AT:
            lane_a = F.shiftrightunsigned(a, at).bitwiseAND(_long(0xFFFF))
            lane_b = F.shiftrightunsigned(b, at).bitwiseAND(_long(0xFFFF))
            gap = ((lane_a - lane_b) * 2 - more).cast("double")
            lanes.append(gap * gap)
        return reduce(lambda x, y: x + y, lanes)

    sampled = [F.slice(v, STRONG_LANES + 1, SAMPLED_LONGS) for v in (left, right)]
    total = F.reduce(F.zip_with(*sampled, squares), F.lit(0.0), lambda a, b: a + b)
    apart = total / (SAMPLED_LONGS * len(LANE_AT))
    both = clauses_left + clauses_right
    share = F.when(both > 0, F.greatest(F.lit(0.0), 1 - apart / both)).otherwise(F.lit(0.0))
    return F.when(left == right, F.lit(1.0)).otherwise(share)


def compare_versions(
    texts: DataFrame, keys: list[str], text: str, versions: dict[str, str]
) -> DataFrame:
    """Fingerprint a text and other versions of it, row by row.

    ``versions`` names text columns and what to call them. The result has ``keys``,
    ``fingerprint`` and, for each version, ``<name>_fingerprint`` and ``near_<name>``, the
    likeness of the two. Null texts are empty ones. ``keys`` must name a row; rows stay where
    they are if ``texts`` is partitioned by one of the keys.
    """
    columns = [text, *versions]
    long = texts.select(
        *keys,
        F.posexplode(F.array(*[whole_text(F.col(c)) for c in columns])).alias("_version", "text"),
    )
    vectors = (
        fingerprints(long, [*keys, "_version"])
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("_version", "vector"))).alias("_all"))
    )
    vector = [F.element_at("_all", i + 1)["vector"] for i in range(len(columns))]
    out = [vector_text(vector[0]).alias("fingerprint")]
    for name, other in zip(versions.values(), vector[1:]):
        out.append(vector_text(other).alias(f"{name}_fingerprint"))
        out.append(likeness(vector[0], other).alias(f"near_{name}"))
    return vectors.select(*keys, *out)
