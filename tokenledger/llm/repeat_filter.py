"""A Bloom filter of the hashes that may occur more than once, in built-in functions only.

Each hash has three bits in one 64-bit cell. The first pass counts equal cell patterns; those
seen again form the filter. The second pass looks rows up in it: a row that misses is certainly
alone and needs no shuffle. The filter never has more than ``MAX_CELLS`` rows, which is what
makes its broadcast safe; beyond about ten million repeated hashes it only lets more rows
through, and results stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 1 << 20


def _cell(value: Column) -> Column:
    return value.bitwiseAND(F.lit(MAX_CELLS - 1))


def _pattern(value: Column) -> Column:
    bits = [
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(value, at).bitwiseAND(F.lit(63)).cast("int"),
        )
        for at in (24, 32, 40)
    ]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def repeat_filter(hashes: DataFrame, column: str, times: int = 2) -> DataFrame:
    """The filter of the 64-bit hashes in ``column`` that may occur ``times`` times or more."""
    value = F.col(column)
    return (
        hashes.where(value.isNotNull())
        .groupBy(_cell(value).alias("cell"), _pattern(value).alias("pattern"))
        .count()
        .where(F.col("count") >= times)
        .groupBy("cell")
        .agg(F.bit_or("pattern").alias("pattern"))
    )


def mark_repeats(rows: DataFrame, column: str, repeats: DataFrame, into: str) -> DataFrame:
    """``rows`` with the boolean ``into``: false only where the hash certainly occurs once."""
    seen = F.broadcast(repeats.select(F.col("cell").alias("_cell"), F.col("pattern").alias("_set")))
    value = _pattern(F.col(column))
    hit = F.coalesce(F.col("_set").bitwiseAND(value) == value, F.lit(False))
    return (
        rows.join(seen, _cell(F.col(column)) == F.col("_cell"), "left")
        .withColumn(into, hit)
        .drop("_cell", "_set")
    )
