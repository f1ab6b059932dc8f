"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.sources.tables import fresh_dir


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """``links`` written to the shared work folder and read back, with what identifies them."""
    spark, path = links.sparkSession, fresh_dir(links.sparkSession, "links")
    links.where("a > b").distinct().write.parquet(path)
    stored = spark.read.schema("a long, b long").parquet(path)
    state = stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return stored, tuple(state)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for nodes that aren't the least.

    ``links`` has the columns ``a`` and ``b``. Links are rewritten in turn so that each node
    points to a smaller one, until all point to the least of their component; this takes about
    the logarithm of the longest chain. Every state is a stored table, so no lineage builds up.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stored, state = _stored(ordered)
    while state[0]:
        # Larger neighbours of every node move to the least node around it ...
        down = stored.select(F.col("a").alias("u"), F.col("b").alias("v"))
        up = stored.select(F.col("b").alias("u"), F.col("a").alias("v"))
        both = down.unionByName(up)
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.join(least, "u")
            .where("v > u")
            .select(F.col("v").alias("a"), F.least("u", "m").alias("b"))
        )
        stored, _ = _stored(large)
        # ... then smaller neighbours, and the node itself, to the least of them.
        least = stored.groupBy("a").agg(F.min("b").alias("m"))
        small = stored.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
        before = state
        stored, state = _stored(small)
        if state == before:
            break
    return stored.select(F.col("a").alias("node"), F.col("b").alias("component"))
