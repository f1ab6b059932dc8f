"""Upkeep of the log is spread over tasks, and its rows stay away from Spark's driver."""

from ledger import GOLDEN, frame
from tokenledger.plans import argument_index, compaction


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_tasks_read_the_files_merged_into_one(spark):
    merged = compaction._merged(frame(spark, GOLDEN), 1)
    assert "Exchange" in plan(merged) and "Coalesce" not in plan(merged)
    assert merged.rdd.getNumPartitions() == 1


def test_indexing_samples_no_values(spark):
    places = spark.createDataFrame([("0xa", 1), ("0xb", 2)], "value string, logs long")
    assert "rangepartitioning" not in plan(argument_index._by_value(places))
