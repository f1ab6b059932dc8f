"""Rows that must be refused on their way in, and streams that restart or read part files."""

import os

import pytest
from pyspark.sql import functions as F

from tokenledger import jobs
from tokenledger.functions.columns import is_json_object, parse_args
from tokenledger.operators.ingest import require_valid
from tokenledger.plans.store import EventStore
from tokenledger.sources.logs import decode_logs, decode_rejects
from tokenledger.sources.tables import fresh_dir, read_table, stream_table
from tokenledger.streaming.indexer import StoreIndexer, start_store_indexer


@pytest.fixture
def small(data_dir_root):
    return os.path.join(data_dir_root, "sf0.001")


def test_text_after_a_json_object_is_no_object(spark):
    # Made-up arguments, some broken on purpose.
    good = ['{"to":"a"}', ' {"to":"a"} ', '{"to":"}"}', '{"to":{"x":1}}']
    bad = ['{"to":"a"} junk', '{"to":"a"}}', '{"to":"a"} {"to":"b"}', '{"to":"a"', "[]", None, "x}"]
    rows = spark.createDataFrame([(a,) for a in good + bad], "args string").select(
        is_json_object("args"), parse_args("args", ("to",))["to"]
    )
    found = rows.collect()
    assert [r[0] for r in found] == [True] * len(good) + [False] * len(bad)
    assert all(r[1] is None for r in found[len(good) :])


def test_data_must_be_hexadecimal(spark, small):
    raw, specs = read_table(spark, small, "raw_logs"), read_table(spark, small, "event_specs")
    # Deliberately corrupted: the right length, but no digits.
    broken = raw.where(F.length("data") == 66).limit(3)
    broken = broken.withColumn("data", F.concat(F.lit("0x"), F.repeat(F.lit("z"), 64)))
    reasons = decode_rejects(broken, specs).select("reason").collect()
    assert decode_logs(broken, specs).count() == 0 and len(reasons) == 3


def test_any_bad_row_fails_the_batch(spark, small):
    batch = read_table(spark, small, "chain_events").limit(5)
    require_valid(batch.where(is_json_object("args")))
    with pytest.raises(ValueError, match="bad_json"):
        require_valid(batch.withColumn("args", F.lit('{"from":')))


def test_streams_read_files_and_folders_alike(spark, small):
    folder = fresh_dir(spark, "parts")
    events = read_table(spark, small, "chain_events")
    events.repartition(3).write.parquet(f"{folder}/chain_events.parquet")
    expected = jobs.stream_current_balances(spark, small)
    got = jobs.stream_current_balances(spark, folder)
    assert expected.count() > 0
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_a_new_checkpoint_loses_no_batch(spark, small):
    raw = read_table(spark, small, "raw_logs").withColumn("part", F.pmod(F.xxhash64("transaction_hash"), F.lit(2)))
    store = EventStore.open(spark, fresh_dir(spark, "store"))
    indexer = StoreIndexer(
        store,
        read_table(spark, small, "event_specs"),
        read_table(spark, small, "block_times"),
        jobs.TOKEN_CONTRACT,
        refresh=False,
    )
    sizes = []
    for part in (0, 1):
        folder = fresh_dir(spark, "archive")
        raw.where(F.col("part") == part).drop("part").write.parquet(f"{folder}/raw_logs.parquet")
        stream = stream_table(spark, folder, "raw_logs")
        start_store_indexer(stream, indexer, fresh_dir(spark, "checkpoint")).awaitTermination()
        sizes.append(store.events().count())
    assert 0 < sizes[0] < sizes[1]
