"""Corrections of the stored log: reorganised chains and repairs. All rows are made up."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import assert_same
from ledger import A, B, C, Z, block_hash, event, frame, rows, tx
from test_store import new_root
from tokenledger import jobs, statements
from tokenledger.operators import ingest
from tokenledger.plans import correction, store as store_plans
from tokenledger.plans.store import EventStore
from tokenledger.schemas import DECODED_LOGS, NORMALIZED_COLUMNS
from tokenledger.sources.logs import normalize_events
from tokenledger.sources.tables import read_table

HEADERS = "block_number bigint, block_timestamp bigint"


def fetched(n, block, log_index, values, args=("from", "to", "value")):
    """A decoded transfer with the hash that ``event`` gives row ``n``."""
    return ("Transfer", {k: str(v) for k, v in zip(args, values)}, log_index, log_index,
            bytearray.fromhex(tx(n)[2:]), "0xToken", bytearray.fromhex(block_hash(block)[2:]), block)


@pytest.fixture()
def store(spark):
    """Blocks 100 to 103 in three files of their own, each with one transfer or more."""
    folder, base = new_root(), []
    for i, part in enumerate(
        [
            [event(1, 100, 0, "Transfer", [Z, A, 100]), event(1, 100, 0, "Transfer", [Z, A, 100])],
            [event(2, 101, 0, "Transfer", [A, B, 10]), event(3, 102, 0, "Transfer", [A, B, 20])],
            [event(4, 103, 0, "Transfer", [A, C, 30])],
        ]
    ):
        frame(spark, part).coalesce(1).write.parquet(f"{folder}/{i}")
        base.append(f"{folder}/{i}")
    opened = EventStore.open(spark, new_root())
    version, state = opened.state()
    opened.manifest.commit(version, {**state, "log": base})
    return opened


def catch_up(spark, store, logs):
    headers = spark.createDataFrame([(102, 1020), (104, 1040)], HEADERS)
    found = correction.reorg_catch_up(store, spark.createDataFrame(logs, DECODED_LOGS), headers)
    return {r.transaction_hash: (r.block_number, r.outcome) for r in found.collect()}


def test_orphaned_logs_go_and_older_files_stay(spark, store):
    before = store.state()[1]["log"]
    # Log 3 stays, 4 was orphaned, 2 moved to a later block and 5 is new.
    logs = [fetched(3, 102, 0, [A, B, 20]), fetched(2, 103, 0, [A, B, 10]), fetched(5, 104, 0, [B, C, 5])]
    assert catch_up(spark, store, logs + logs[:1]) == {
        tx(3): (102, "kept"), tx(2): (103, "kept"), tx(5): (104, "added"), tx(4): (103, "removed"),
    }
    log = store.events()
    assert sorted((r.transaction_hash, r.block_number) for r in log.collect()) == sorted(
        [(tx(1), 100)] * 2 + [(tx(3), 102), (tx(2), 103), (tx(5), 104)]
    )
    assert dict(rows(log.where("block_number >= 102").select("block_number", "block_timestamp"))) == {
        102: 1020, 103: None, 104: 1040,
    }
    assert store.state()[1]["log"][0] == before[0]  # no block of this file was replaced
    assert {r.transaction_hash for r in correction.removed_events(store).collect()} >= {tx(4), tx(2)}
    balances = dict(rows(store.view("current_token_balances").select("address", "current_balance")))
    assert balances == {Z: -100, A: 70, B: 25, C: 5}

    version = store.state()[0]
    assert "removed" not in {o for _, o in catch_up(spark, store, logs).values()}
    assert store.state()[0] == version  # the second pass wrote nothing


def test_an_empty_fetch_changes_nothing(spark, store):
    version = store.state()[0]
    assert catch_up(spark, store, []) == {}
    assert store.state()[0] == version


def test_a_failed_pass_leaves_the_log(spark, store):
    before = store.state()
    with pytest.raises(PySparkException):  # an amount beyond 38 digits fails the refresh
        catch_up(spark, store, [fetched(9, 103, 0, [A, B, 10**40])])
    assert store.state() == before


def test_catch_up_over_the_tables(spark, data_dir_root):
    folder = os.path.join(data_dir_root, "sf0.001")
    found = jobs.reorg_catch_up(spark, folder)
    assert_same(found, folder, statements.all_statements()["reorg_catch_up"])


def test_the_corrected_log_holds_each_fetched_log_once(spark, data_dir_root):
    folder = os.path.join(data_dir_root, "odd")
    store = EventStore.open(spark, new_root(), f"{folder}/chain_events.parquet")
    decoded, headers = (read_table(spark, folder, t) for t in ("decoded_logs", "block_times"))
    correction.reorg_catch_up(store, decoded, headers)
    first = decoded.agg({"blockNumber": "min"}).first()[0]
    right = normalize_events(decoded).distinct()
    newest = store.raw_events().where(f"block_number >= {first}")
    assert sorted(rows(newest.select(*NORMALIZED_COLUMNS))) == sorted(rows(right))
    assert store.raw_events().groupBy("id").count().where("count > 1").count() == 0


def counted(spark, logs):
    """``logs`` with a counter of how many of their rows were worked out."""
    seen = spark.sparkContext.accumulator(0)

    def same(value):
        seen.add(1)
        return value

    count = F.udf(same, "string").asNondeterministic()
    return logs.withColumn("args", count("args")), seen


def test_the_source_is_worked_out_once(spark, store):
    logs = [fetched(2, 101, 0, [A, B, 11]), fetched(9, 103, 0, [A, C, 31])]
    truth, seen = counted(spark, normalize_events(spark.createDataFrame(logs, DECODED_LOGS)))
    covered = spark.createDataFrame([(101, 103)], "first_block bigint, last_block bigint")
    correction.correct_log(store, truth, covered, spark.createDataFrame([], HEADERS))
    assert seen.value == 2


def test_a_batch_is_worked_out_once(spark, store):
    logs = [fetched(8, 104, 0, [A, B, 1]), fetched(9, 105, 0, [A, C, 2])]
    batch, seen = counted(spark, normalize_events(spark.createDataFrame(logs, DECODED_LOGS)))
    assert store_plans.append_events(store, batch).count() == 2
    assert seen.value == 2


def test_blocks_are_found_in_ranges_without_comparing_all(spark):
    """Ranges of one block and of many, also over the bounds of a group of blocks."""
    ranges = [(5, 5), (7, 9), (9_999, 20_001), (30_000, 30_000)]
    covered = spark.createDataFrame(ranges, "first_block bigint, last_block bigint")
    asked = [4, 5, 6, 7, 9, 10, 9_998, 9_999, 10_000, 20_000, 20_001, 20_002, 30_000, 30_001]
    blocks = spark.createDataFrame([(b,) for b in asked], "block_number bigint")
    found = correction._blocks_within(blocks, covered)
    assert sorted(r[0] for r in found.collect()) == [
        b for b in asked if any(low <= b <= high for low, high in ranges)
    ]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
