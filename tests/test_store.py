"""The event store: idempotent appends, atomic publishing, passes and time backfill.

Rows built here are made up for the tests.
"""

import os
import random
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledger import A, B, GOLDEN, event, frame, rows
from tokenledger.operators import ingest
from tokenledger.plans import argument_index, coverage, index
from tokenledger.plans import store as store_plans
from tokenledger.plans.store import EventStore
from tokenledger.sources.logs import decode_rejects
from tokenledger.sources.tables import read_table

NORMALIZED = ["event_type", "args", "log_index", "transaction_index", "transaction_hash",
              "address", "block_hash", "block_number"]


def new_root():
    return tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))


@pytest.fixture()
def base(spark):
    folder = os.path.join(new_root(), "log")
    frame(spark, GOLDEN[:8]).write.parquet(folder)
    return folder


def test_append_twice_equals_once(spark, base):
    store = EventStore.open(spark, new_root(), base)
    batch = frame(spark, GOLDEN).select(*NORMALIZED)
    first = store_plans.append_events(store, batch)
    assert sorted(r.id for r in first.collect()) == list(range(9, 16))
    assert first.where(F.col("block_timestamp").isNotNull()).count() == 0
    assert store_plans.append_events(store, batch).count() == 0
    assert store.raw_events().count() == 15
    assert ingest.validate_events(store.raw_events()).count() == 0


def test_failed_append_leaves_the_log_unchanged(spark, base):
    store = EventStore.open(spark, new_root(), base)
    version, _ = store.state()
    bad = frame(spark, [event(99, 200, 0, "Transfer", None, args='{"from": "0x')]).select(*NORMALIZED)
    with pytest.raises(PySparkException):
        store_plans.append_events(store, bad)
    assert store.state()[0] == version
    assert store.raw_events().count() == 8


def test_refresh_publishes_six_tables_together(spark, base):
    store = EventStore.open(spark, new_root(), base)
    counts = dict(rows(store_plans.refresh_views(store)))
    assert set(counts) == set(store_plans.VIEW_ORDER)
    assert counts["token_balances"] == store.view("token_balances").count()
    power = store.view("delegate_power")
    assert power.select("last_refreshed").distinct().count() == 1
    first = store.state()[1]["views"]
    store_plans.refresh_views(store)
    second = store.state()[1]["views"]
    assert set(first.values()).isdisjoint(second.values())


def test_published_tables_answer_sql_by_name(spark, base):
    store = EventStore.open(spark, new_root(), base)
    store_plans.refresh_views(store)
    assert store.register_views() == sorted(store_plans.VIEW_ORDER)
    top = spark.sql("SELECT address, rank FROM top_1000_holders ORDER BY rank")
    assert rows(top) == [(A, 1), (B, 2)]


def test_incremental_pass_is_idempotent(spark, data_dir_root):
    folder = f"{data_dir_root}/sf0.001"
    store = EventStore.open(spark, new_root(), f"{folder}/chain_events.parquet")
    decoded = read_table(spark, folder, "decoded_logs")
    headers = read_table(spark, folder, "block_times")
    appended = index.incremental_index(store, decoded, headers, 13_533_418, 20_433_417)
    n = appended.count()
    assert n > 0
    assert appended.select("id").distinct().count() == n
    again = index.incremental_index(store, decoded, headers, 13_533_418, 20_433_417)
    assert again.count() == 0
    assert store.raw_events().count() == read_table(spark, folder, "chain_events").count() + n


def test_initial_index_keeps_an_existing_store(spark, data_dir_root):
    folder = f"{data_dir_root}/sf0.001"
    store = EventStore.open(spark, new_root())
    raw, specs = read_table(spark, folder, "raw_logs"), read_table(spark, folder, "event_specs")
    headers = read_table(spark, folder, "block_times")
    contract = "0x952b9bd08ce686d38aed452c8b80786bd92f749d"
    built = index.initial_index(store, raw, specs, headers, contract, 13_533_418, 20_433_417)
    n = built.count()
    assert sorted(r.id for r in built.select("id").collect()) == list(range(1, n + 1))
    version = store.state()[0]
    assert index.initial_index(store, raw, specs, headers, contract, 13_533_418, 20_433_417).count() == n
    assert store.state()[0] == version


def test_failed_lookup_is_retried_by_the_next_run(spark, base):
    store = EventStore.open(spark, new_root(), base)
    store_plans.append_events(store, frame(spark, GOLDEN).select(*NORMALIZED))
    missing = spark.createDataFrame([(100, 1000), (101, 1010)], "block_number bigint, block_timestamp bigint")
    report = index.backfill_block_times(store, missing)
    failed = [r.block_number for r in report.where(F.col("error").isNotNull()).collect()]
    assert 103 in failed and 104 in failed
    assert store.events().where("block_number = 103 and block_timestamp is null").count() == 1
    full = spark.createDataFrame([(b, b * 10) for b in range(100, 105)], "block_number bigint, block_timestamp bigint")
    index.backfill_block_times(store, full)
    times = dict(rows(store.events().select("id", "block_timestamp")))
    assert times[14] == 1030
    assert times[1] == 1000


def fake_node(logs, times, failing_blocks=()):
    """Fetch functions of an in-process stand-in for a node, serving made-up logs and times.

    They are closures, so Spark ships them to its Python workers by value.
    """
    failing = set(failing_blocks)

    def fetch(kind, start, end):
        return [log for log in logs if log["event"] == kind and start <= log["blockNumber"] <= end]

    def fetch_time(block):
        if block in failing:
            raise TimeoutError("no answer")
        return times[block]

    return fetch, fetch_time


def node_logs():
    from ledger import A, B, C, Z, tx

    # Made-up logs for the stand-in node.
    def log(n, kind, block, args):
        return {"event": kind, "args": args, "logIndex": n, "transactionIndex": 0,
                "transactionHash": tx(n), "address": "0xToken", "blockHash": "0x" + "ab" * 32,
                "blockNumber": block}

    return [
        log(1, "Transfer", 100, {"from": Z, "to": A, "value": 1000}),
        log(2, "Transfer", 150_000, {"from": A, "to": B, "value": 300}),
        log(3, "DelegateChanged", 100, {"delegator": A, "fromDelegate": Z, "toDelegate": C}),
        log(4, "DelegateVotesChanged", 250_001, {"delegate": C, "previousBalance": 0, "newBalance": 700}),
    ]


def test_update_against_a_node_resumes_and_retries_times(spark):
    logs_ = node_logs()
    times = {b: b * 12 for b in (100, 150_000, 250_001)}
    store = EventStore.open(spark, new_root())
    fetch, fetch_time = fake_node(logs_, times, failing_blocks={150_000})
    first = index.update(store, fetch, fetch_time, 0, 300_000)
    assert first.count() == 4
    assert store.events().where("block_number = 150000 and block_timestamp is null").count() == 1
    argument_index.index_arguments(store)
    fetch, fetch_time = fake_node(logs_, times)
    second = index.update(store, fetch, fetch_time, 0, 300_000)
    assert second.count() == 0
    assert set(store.state()[1]["arguments"]) == set(store.state()[1]["log"])
    assert store.events().where("block_timestamp is null").count() == 0
    balances = dict(rows(store.view("current_token_balances").select("address", "current_balance")))
    from ledger import A, B
    assert balances[A] == 700 and balances[B] == 300


def test_a_failing_range_fails_the_pass_and_keeps_the_store(spark):
    store = EventStore.open(spark, new_root())

    def broken(kind, start, end):
        raise ConnectionError("node went away")

    version = store.state()[0]
    with pytest.raises(Exception):
        index.update(store, broken, lambda b: 0, 0, 10)
    assert store.state()[0] == version


def test_a_failed_refresh_keeps_the_published_tables(spark, base):
    store = EventStore.open(spark, new_root(), base)
    store_plans.refresh_views(store)
    before = store.state()
    # A made-up transfer whose amount overflows 38 digits makes the next refresh fail.
    from ledger import A, Z

    bad = frame(spark, [event(50, 300, 0, "Transfer", [Z, A, 10**40])])
    store_plans.append_events(store, bad.select(*NORMALIZED))
    appended = store.state()
    with pytest.raises(PySparkException):
        store_plans.refresh_views(store)
    assert store.state() == appended
    assert store.state()[1]["views"] == before[1]["views"]
    assert store.view("token_balances").count() > 0


def test_clean_up_keeps_the_log_and_the_current_tables(spark, base):
    store = EventStore.open(spark, new_root(), base)
    store_plans.append_events(store, frame(spark, GOLDEN).select(*NORMALIZED))
    store_plans.refresh_views(store)
    old = store.state()[1]["views"]["token_balances"]
    store_plans.refresh_views(store)
    unfinished = store.manifest.new_folder("views")
    frame(spark, GOLDEN).write.parquet(unfinished)
    before = {name: rows(store.view(name)) for name in store_plans.VIEW_ORDER}

    removed = store.clean_up()
    assert sorted(removed) == sorted([os.path.dirname(old), unfinished])
    assert not any(os.path.exists(folder) for folder in removed)
    assert {name: rows(store.view(name)) for name in store_plans.VIEW_ORDER} == before
    assert store.raw_events().count() == len(GOLDEN)
    assert os.path.exists(base)
    assert store.clean_up() == []


def test_a_failed_middle_range_is_fetched_by_the_next_pass(spark):
    logs_ = node_logs()
    times = {b: b * 12 for b in (100, 150_000, 250_001)}
    fetch, fetch_time = fake_node(logs_, times, failing_blocks={100})

    def broken(kind, start, end):
        if kind == "Transfer" and start == 100_000:
            raise ConnectionError("node went away")
        return fetch(kind, start, end)

    store = EventStore.open(spark, new_root())
    first = index.update(store, broken, fetch_time, 0, 300_000, skip_failed=True)
    assert first.count() == 3
    assert store.state()[1]["fetched"]["Transfer"] == [[0, 99_999], [200_000, 300_000]]
    assert store.state()[1]["lookups"] == {"succeeded": 1, "failed": 1}
    fetch, fetch_time = fake_node(logs_, times)
    assert index.update(store, fetch, fetch_time, 0, 300_005).count() == 1
    assert set(map(str, store.state()[1]["fetched"].values())) == {"[[0, 300005]]"}
    assert store.state()[1]["lookups"] == {"succeeded": 2, "failed": 0}
    from ledger import A, B
    balances = dict(rows(store.view("current_token_balances").select("address", "current_balance")))
    assert balances[A] == 700 and balances[B] == 300


@pytest.mark.parametrize("seed", range(5))
def test_block_intervals_equal_sets_of_blocks(seed):
    rng = random.Random(seed)
    spans = lambda: [[a, a + rng.randrange(6)] for a in rng.choices(range(40), k=rng.randrange(8))]
    blocks = lambda s: {b for first, last in s for b in range(first, last + 1)}
    a, b = spans(), spans()
    assert blocks(coverage.merged(a)) == blocks(a)
    assert blocks(coverage.without(a, b)) == blocks(a) - blocks(b)
    apart = coverage.merged(a)
    assert all(x[1] + 1 < y[0] for x, y in zip(apart, apart[1:]))


def test_logs_that_do_not_decode_are_stored_with_their_reason(spark, data_dir_root):
    folder = f"{data_dir_root}/sf0.001"
    store = EventStore.open(spark, new_root())
    raw, specs = read_table(spark, folder, "raw_logs"), read_table(spark, folder, "event_specs")
    headers = read_table(spark, folder, "block_times")
    contract = "0x952b9bd08ce686d38aed452c8b80786bd92f749d"
    index.initial_index(store, raw, specs, headers, contract, 13_533_418, 20_433_417)
    expected = decode_rejects(raw.where(F.lower("address") == contract), specs)
    assert rows(store.rejects()) == rows(expected) != []
    store.clean_up()
    assert store.rejects().count() == expected.count()
