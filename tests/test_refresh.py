"""Tables brought up to date batch by batch against a full refresh. All logs are made up."""

import random

from pyspark.sql import functions as F

from ledger import addr, event, frame, rows
from test_store import NORMALIZED, new_root
from tokenledger.plans import refresh, store as store_plans
from tokenledger.plans.store import EventStore

PEOPLE = [addr(n) for n in range(6)]


def made_up_log(n, seed):
    """Random transfers, delegations and power changes; a few addresses take part in most."""
    rng = random.Random(seed)
    out = []
    for i in range(1, n + 1):
        block, some = rng.choice([90_000, 250_000]) + rng.randrange(60), rng.choices(PEOPLE, k=3)
        kind = rng.choice(["Transfer", "Transfer", "DelegateChanged", "DelegateVotesChanged"])
        values = {
            "Transfer": [*some[:2], rng.randrange(50)],
            "DelegateChanged": some,
            "DelegateVotesChanged": [some[0], 0, rng.randrange(99)],
        }[kind]
        out.append(event(i, block, i, kind, values, ts=None))
    return out


def contents(store):
    return {n: rows(store.view(n).drop("last_refreshed")) for n in store_plans.VIEW_ORDER}


def test_updates_equal_a_full_refresh(spark):
    log = made_up_log(160, seed=3)
    cuts = [0, 60, 100, 101, 160]  # random blocks, so every later batch holds late logs
    store = EventStore.open(spark, new_root())
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        blocks = sorted({e[8] for e in log[:b]})
        known = [(n, n * 10) for n in blocks if n % 4 <= i]  # more block times as time goes on
        headers = spark.createDataFrame(known, "block_number bigint, block_timestamp bigint")
        before = {n: store.view(n) for n in store.state()[1]["views"]}
        report = refresh.refresh_changes(store, frame(spark, log[a:b]).select(*NORMALIZED), headers)
        assert store.state()[1]["viewed_log"] == store.state()[1]["log"]
        for name, old in before.items():
            keys, _ = refresh.VIEW_KEYS[name]
            changes = refresh.view_changes(store, name)
            assert report.where(F.col("view") == name).count() == changes.count()
            drop = [c for c in refresh.REFRESH_COLUMNS if c in old.columns]
            applied = refresh.apply_changes(old, changes, keys).drop(*drop)
            assert rows(applied) == rows(store.view(name).drop(*drop))
        updated = contents(store)
        version, state = store.state()
        again = refresh.refresh_changes(store, frame(spark, log[a:b]).select(*NORMALIZED), headers)
        assert again.count() == 0 and store.state()[0] == version
        store_plans.refresh_views(store)
        assert contents(store) == updated
        version = store.state()[0]
        store.manifest.commit(version, state)  # go on from the updated tables


def test_an_update_reads_only_new_segments(spark):
    store = EventStore.open(spark, new_root())
    log = made_up_log(30, seed=4)
    headers = spark.createDataFrame([], "block_number bigint, block_timestamp bigint")
    refresh.refresh_changes(store, frame(spark, log[:20]).select(*NORMALIZED), headers)
    read = []
    plain = store.segment_events
    store.segment_events = lambda paths: read.append(paths) or plain(paths)
    refresh.refresh_changes(store, frame(spark, log[20:]).select(*NORMALIZED), headers)
    newest = store.state()[1]["log"][-1]
    assert read and all(paths == [newest] for paths in read)


def test_changes_name_the_row_and_its_amounts(spark):
    store = EventStore.open(spark, new_root())
    headers = spark.createDataFrame([], "block_number bigint, block_timestamp bigint")
    a, b, zero = PEOPLE[1], PEOPLE[2], PEOPLE[0]
    first = [event(1, 10, 0, "Transfer", [zero, a, 5]), event(2, 30, 0, "Transfer", [a, b, 2])]
    late = [event(3, 20, 0, "Transfer", [zero, b, 7])]
    refresh.refresh_changes(store, frame(spark, first).select(*NORMALIZED), headers)
    report = refresh.refresh_changes(store, frame(spark, late).select(*NORMALIZED), headers)
    assert rows(report.where("view LIKE '%balances' OR view LIKE 'top%'")) == sorted(
        [
            ("token_balances", f"{b}/20", "insert", None, 7),
            ("token_balances", f"{b}/30", "update", 2, 9),
            ("token_balances", f"{zero}/20", "insert", None, -12),
            ("current_token_balances", b, "update", 2, 9),
            ("current_token_balances", zero, "update", -5, -12),
            ("top_1000_holders", "1", "update", 3, 9),
            ("top_1000_holders", "2", "update", 2, 3),
        ],
        key=repr,
    )
