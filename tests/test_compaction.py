"""Compaction keeps every row, and token changes are exact. Logs of the store are made up."""

import os

from ledger import GOLDEN, frame, rows
from test_store import NORMALIZED, new_root
from tokenledger import jobs
from tokenledger.plans import refresh, store as store_plans
from tokenledger.plans.compaction import compact_log
from tokenledger.plans.store import EventStore
from tokenledger.sources.logs import decode_logs
from tokenledger.sources.tables import read_table


def test_small_files_are_merged_without_changing_a_row(spark):
    store = EventStore.open(spark, new_root())
    for i in range(0, 12, 3):
        store_plans.append_events(store, frame(spark, GOLDEN[i : i + 3]).select(*NORMALIZED))
    reader, before = store.raw_events(), rows(store.raw_events())
    store_plans.refresh_views(store)
    report = {r.event_type: r for r in compact_log(store).collect()}
    assert rows(store.raw_events()) == before == rows(reader)
    assert {k: r.row_count for k, r in report.items()} == {
        "Transfer": 4, "DelegateChanged": 3, "DelegateVotesChanged": 5,
    }
    assert all(r.files_after == 1 < r.files_before for r in report.values())

    # Later appends and updates go on from the compacted log, and a second run finds no work.
    headers = spark.createDataFrame([], "block_number long, block_timestamp long")
    refresh.refresh_changes(store, frame(spark, GOLDEN).select(*NORMALIZED), headers)
    updated = rows(store.view("token_balances"))
    store_plans.refresh_views(store)
    assert rows(store.view("token_balances")) == updated
    assert store.raw_events().count() == len(GOLDEN)


def test_an_empty_log_has_nothing_to_compact(spark):
    assert compact_log(EventStore.open(spark, new_root())).count() == 0


def test_changes_of_every_token_are_exact(spark, data_dir_root):
    folder = os.path.join(data_dir_root, "sf0.001")
    raw, specs = (read_table(spark, folder, t) for t in ("raw_logs", "event_specs"))
    expected = {}
    decoded = decode_logs(raw, specs).where("event_name = 'Transfer'").collect()
    for log in {(r.block_hash, r.log_index): r for r in decoded}.values():
        sender, receiver, value = (log.args[k] for k in ("from", "to", "value"))
        for address, change in ((sender, -int(value)), (receiver, int(value))):
            row = expected.setdefault((log.contract, address), [set(), 0, []])
            row[0].add((log.block_hash, log.log_index))
            row[1] += change
            row[2].append(log.block_number)
    got = jobs.index_all_tokens(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(
        (*key, len(logs), str(net), min(blocks), max(blocks))
        for key, (logs, net, blocks) in expected.items()
    )


def test_a_compacted_log_without_tables_gets_them_with_the_next_batch(spark):
    store = EventStore.open(spark, new_root())
    for part in (GOLDEN[:3], GOLDEN[3:6]):
        store_plans.append_events(store, frame(spark, part).select(*NORMALIZED))
    compact_log(store)
    headers = spark.createDataFrame([], "block_number long, block_timestamp long")
    refresh.refresh_changes(store, frame(spark, GOLDEN[6:8]).select(*NORMALIZED), headers)
    assert sorted(store.state()[1]["views"]) == sorted(store_plans.VIEW_ORDER)
