"""Searches by the argument index read few files and find what a full search does.

The logs of the store are made up.
"""

from ledger import A, B, C, GOLDEN, event, frame, rows
from test_store import NORMALIZED, new_root
from tokenledger.operators import search
from tokenledger.plans import argument_index, store as store_plans
from tokenledger.plans.compaction import compact_log
from tokenledger.plans.store import EventStore

SEARCHES = [
    {"event_type": "Transfer", "args": {"to": B.upper().replace("0X", "0x")}},
    {"args": {"to": B, "from": A}},
    {"args": {"delegate": C}, "blocks": (101, 10**9)},
    {"args": {"value": "300"}},
    {"args": {"to": "0xnobody"}},
    {"event_type": "Transfer"},
]


def check(store):
    for wanted in SEARCHES:
        expected = rows(search.find_events(store.raw_events(), **wanted))
        assert rows(argument_index.find_events(store, **wanted)) == expected


def test_the_index_follows_the_log(spark):
    store = EventStore.open(spark, new_root())
    for i in range(0, 9, 3):
        store_plans.append_events(store, frame(spark, GOLDEN[i : i + 3]).select(*NORMALIZED))
    argument_index.index_arguments(store)
    check(store)
    store_plans.append_events(store, frame(spark, GOLDEN).select(*NORMALIZED))
    assert set(store.state()[1]["arguments"]) == set(store.state()[1]["log"])
    compact_log(store)
    check(store)
    argument_index.index_arguments(store)
    store.clean_up()
    check(store)


def test_only_files_that_hold_the_value_are_read(spark):
    store = EventStore.open(spark, new_root())
    for i in range(1, 5):
        log = event(i, 100 + i, 0, "Transfer", [A, B if i == 3 else C, i])
        store_plans.append_events(store, frame(spark, [log]).select(*NORMALIZED))
    argument_index.index_arguments(store)
    found = argument_index.find_events(store, args={"to": B})
    assert len(found.inputFiles()) == 1 and store.state()[1]["log"][2] in found.inputFiles()[0]
    assert [r.block_number for r in found.collect()] == [103]
