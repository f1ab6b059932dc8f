"""The golden ledger: fifteen events with every derived table worked out by hand."""

import pytest

from ledger import A, B, C, D, E, GOLDEN, Z, event, frame, rows
from tokenledger.operators import balances, delegation, ingest


@pytest.fixture(scope="module")
def events(spark):
    return frame(spark, GOLDEN)


def test_token_balances(events):
    got = rows(balances.token_balances(events))
    assert got == sorted(
        [(Z, 100, -1000, 1), (A, 100, 1000, 2), (A, 101, 500, 3), (B, 101, 500, 4),
         (B, 102, 500, 5), (C, 104, 0, 6), (D, 104, 0, 7)], key=repr)


def test_current_balances_and_top(events):
    current = balances.current_token_balances(events)
    assert rows(current) == sorted(
        [(Z, 100, -1000), (A, 101, 500), (B, 102, 500), (C, 104, 0), (D, 104, 0)], key=repr)
    assert rows(balances.top_holders(current)) == [(A, 500, 101, 1), (B, 500, 102, 2)]


def test_delegate_power(events):
    power = delegation.delegate_power(events)
    cols = ["delegate_address", "voting_power", "block_number", "block_timestamp", "log_index"]
    assert rows(power, *cols) == sorted(
        [(C, 1000, 100, 1000, 2), (C, 700, 101, 1010, 1), (C, 500, 101, 1010, 3),
         (C, 1000, 102, 1020, 2), (C, 500, 102, 1020, 4), (D, 500, 102, 1020, 5)], key=repr)
    assert rows(delegation.current_delegate_power(power), *cols) == sorted(
        [(C, 500, 102, 1020, 4), (D, 500, 102, 1020, 5)], key=repr)
    assert power.select("last_refreshed").distinct().count() == 1


def test_delegations_and_counts(events):
    d = delegation.current_delegations(events, balances.current_token_balances(events))
    assert rows(d) == sorted(
        [(A, 500, C, Z, 1000), (B, 500, D, C, 1020), (E, 0, C, Z, None)], key=repr)
    assert rows(delegation.delegation_counts(d)) == sorted([(C, 2, 1), (D, 1, 1)], key=repr)


def test_missing_times_and_resume(spark, events):
    empty = spark.createDataFrame([], "block_number bigint, block_timestamp bigint")
    assert rows(ingest.missing_timestamp_blocks(events, empty)) == [(103,)]
    assert rows(ingest.resume_points(events, 1)) == sorted(
        [("Transfer", 105), ("DelegateChanged", 104), ("DelegateVotesChanged", 103)], key=repr)


def test_as_of_lookups(spark, events):
    probes = spark.createDataFrame(
        [(1, A, 99), (2, A, 100), (3, A.upper().replace("0X", "0x"), 103), (4, E, 103)],
        "probe_id bigint, address string, block_number bigint",
    )
    got = rows(balances.balance_at(events, probes), "address", "block_number", "balance")
    assert got == sorted([(A, 99, 0), (A, 100, 1000), (A, 103, 500), (E, 103, 0)], key=repr)
    probes = spark.createDataFrame(
        [(1, C, 99), (2, C, 101), (3, D, 104)], "probe_id bigint, address string, block_number bigint"
    )
    got = rows(delegation.voting_power_at(events, probes), "address", "block_number", "voting_power")
    assert got == sorted([(C, 99, 0), (C, 101, 500), (D, 104, 500)], key=repr)


def test_delegate_churn(spark, events):
    from tokenledger.operators import activity

    clock = activity.block_clock(events, spark.createDataFrame([], "block_number bigint, block_timestamp bigint"))
    churn = activity.delegate_churn(delegation.delegation_changes(events), clock)
    got = rows(churn, "delegate_address", "gained", "lost", "net")
    # Block 103 has no time, so E's delegation is not placed in any day.
    assert got == sorted([(C, 2, 1, 1), (D, 1, 0, 1), (Z, 0, 2, -2)], key=repr)


def test_balance_at_time(spark, events):
    from tokenledger.operators import activity

    clock = activity.block_clock(events, spark.createDataFrame([], "block_number bigint, block_timestamp bigint"))
    # Block 101 is the last one timed at or before 1015 s; block 103 has no time at all.
    snap = activity.balance_at_time(events, clock, 1015)
    assert rows(snap, "address", "balance", "last_block", "as_of_block") == sorted(
        [(Z, -1000, 100, 101), (A, 500, 101, 101), (B, 500, 101, 101)], key=repr)
    assert activity.balance_at_time(events, clock, 5).count() == 0


def test_delegation_reports(events):
    current = balances.current_token_balances(events)
    power = delegation.current_delegate_power(delegation.delegate_power(events))
    delegations = delegation.current_delegations(events, current)
    counts = delegation.delegation_counts(delegations)
    assert rows(delegation.delegate_leaderboard(power, counts)) == [(C, 500, 2, 1, 1), (D, 500, 1, 1, 2)]
    assert rows(delegation.power_reconciliation(power, delegations)) == [(C, 500, 500, 0), (D, 500, 500, 0)]
    flows = delegation.delegation_flows(delegation.delegation_changes(events))
    assert rows(flows) == [(Z, C, 3, 3), (C, D, 1, 1)]
    assert rows(delegation.undelegated_holders(current, delegations)) == []
    changes = balances.balance_changes(balances.transfers(events))
    assert rows(delegation.delegated_supply_share(power, changes)) == [(1000, 1000, 1.0, 2)]


def test_zero_address_is_reconciled_only_with_logged_power(spark):
    moves = [
        event(1, 100, 0, "Transfer", [Z, A, 10]),
        event(2, 100, 1, "DelegateChanged", [A, C, Z]),
    ]
    logged = [event(3, 101, 0, "DelegateVotesChanged", [Z, 0, 7])]
    for log, expected in ((moves, []), (moves + logged, [(Z, 7, 10, -3)])):
        events = frame(spark, log)
        current = balances.current_token_balances(events)
        delegations = delegation.current_delegations(events, current)
        power = delegation.current_delegate_power(delegation.delegate_power(events))
        assert rows(delegation.power_reconciliation(power, delegations)) == expected
        assert rows(delegation.undelegated_holders(current, delegations)) == [(A, 10, False)]
