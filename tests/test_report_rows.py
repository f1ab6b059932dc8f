"""Reports on the golden ledger, each with its rows worked out by hand.

Blocks 100 to 104 lie in the first minutes of 1970; block 103 has no time.
"""

import datetime as dt

import pytest

from ledger import A, B, C, D, E, GOLDEN, Z, event, frame, rows
from tokenledger.operators import activity, balances, delegation, holding, power_audit

DAY = dt.date(1970, 1, 1)
NO_TIMES = "block_number bigint, block_timestamp bigint"


@pytest.fixture(scope="module")
def events(spark):
    return frame(spark, GOLDEN)


@pytest.fixture(scope="module")
def clock(spark, events):
    return activity.block_clock(events, spark.createDataFrame([], NO_TIMES))


def month_log(spark):
    """Three months of made-up transfers: A sells out in February and is back in March."""
    jan, feb, mar = (int(dt.datetime(2022, m, 5, tzinfo=dt.timezone.utc).timestamp()) for m in (1, 2, 3))
    return frame(spark, [
        event(1, 10, 0, "Transfer", [Z, A, 100], ts=jan),
        event(2, 10, 1, "Transfer", [Z, B, 50], ts=jan),
        event(3, 20, 0, "Transfer", [A, C, 100], ts=feb),
        event(4, 20, 1, "Transfer", [Z, B, 30], ts=feb),
        event(5, 25, 0, "Transfer", [Z, B, 5], ts=None),
        event(6, 30, 0, "Transfer", [C, A, 40], ts=mar),
        event(7, 30, 1, "Transfer", [B, D, 60], ts=mar),
        event(8, 30, 2, "Transfer", [B, B, 7], ts=mar),
    ])


def test_daily_reports(events, clock):
    t = balances.transfers(events)
    # Five transfers, one a mint and one of zero; senders Z, A, B, D and receivers A, B, C.
    assert rows(activity.daily_transfer_stats(t, clock)) == [(DAY, 5, 1550, 4, 3, 1, 1)]
    history = balances.balance_history(events)
    assert rows(activity.daily_balances(history, clock)) == sorted(
        [(Z, DAY, -1000, 100), (A, DAY, 500, 101), (B, DAY, 500, 102), (C, DAY, 0, 104), (D, DAY, 0, 104)],
        key=repr)
    power = delegation.delegate_power(events)
    assert rows(activity.daily_voting_power(power, clock)) == [(C, DAY, 500, 102, 4), (D, DAY, 500, 102, 5)]


def test_supply_and_snapshots(events):
    assert rows(balances.supply_summary(events)) == [(1000, 0, 1000, 2, 0, 104)]
    assert rows(balances.balance_snapshot(events, 100)) == [(Z, -1000, 100), (A, 1000, 100)]
    assert rows(balances.top_holders_at(events, 101)) == [(A, 500, 101, 1), (B, 500, 101, 2)]
    assert rows(balances.balance_changes_between(events, 100, 101)) == sorted(
        [(A, 1000, 500, -500), (B, 0, 500, 500)], key=repr)
    assert rows(delegation.voting_power_snapshot(events, 102)) == [(C, 500, 1), (D, 500, 2)]
    assert rows(delegation.delegate_power_changes(events, 100, 102)) == [(C, 1000, 500, -500), (D, 0, 500, 500)]


def test_holding_age_spends_the_oldest_tokens_first(spark):
    log = month_log(spark)
    times = activity.block_clock(log, spark.createDataFrame([], NO_TIMES))
    # B got 50, 30 and 5 and sent 60: 20 of February and the untimed 5 are left.
    # C keeps 60 of February; A's 40 and D's 60 came in March.
    assert rows(holding.holding_age(balances.transfers(log), times)) == sorted(
        [(dt.date(2022, 2, 1), 80, 2), (dt.date(2022, 3, 1), 100, 2), (None, 5, 1)], key=repr)


def test_holders_that_return_count_again(spark):
    log = month_log(spark)
    times = activity.block_clock(log, spark.createDataFrame([], NO_TIMES))
    t = balances.transfers(log)
    jan, feb, mar = (dt.date(2022, m, 1) for m in (1, 2, 3))
    got = rows(holding.holder_retention(t, balances.balance_changes(t), times))
    assert got == sorted(
        [(jan, jan, 2, 150, 1.0), (jan, feb, 1, 80, 0.5), (jan, mar, 2, 65, 1.0),
         (feb, feb, 1, 100, 1.0), (feb, mar, 1, 60, 1.0), (mar, mar, 1, 60, 1.0)], key=repr)


def test_reports_on_an_empty_log(spark):
    log = frame(spark, [])
    times = activity.block_clock(log, spark.createDataFrame([], NO_TIMES))
    t = balances.transfers(log)
    assert rows(holding.holding_age(t, times)) == []
    assert rows(holding.holder_retention(t, balances.balance_changes(t), times)) == []


def test_audit_follows_balances_and_delegations(events):
    audit = power_audit.voting_power_audit(
        balances.balance_history(events), delegation.delegation_changes(events), delegation.delegate_power(events))
    # B picks C and then D within block 102; E delegates to C with nothing.
    assert rows(audit) == sorted(
        [(C, 100, 1000, 1000, 0), (C, 101, 500, 500, 0), (D, 102, 500, 500, 0)], key=repr)
