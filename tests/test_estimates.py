"""Approximate reports checked against exact answers computed by brute force."""

import math
import os

import pytest

from tokenledger import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_counterparties_estimate_is_exact_when_small_and_close_otherwise(spark, folder):
    exact = {r.address: r.counterparties for r in jobs.account_activity(spark, folder).collect()}
    est = {r.address: r.counterparties_estimate for r in jobs.approx_counterparties(spark, folder).collect()}
    assert set(est) == set(exact)
    for a, n in exact.items():
        if n < 100:
            assert est[a] == n
        else:
            assert abs(est[a] - n) <= 0.05 * n


def test_daily_active_estimate_within_five_percent(spark, folder):
    stats = {r.day: r for r in jobs.daily_transfer_stats(spark, folder).collect()}
    est = {r.day: r.active_estimate for r in jobs.approx_daily_active_addresses(spark, folder).collect()}
    assert set(est) == set(stats)
    transfers = jobs.transfers(spark, folder)
    clock = jobs._clock(spark, folder)
    parties = (
        transfers.join(clock, "block_number")
        .selectExpr("day", "explode(array(from_address, to_address)) AS a")
        .distinct()
        .groupBy("day")
        .count()
        .collect()
    )
    for r in parties:
        assert abs(est[r["day"]] - r["count"]) <= 0.05 * r["count"]


def test_percentiles_are_population_values_within_rank_error(spark, folder):
    values = sorted(
        int(r.current_balance)
        for r in jobs.current_token_balances(spark, folder).collect()
        if r.current_balance > 0 and r.address != "0x" + "0" * 40
    )
    n = len(values)
    got = {r.p: int(r.balance) for r in jobs.approx_balance_percentiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, v in got.items():
        assert v in values
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
