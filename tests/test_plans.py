"""Physical plans: pushdown and pruning reach the scan, no Python in the derived tables, and no
unbounded data funnels through a single partition."""

import os

import pytest

from tokenledger import jobs
from tokenledger.plans.refresh import table_changes
from tokenledger.sources.tables import materialize

DERIVED = [
    "token_balances",
    "current_token_balances",
    "top_holders",
    "delegate_power",
    "current_delegate_power",
    "current_delegations",
    "delegation_counts",
]
NO_SINGLE_PARTITION = [
    "block_deltas",
    "current_token_balances",
    "delegate_power",
    "current_delegate_power",
    "current_delegations",
    "delegation_counts",
    "account_activity",
    "balance_snapshot",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", DERIVED)
def test_derived_tables_run_without_python(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize(
    "name,kind",
    [("current_token_balances", "Transfer"), ("delegate_power", "DelegateVotesChanged"),
     ("delegation_changes", "DelegateChanged")],
)
def test_kind_filter_and_pruning_reach_the_scan(spark, folder, name, kind):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all(f"EqualTo(event_type,{kind})" in s for s in scans)
    assert all("created_at" not in s.split("ReadSchema")[-1] for s in scans)


@pytest.mark.parametrize("name", NO_SINGLE_PARTITION)
def test_no_single_partition_exchange(spark, folder, name):
    assert "SinglePartition" not in plan_of(getattr(jobs, name)(spark, folder))


def test_current_balances_shuffle_twice_at_most(spark, folder):
    plan = plan_of(jobs.current_token_balances(spark, folder))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["transfers", "delegate_power", "delegation_changes", "block_deltas"])
def test_hashes_and_addresses_are_dealt_out_packed(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "unhex(" in plan[plan.index("Exchange"):]


def test_tables_are_compared_by_packed_keys(spark, folder):
    table = materialize(jobs.current_token_balances(spark, folder))
    assert "unhex(" in plan_of(table_changes(table, table, ["address"]))
