"""Properties against plain Python integer models, over generated inputs.

Every generated row is made up for the tests.
"""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger import addr, event, frame
from tokenledger.functions import words
from tokenledger.operators import balances, relational

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

transfer = st.tuples(
    st.integers(0, 6), st.integers(0, 6), st.integers(0, 10**30), st.integers(100, 140)
)


def model_history(ts):
    """Balance per (address, block) after each block in which the address moved."""
    deltas = {}
    for a, b, v, blk in ts:
        deltas[(addr(a), blk)] = deltas.get((addr(a), blk), 0) - v
        deltas[(addr(b), blk)] = deltas.get((addr(b), blk), 0) + v
    out, running = {}, {}
    for (a, blk) in sorted(deltas, key=lambda k: (k[1], k[0])):
        running[a] = running.get(a, 0) + deltas[(a, blk)]
        out[(a, blk)] = running[a]
    return out


@SETTINGS
@given(st.lists(transfer, min_size=1, max_size=40))
def test_history_matches_model_and_sums_to_zero(spark, ts):
    ev = frame(spark, [event(i + 1, blk, i, "Transfer", [addr(a), addr(b), v]) for i, (a, b, v, blk) in enumerate(ts)])
    tb = balances.token_balances(ev).collect()
    expected = model_history(ts)
    assert {(r.address, r.block_number): int(r.balance) for r in tb} == expected
    ordered = sorted(expected)
    assert {(r.address, r.block_number): r.unique_id for r in tb} == {k: i + 1 for i, k in enumerate(ordered)}
    current = balances.current_token_balances(ev).agg(F.sum("current_balance")).first()[0]
    assert int(current) == 0


def _triple(r):
    return (r.address, r.block_number, int(r.balance))


@SETTINGS
@given(st.lists(transfer, min_size=1, max_size=30), st.integers(1, 7))
def test_partitioning_and_bucket_width_do_not_matter(spark, ts, parts):
    ev = frame(spark, [event(i + 1, blk, i, "Transfer", [addr(a), addr(b), v]) for i, (a, b, v, blk) in enumerate(ts)])
    deltas = balances.block_deltas(balances.balance_changes(balances.transfers(ev.repartition(parts))))
    narrow = relational.running_totals(deltas, "address", "block_number", ["block_change"], ["balance"], bucket_width=3)
    wide = relational.running_totals(deltas, "address", "block_number", ["block_change"], ["balance"], bucket_width=10**9)
    assert sorted(map(_triple, narrow.collect())) == sorted(map(_triple, wide.collect()))


@SETTINGS
@given(st.lists(st.integers(0, 2**256 - 1), min_size=1, max_size=20))
def test_uint256_words_decode_exactly(spark, values):
    df = spark.createDataFrame([(format(v, "064x"),) for v in values], "w string")
    got = [r.t for r in words.with_uint256_text(df, "w", "t").collect()]
    assert got == [str(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 30)), min_size=1, max_size=60, unique_by=lambda x: x[0]))
def test_rank_desc_matches_sorting(spark, pairs):
    df = spark.createDataFrame([(addr(k), Decimal(v)) for k, v in pairs], "a string, v decimal(38,0)")
    got = {r.a: r.rank for r in relational.rank_desc(df, "v", "a").collect()}
    expected = sorted(((addr(k), v) for k, v in pairs), key=lambda x: (-x[1], x[0]))
    assert got == {a: i + 1 for i, (a, _) in enumerate(expected)}


@SETTINGS
@given(
    st.dictionaries(st.tuples(st.integers(0, 4), st.integers(0, 30)), st.integers(-50, 50), min_size=1, max_size=40),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 35)), min_size=1, max_size=30, unique=True),
)
def test_as_of_matches_brute_force(spark, history, points):
    h = spark.createDataFrame([(addr(k), b, Decimal(v)) for (k, b), v in history.items()], "k string, b bigint, v decimal(38,0)")
    p = spark.createDataFrame([(addr(k), b) for k, b in points], "k string, b bigint")
    got = {(r.k, r.b): (None if r.v is None else int(r.v)) for r in relational.as_of(h, p, "k", "b", "v", "v", bucket_width=7).collect()}
    for k, b in points:
        earlier = [(hb, v) for (hk, hb), v in history.items() if hk == k and hb <= b]
        assert got[(addr(k), b)] == (max(earlier)[1] if earlier else None)
