"""Edge cases of the ledger semantics. All rows here are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledger import A, B, C, D, GOLDEN, Z, addr, event, frame, rows, tx
from tokenledger.operators import balances, delegation, ingest
from tokenledger.schemas import CHAIN_EVENTS, RAW_LOGS
from tokenledger.sources import logs
from tokenledger.sources.tables import read_table


def normalized(df):
    return df.select("event_type", "args", "log_index", "transaction_index", "transaction_hash",
                     "address", "block_hash", "block_number")


def test_replayed_key_counts_once_and_stored_row_wins(spark):
    stored = frame(spark, GOLDEN[:4])
    replay = event(4, 101, 0, "Transfer", [A, B, 999], tx_hash=GOLDEN[3][5])
    batch = normalized(frame(spark, [GOLDEN[3], GOLDEN[3], replay]))
    assert ingest.new_events(batch, stored).count() == 0
    # The stored copy wins in the derived tables too: the later id is ignored.
    both = frame(spark, GOLDEN[:4] + [event(40, 101, 0, "Transfer", [A, B, 999], tx_hash=GOLDEN[3][5])])
    assert rows(balances.transfers(both), "value") == [(1000,), (300,)]


def test_same_hash_and_log_under_two_kinds_are_two_keys(spark):
    h = tx(77)
    two = frame(spark, [event(1, 100, 0, "Transfer", [Z, A, 5], tx_hash=h),
                        event(2, 100, 0, "DelegateChanged", [A, Z, C], tx_hash=h)])
    empty = spark.createDataFrame([], CHAIN_EVENTS)
    assert ingest.new_events(normalized(two), empty).count() == 2


def test_hash_forms_are_one_key(spark):
    h = tx(5)[2:]
    forms = [h, "0x" + h, "0x" + h.upper()]
    batch = frame(spark, [event(i + 1, 100, 0, "Transfer", [Z, A, 5], tx_hash=f) for i, f in enumerate(forms)])
    assert rows(balances.transfers(batch), "value") == [(5,)]
    assert ingest.validate_events(batch).count() == 2


@pytest.mark.parametrize(
    "start,head,expected",
    [(0, 250000, [(0, 99999), (100000, 199999), (200000, 250000)]),
     (0, 200000, [(0, 99999), (100000, 199999), (200000, 200000)]),
     (5, 5, [(5, 5)]),
     (6, 5, [])],
)
def test_block_ranges(spark, start, head, expected):
    cursors = spark.createDataFrame([("Transfer", start)], "event_type string, next_block bigint")
    assert rows(ingest.block_ranges(cursors, head), "range_start", "range_end") == expected


def test_resume_point_of_a_kind_without_rows(spark):
    only = frame(spark, GOLDEN[:1])
    got = dict(rows(ingest.resume_points(only, 42)))
    assert got == {"Transfer": 101, "DelegateChanged": 42, "DelegateVotesChanged": 42}


def test_sold_out_holder_leaves_the_top(spark):
    sold = frame(spark, GOLDEN + [event(16, 105, 0, "Transfer", [B, A, 500])])
    current = balances.current_token_balances(sold)
    assert dict(rows(current, "address", "current_balance"))[B] == 0
    assert [r[0] for r in rows(balances.top_holders(current), "address")] == [A]


def test_undelegating_to_zero_is_kept(spark):
    ev = frame(spark, GOLDEN + [event(16, 105, 0, "DelegateChanged", [A, C, Z])])
    d = delegation.current_delegations(ev, balances.current_token_balances(ev))
    assert dict(rows(d, "delegator", "delegate"))[A] == Z


def test_35_digit_debit_keeps_every_digit(spark):
    v = 11111111111111111111111111111111117
    ev = frame(spark, [event(1, 100, 0, "Transfer", [A, B, v])])
    got = dict(rows(balances.current_token_balances(ev), "address", "current_balance"))
    assert got == {A: -v, B: v}


def test_amounts_beyond_38_digits_fail_by_default_and_are_exact_in_wide_mode(spark):
    big = [10**38, 2**256 - 1]
    ev = frame(spark, [event(i + 1, 100 + i, 0, "Transfer", [Z, A, v]) for i, v in enumerate(big)])
    with pytest.raises(PySparkException):
        balances.token_balances(ev).collect()
    wide = {(r.address, r.block_number): r.balance for r in balances.wide_token_balances(ev).collect()}
    assert wide[(A, 100)] == str(10**38)
    assert wide[(A, 101)] == str(10**38 + 2**256 - 1)
    assert wide[(Z, 101)] == "-" + str(10**38 + 2**256 - 1)


def word(n):
    return "0x" + format(n, "064x")


top = word


def _raw(spark, rows_):
    return spark.createDataFrame(rows_, RAW_LOGS)


def test_decoder_rejects_with_reasons_and_keeps_78_digits(spark, data_dir_root):
    specs = read_table(spark, f"{data_dir_root}/sf0.001", "event_specs")
    transfer = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    approval = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"
    raw = _raw(spark, [
        ("0xabc", ["0x" + "1" * 64], "0x", 1, "0xb1", "0xt1", 0, 0),
        ("0xabc", [transfer, top(1)], word(5), 1, "0xb1", "0xt2", 0, 1),
        ("0xabc", [transfer, top(1), top(2)], "0x1234", 1, "0xb1", "0xt3", 0, 2),
        ("0xabc", [], "0x", 1, "0xb1", "0xt4", 0, 3),
        ("0xABC", [approval.upper().replace("0X", "0x"), top(10), top(11)], word(2**256 - 1), 1, "0xB1", "0xT5", 0, 4),
    ])
    reasons = dict(rows(logs.decode_rejects(raw, specs), "log_index", "reason"))
    assert reasons == {0: "unknown_topic", 1: "topic_count", 2: "data_length", 3: "unknown_topic"}
    (ok,) = logs.decode_logs(raw, specs).collect()
    assert ok.event_name == "Approval" and ok.contract == "0xabc" and ok.block_hash == "0xb1"
    assert ok.args == {"owner": addr(10), "spender": addr(11), "value": str(2**256 - 1)}


def test_constraint_violations_are_listed(spark):
    bad = [
        event(1, 100, 0, "Transfer", [Z, A, 5], tx_hash=None),
        event(2, 100, 1, "Transfer", [Z, A, 5], address="0x" + "a" * 41),
        event(3, 100, 2, "Transfer", None, args='{"from": "0x'),
        event(4, 100, 3, "Transfer", [Z, A, 5]),
    ]
    rows_ = [list(r) for r in bad]
    rows_[0][5] = None
    ev = spark.createDataFrame([tuple(r) for r in rows_], CHAIN_EVENTS)
    got = {r.id: list(r.reasons) for r in ingest.validate_events(ev).collect()}
    assert got == {1: ["null_column"], 2: ["too_long"], 3: ["bad_json"]}
    with pytest.raises(PySparkException):
        ingest.guarded(ev).collect()


def test_empty_log_gives_empty_tables_with_schemas(spark):
    empty = spark.createDataFrame([], CHAIN_EVENTS)
    tb = balances.token_balances(empty)
    assert tb.count() == 0 and tb.columns == ["address", "block_number", "balance", "unique_id"]
    assert balances.top_holders(balances.current_token_balances(empty)).count() == 0
    assert delegation.current_delegations(empty, balances.current_token_balances(empty)).count() == 0
    assert delegation.current_delegate_power(delegation.delegate_power(empty)).count() == 0


def test_to_tokens_text(spark):
    values = [("a", -76 * 10**24), ("b", 0), ("c", 5), ("d", 10**18), ("e", 4236093987093344794217)]
    df = spark.createDataFrame(
        [(k, Decimal(v)) for k, v in values],
        "address string, current_balance decimal(38,0)",
    )
    got = dict(rows(balances.to_tokens(df), "address", "tokens"))
    assert got == {"a": "-76000000.000000000000000000", "b": "0.000000000000000000",
                   "c": "0.000000000000000005", "d": "1.000000000000000000",
                   "e": "4236.093987093344794217"}


def test_overflow_is_an_error_without_ansi_mode_too(spark):
    ev = frame(spark, [event(1, 100, 0, "Transfer", [Z, A, 10**38])])
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            balances.current_token_balances(ev).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
