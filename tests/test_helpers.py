"""Small library helpers: database row preparation, session settings, filtered log reads."""

import os
from decimal import Decimal

from compare import duck
from tokenledger.functions.columns import packed_address, unpacked_address
from tokenledger.operators.relational import running_totals
from tokenledger import session
from tokenledger.sources.jdbc import as_database_rows
from tokenledger.sources.tables import path_exists, read_events


def test_wide_amounts_become_text_for_narrow_databases(spark):
    df = spark.createDataFrame([("a", Decimal(10**35))], "address string, balance decimal(38,0)")
    out = as_database_rows(df, max_decimal_digits=31)
    assert dict(out.dtypes)["balance"] == "string"
    assert out.first().balance == str(10**35)
    assert dict(as_database_rows(df).dtypes)["balance"] == "decimal(38,0)"


def test_recommended_settings_are_applied(spark):
    before = {k: spark.conf.get(k, None) for k in session.RECOMMENDED}
    try:
        session.apply_recommended(spark)
        for key, value in session.RECOMMENDED.items():
            assert spark.conf.get(key) == value
    finally:
        for key, value in before.items():
            if value is not None:
                spark.conf.set(key, value)


def test_absent_log_reads_empty_with_its_schema(spark, tmp_path):
    missing = str(tmp_path / "no-log-here")
    assert not path_exists(spark, missing)
    df = read_events(spark, missing)
    assert df.count() == 0
    assert [f.name for f in df.schema.fields][:3] == ["id", "event_type", "args"]


def test_filtered_reads_return_exactly_the_matching_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    log = read_events(spark, os.path.join(folder, "chain_events.parquet"))
    picked = log.where("event_type = 'DelegateChanged' AND block_number BETWEEN 15000000 AND 16000000")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = picked._jdf.queryExecution().explainString(mode)
    assert "EqualTo(event_type,DelegateChanged)" in plan and "GreaterThanOrEqual(block_number" in plan
    _, expected = duck(folder, """SELECT count(*) FROM chain_events
        WHERE event_type = 'DelegateChanged' AND block_number BETWEEN 15000000 AND 16000000""")
    assert picked.count() == expected[0][0]


def test_any_text_survives_packing_and_stays_different(spark):
    a = "0x" + "ab" * 20
    texts = [a, a.upper(), a[2:], a + "\n", a[:-1], a + "0", "", "x" * 20, "y" * 19, "Ünïcode", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", packed_address("t").alias("p")).select("t", "p", unpacked_address("p").alias("u"))
    rows = out.collect()
    assert [r.u for r in rows] == texts
    assert len(rows[0].p) == 20 and len({r.p and bytes(r.p) for r in rows}) == len(texts)


def test_rows_are_numbered_in_the_order_of_any_keys(spark):
    keys = ["0x" + "ab" * 20, "0x" + "ab" * 19 + "aa", "0xab", "", "0x" + "AB" * 20, "zebra", "0xabababzz"]
    rows = [(k, block, 1) for k in keys for block in (250_000, 7, 100_001)]
    df = spark.createDataFrame(rows, "k string, b bigint, v bigint")
    out = running_totals(df, "k", "b", ["v"], ["total"], ordinal_col="n").collect()
    assert [(r.k, r.b) for r in sorted(out, key=lambda r: r.n)] == sorted((k, b) for k, b, _ in rows)
    assert sorted(r.n for r in out) == list(range(1, len(rows) + 1))
    assert all(r.total == {7: 1, 100_001: 2, 250_000: 3}[r.b] for r in out)
