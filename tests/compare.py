"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "chain_events",
    "raw_logs",
    "decoded_logs",
    "block_times",
    "probes",
    "event_specs",
    "documents",
)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(int(v)) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, float):
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted(rows_of(df), key=repr)
    exp = sorted([tuple(norm(x) for x in r) for r in expected], key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(f"rows differ; expected-not-got {missing}; got-not-expected {extra}")
