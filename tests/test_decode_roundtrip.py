"""Encoding random arguments as raw logs and decoding them gives the arguments back.

The logs here are made up for the test; the event definitions are the contract's own.
"""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tokenledger.schemas import RAW_LOGS
from tokenledger.sources import logs
from tokenledger.sources.tables import read_table

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

address_value = st.integers(0, 2**160 - 1)
uint_value = st.integers(0, 2**256 - 1)
bytes_value = st.integers(0, 2**256 - 1)


def encode(spec, values):
    """Topics and data of one log of ``spec`` carrying ``values`` (in declared order)."""
    topics, data = [spec.topic0.upper().replace("0X", "0x")], "0x"
    for inp, v in zip(spec.inputs, values):
        word = format(v, "064x")
        if inp.indexed:
            topics.append("0x" + word)
        else:
            data += word
    return topics, data


def text(kind, v):
    if kind == "address":
        return "0x" + format(v, "040x")
    if kind.startswith("uint"):
        return str(v)
    return "0x" + format(v, "064x")


@SETTINGS
@given(st.data())
def test_every_event_kind_round_trips(spark, data):
    specs_df = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "event_specs")
    specs = specs_df.collect()
    raw_rows, expected = [], {}
    for i, spec in enumerate(specs):
        values = [
            data.draw({"address": address_value, "uint256": uint_value}.get(inp.type, bytes_value))
            for inp in spec.inputs
        ]
        topics, payload = encode(spec, values)
        raw_rows.append(("0xABCDEF", topics, payload, 1000 + i, "0xBB", "0xTT", 0, i))
        expected[i] = (spec.event_name, {inp.name: text(inp.type, v) for inp, v in zip(spec.inputs, values)})
    raw = spark.createDataFrame(raw_rows, RAW_LOGS)
    got = {r.log_index: (r.event_name, r.args) for r in logs.decode_logs(raw, specs_df).collect()}
    assert got == expected
    assert logs.decode_rejects(raw, specs_df).count() == 0
