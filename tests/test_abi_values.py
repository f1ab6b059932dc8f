"""Values of every type survive encoding and decoding; broken data is refused. Logs are made up."""

import os
import random
import re

from tokenledger.schemas import RAW_LOGS
from tokenledger.sources.abi import event_topic
from tokenledger.sources.abi_values import read_event, store_event
from tokenledger.sources.logs import decode_logs
from tokenledger.sources.tables import fresh_dir, read_table

POINT = [{"name": "x", "type": "int16"}, {"name": "label", "type": "string"}]
TYPES = ["int256", "uint256", "bool", "address", "bytes4", "bytes", "string", "int8[3]", "uint64[]", "string[][2]", "bytes[][]", "tuple", "tuple[]"]
EVENT = {
    "name": "Made",
    "inputs": [
        {"name": f"v{i}", "type": t, "indexed": False, "components": POINT} for i, t in enumerate(TYPES)
    ],
}


def word(n):
    return (n % 2**256).to_bytes(32, "big")


def is_long(kind):
    inner = re.match(r"(.*)\[(\d*)\]$", kind)
    if inner:
        return inner[2] == "" or is_long(inner[1])
    return kind in ("string", "bytes", "tuple")  # this test's tuple holds a string


def together(kinds, values):
    """Values with their heads first and what the heads' offsets point to behind them."""
    parts = [encoded(k, v) for k, v in zip(kinds, values)]
    at = sum(32 if is_long(k) else len(p) for k, p in zip(kinds, parts))
    heads, tails = b"", b""
    for kind, part in zip(kinds, parts):
        if is_long(kind):
            heads, tails = heads + word(at + len(tails)), tails + part
        else:
            heads += part
    return heads + tails


def encoded(kind, value):
    if inner := re.match(r"(.*)\[(\d*)\]$", kind):
        count = b"" if inner[2] else word(len(value))
        return count + together([inner[1]] * len(value), value)
    if kind == "tuple":
        return together([m["type"] for m in POINT], value)
    if kind in ("string", "bytes"):
        body = value.encode() if kind == "string" else bytes.fromhex(value[2:])
        return word(len(body)) + body + bytes(-len(body) % 32)
    if kind.startswith("bytes"):
        return bytes.fromhex(value[2:]).ljust(32, b"\0")
    if kind == "address":
        return word(int(value, 16))
    return word({"true": 1, "false": 0}[value] if kind == "bool" else int(value))


def random_value(kind, rng):
    if inner := re.match(r"(.*)\[(\d*)\]$", kind):
        count = int(inner[2]) if inner[2] else rng.randrange(4)
        return [random_value(inner[1], rng) for _ in range(count)]
    if kind == "tuple":
        return tuple(random_value(m["type"], rng) for m in POINT)
    if kind == "string":
        return rng.choice(["", "a", "žluť 🐎\n\t ", "x" * 32, "y" * 33, "\0"])
    if kind == "bool":
        return rng.choice(["true", "false"])
    if kind.startswith(("bytes", "address")):
        size = {"bytes4": 4, "address": 20}.get(kind, rng.choice([0, 1, 32, 40]))
        return "0x" + rng.randbytes(size).hex()
    bits = int(kind.lstrip("uint"))
    least, most = (0, 2**bits - 1) if kind[0] == "u" else (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
    return str(rng.choice([least, most, 0, 1, most // 3, least // 3, rng.randint(least, most)]))


def log(number, topics, data):
    return ("0xAB", topics, data, number, "0xB", "0xC", 0, 0)


def plain(value):
    if isinstance(value, tuple):
        return tuple(plain(v) for v in value)
    return [plain(v) for v in value] if isinstance(value, list) else value


def test_values_of_every_type_survive(spark):
    rng = random.Random(3)
    made = [[random_value(t, rng) for t in TYPES] for _ in range(60)]
    topic = event_topic(EVENT)
    texts = ["0x" + together(TYPES, values).hex() for values in made]
    raw = spark.createDataFrame([log(i, [topic], text) for i, text in enumerate(texts)], RAW_LOGS)
    got = {r.block_number: r for r in read_event(raw, EVENT).collect()}
    assert {r.reason for r in got.values()} == {None}
    for i, values in enumerate(made):
        assert plain(tuple(got[i].inputs)) == tuple(values)

    lost = raw.selectExpr("address", "topics", "left(data, 2 + 64 * 8) AS data", *raw.columns[3:])
    assert {r.reason for r in read_event(lost, EVENT).collect()} == {"data_length"}


def test_data_that_cannot_be_right_is_refused(spark):
    event = {"name": "Told", "inputs": [{"name": "texts", "type": "string[]", "indexed": False}]}
    topic = event_topic(event)
    right = together(["string[]"], [["one", "two"]]).hex()
    huge = (word(32) + word(2**40)).hex()
    far = (word(2**255) + word(0)).hex()
    # A hundred items that all point to one text of 1,000 bytes.
    text = word(1000) + bytes(1024)
    folded = (word(32) + word(100) + word(3200) * 100 + text).hex()
    cases = ["0x" + d for d in (right, right[:-64], huge, far, folded, "zz" + right, right[1:], "")]
    logs = [log(i, [topic], d) for i, d in enumerate(cases)]
    logs += [log(90, [topic, topic], cases[0]), log(91, [event_topic(EVENT)], cases[0]), log(92, [], "0x")]
    raw = spark.createDataFrame(logs, RAW_LOGS)
    good, bad = store_event(raw, event, fresh_dir(spark, "told"))
    assert [(r.block_number, r.inputs.texts) for r in good.collect()] == [(0, ["one", "two"])]
    reasons = {i: "data_length" for i in range(1, 8)} | {90: "topic_count"}
    assert {r.block_number: r.reason for r in bad.collect()} == reasons


def test_stored_events_decode_as_by_their_definitions(spark, data_dir_root):
    folder = os.path.join(data_dir_root, "sf0.001")
    raw, specs = (read_table(spark, folder, t) for t in ("raw_logs", "event_specs"))
    row = lambda r: (r.contract, r.event_name, r.block_number, r.block_hash, r.transaction_hash, r.log_index)
    expected = sorted((*row(r), sorted(r.args.items())) for r in decode_logs(raw, specs).collect())
    got = []
    for spec in specs.collect():
        event = {"name": spec.event_name, "inputs": [i.asDict() for i in spec.inputs]}
        assert event_topic(event) == spec.topic0.lower()
        read = read_event(raw, event).where("reason IS NULL").collect()
        got += [(*row(r), sorted(r.inputs.asDict().items())) for r in read]
    assert sorted(got) == expected and expected
