"""Event definitions read from an ABI equal the stored ones. The ABI texts are made up from them."""

import json
import os

import pytest

from tokenledger.sources.abi import event_definitions, keccak256
from tokenledger.sources.logs import decode_logs
from tokenledger.sources.tables import read_table


def test_hashes_of_known_texts():
    assert keccak256(b"").hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    transfer = "ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    assert keccak256(b"Transfer(address,address,uint256)").hex() == transfer
    assert len({keccak256(b"x" * n) for n in range(130, 280)}) == 150


def test_definitions_equal_the_stored_ones(spark, data_dir_root):
    folder = os.path.join(data_dir_root, "sf0.001")
    stored = read_table(spark, folder, "event_specs")
    known = stored.collect()
    abi = [
        {"type": "event", "name": r.event_name, "inputs": [i.asDict() for i in r.inputs]} for r in known
    ]
    abi += [
        {"type": "function", "name": "transfer", "inputs": []},
        {"type": "event", "name": "Hidden", "anonymous": True, "inputs": []},
    ]
    got = event_definitions(spark, json.dumps(abi))
    assert sorted(got.collect()) == sorted(known)
    raw = read_table(spark, folder, "raw_logs")
    assert decode_logs(raw, got).count() == decode_logs(raw, stored).count() > 0


def test_inputs_that_the_decoder_cannot_read_are_refused(spark):
    pair = {"name": "p", "type": "tuple[]", "indexed": False, "components": [{"type": "string"}]}
    abi = json.dumps(
        [
            {"type": "event", "name": "Named", "inputs": [pair]},
            {"type": "event", "name": "Plain", "inputs": []},
        ]
    )
    with pytest.raises(ValueError, match=r"Named.*\(string\)\[\]"):
        event_definitions(spark, abi)
    assert [r.signature for r in event_definitions(spark, abi, ["Plain"]).collect()] == ["Plain()"]
    with pytest.raises(ValueError, match="Other"):
        event_definitions(spark, abi, ["Other"])
