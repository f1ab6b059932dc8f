"""Small event logs built by the tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from tokenledger.schemas import CHAIN_EVENTS, KIND_ARGS


def addr(n: int) -> str:
    return "0x" + format(n, "040x")


Z, A, B, C, D, E = addr(0), addr(10), addr(11), addr(12), addr(13), addr(14)


def tx(n: int) -> str:
    return "0x" + hashlib.sha256(f"tx{n}".encode()).hexdigest()


def block_hash(b: int) -> str:
    return "0x" + hashlib.sha256(f"block{b}".encode()).hexdigest()


def args_text(kind: str, values) -> str:
    parts = []
    for key, v in zip(KIND_ARGS[kind], values):
        parts.append(f'"{key}": {v}' if isinstance(v, int) else f'"{key}": {json.dumps(v)}')
    return "{" + ", ".join(parts) + "}"


def event(i, block, log, kind, values, ts="auto", tx_hash=None, args=None, address=addr(999999)):
    return (
        i,
        kind,
        args if args is not None else args_text(kind, values),
        log,
        log,
        tx_hash or tx(i),
        address,
        block_hash(block),
        block,
        block * 10 if ts == "auto" else ts,
        dt.datetime(2024, 1, 1),
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, CHAIN_EVENTS)


# The fifteen-event golden ledger: mint, delegation, netting within a block, a
# self-transfer, log-index tie-breaks, a block without a time and a zero-value transfer.
GOLDEN = [
    event(1, 100, 0, "Transfer", [Z, A, 1000]),
    event(2, 100, 1, "DelegateChanged", [A, Z, C]),
    event(3, 100, 2, "DelegateVotesChanged", [C, 0, 1000]),
    event(4, 101, 0, "Transfer", [A, B, 300]),
    event(5, 101, 1, "DelegateVotesChanged", [C, 1000, 700]),
    event(6, 101, 2, "Transfer", [A, B, 200]),
    event(7, 101, 3, "DelegateVotesChanged", [C, 700, 500]),
    event(8, 102, 0, "Transfer", [B, B, 50]),
    event(9, 102, 1, "DelegateChanged", [B, Z, C]),
    event(10, 102, 2, "DelegateVotesChanged", [C, 500, 1000]),
    event(11, 102, 3, "DelegateChanged", [B, C, D]),
    event(12, 102, 4, "DelegateVotesChanged", [C, 1000, 500]),
    event(13, 102, 5, "DelegateVotesChanged", [D, 0, 500]),
    event(14, 103, 0, "DelegateChanged", [E, Z, C], ts=None),
    event(15, 104, 0, "Transfer", [D, C, 0]),
]


def rows(df, *cols):
    out = []
    for r in df.select(*cols).collect() if cols else df.collect():
        out.append(tuple(int(v) if hasattr(v, "as_tuple") else v for v in r))
    return sorted(out, key=repr)
