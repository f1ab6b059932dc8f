"""Event definitions from a contract's ABI, in the form that ``decode_logs`` takes."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tokenledger.schemas import EVENT_SPECS

#: Types of one 32-byte word that the decoder turns into text.
READABLE = re.compile(r"address|bool|bytes32|uint\d+")
_LANE = (1 << 64) - 1
_RATE = 136


def _rotated(lane: int, by: int) -> int:
    by %= 64
    return (lane << by | lane >> (64 - by)) & _LANE


def _permuted(a: list[list[int]]) -> list[list[int]]:
    """The state after the 24 rounds of Keccak-f[1600]; ``a[x][y]`` are its lanes."""
    register = 1
    for _ in range(24):
        parity = [column[0] ^ column[1] ^ column[2] ^ column[3] ^ column[4] for column in a]
        for x in range(5):
            change = parity[x - 1] ^ _rotated(parity[(x + 1) % 5], 1)
            a[x] = [lane ^ change for lane in a[x]]
        x, y, moving = 1, 0, a[1][0]
        for step in range(1, 25):
            x, y = y, (2 * x + 3 * y) % 5
            moving, a[x][y] = a[x][y], _rotated(moving, step * (step + 1) // 2)
        a = [
            [a[x][y] ^ (~a[(x + 1) % 5][y] & a[(x + 2) % 5][y]) for y in range(5)] for x in range(5)
        ]
        for bit in range(7):
            register = (register << 1 ^ (register >> 7) * 0x171) & 0xFF
            if register & 2:
                a[0][0] ^= 1 << ((1 << bit) - 1)
    return a


def keccak256(data: bytes) -> bytes:
    """The hash that Ethereum names events by. It pads otherwise than SHA3-256 of ``hashlib``."""
    padded = bytearray(data) + bytes(_RATE - len(data) % _RATE)
    padded[len(data)] ^= 0x01
    padded[-1] ^= 0x80
    a = [[0] * 5 for _ in range(5)]
    for start in range(0, len(padded), _RATE):
        for i in range(_RATE // 8):
            at = start + 8 * i
            a[i % 5][i // 5] ^= int.from_bytes(padded[at : at + 8], "little")
        a = _permuted(a)
    return b"".join(a[i][0].to_bytes(8, "little") for i in range(4))


def _type(entry: dict) -> str:
    """An input's type as signatures have it: a tuple as the list of its members' types."""
    if not entry["type"].startswith("tuple"):
        return entry["type"]
    return f"({','.join(map(_type, entry['components']))}){entry['type'][len('tuple'):]}"


def event_signature(entry: dict) -> str:
    """An ABI event's name with the types of its inputs."""
    return f"{entry['name']}({','.join(map(_type, entry['inputs']))})"


def event_topic(entry: dict) -> str:
    """The first topic of an ABI event's logs."""
    return "0x" + keccak256(event_signature(entry).encode()).hex()


def event_definitions(
    spark: SparkSession, abi: str, events: Collection[str] | None = None
) -> DataFrame:
    """The events of a contract's ABI (JSON text), or those named in ``events``.

    Anonymous events are left out, as their logs don't name them. An event with an input that
    takes more than one word, or is signed, is an error: leave it out by naming the others, and
    decode its logs with ``tokenledger.sources.abi_values``.
    """
    rows = []
    for entry in json.loads(abi):
        if entry["type"] != "event" or entry.get("anonymous"):
            continue
        name = entry["name"]
        if events is not None and name not in events:
            continue
        inputs = [(i["name"], _type(i), i["indexed"]) for i in entry["inputs"]]
        unread = [kind for _, kind, _ in inputs if not READABLE.fullmatch(kind)]
        if unread:
            raise ValueError(f"event {name} has inputs that can't be decoded: {', '.join(unread)}")
        rows.append((event_topic(entry), name, event_signature(entry), inputs))
    missing = set(events or ()) - {row[1] for row in rows}
    if missing:
        raise ValueError(f"the ABI has no events {', '.join(sorted(missing))}")
    return spark.createDataFrame(rows, EVENT_SPECS)
