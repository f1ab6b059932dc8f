"""Decoding the logs of any event from its ABI entry alone: text, lists, tuples and signed numbers.

An input's type decides how it is read, so an entry is turned into one column expression for each
input; all of it runs in built-in functions. Numbers come out as exact decimal text, ``bool`` as
``true`` or ``false``, ``string`` as text, and addresses and bytes as ``0x`` plus lower-case hex.
Lists are arrays, and tuples are structs with their members' names. An indexed input of more than
one word has only its hash in the log, which is returned in its place.

``decode_logs`` in ``tokenledger.sources.logs`` is the faster way for many events whose inputs all
take one word.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.functions import wide
from tokenledger.functions.columns import address
from tokenledger.functions.words import address_text, bytes32_text
from tokenledger.schemas import AMOUNT
from tokenledger.sources.abi import event_topic

WORD = 32
_LIST = re.compile(r"(.*)\[(\d*)\]$")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _items_type(kind: dict) -> tuple[dict, int | None] | None:
    """The type of a list's items and its fixed length, if it has one; None for other types."""
    found = _LIST.match(kind["type"])
    if not found:
        return None
    return {**kind, "type": found[1]}, int(found[2]) if found[2] else None


def _size(kind: dict) -> int | None:
    """The bytes that a value takes in place; None if an offset stands there instead."""
    if of := _items_type(kind):
        inner = _size(of[0])
        return None if of[1] is None or inner is None else of[1] * inner
    if kind["type"] == "tuple":
        sizes = [_size(member) for member in kind["components"]]
        return None if None in sizes else sum(sizes)
    return None if kind["type"] in ("string", "bytes") else WORD


def _word(data: Column, at: Column) -> Column:
    """The word at byte ``at`` as hex digits, null if the data ends before it does."""
    whole = at + WORD <= F.octet_length(data)
    return F.when(whole, F.hex(F.substring(data, (at + 1).cast("int"), F.lit(WORD))))


def _count(word: Column) -> Column:
    """A word that holds a length or an offset, null if it is larger than any log could be."""
    return F.when(word.startswith("0" * 56), F.conv(F.substring(word, 57, 8), 16, 10).cast("long"))


def _limbs_of(value: int) -> list[Column]:
    """A constant as limbs, most significant first, as ``wide`` has them."""
    base = 10**wide.LIMB_DIGITS
    return [F.lit(Decimal(value // base**i % base)) for i in reversed(range(wide.LIMBS))]


def _integer(word: Column, signed: bool) -> Column:
    """The exact decimal text of a 256-bit number."""
    chunks = [F.conv(F.substring(word, 57 - 8 * k, 8), 16, 10).cast("decimal(10,0)") for k in range(8)]

    def text(c: Column) -> Column:
        parts = [[F.get(c, k) * limb for limb in _limbs_of(2 ** (32 * k))] for k in range(8)]
        if signed:
            negative = F.when(F.get(c, 7) >= 2**31, -1).otherwise(0).cast("decimal(1,0)")
            parts.append([negative * limb for limb in _limbs_of(2**256)])
        return wide.render([reduce(add, limbs).cast(AMOUNT) for limbs in zip(*parts)])

    small = F.conv(F.substring(word, 49, 16), 16, 10)
    return F.when(word.startswith("0" * 48), small).otherwise(_with(F.array(*chunks), text))


def _scalar(kind: str, word: Column) -> Column:
    """The text of a value that takes one word."""
    if kind == "address":
        return address_text(word)
    if kind == "bool":
        return F.when(word == "0" * 64, "false").when(word.isNotNull(), "true")
    if kind.startswith(("uint", "int")):
        return _integer(word, signed=kind.startswith("int"))
    length = re.fullmatch(r"bytes(\d+)", kind)
    if not length:
        raise ValueError(f"unknown type {kind}")
    return bytes32_text(F.substring(word, 1, 2 * int(length[1])))


def _items(kind: dict, data: Column, start: Column, count: Column) -> Column:
    """``count`` values one after another, null if one of them can't be read.

    Offsets may point several items to the same bytes. Items that together claim more than the data
    holds are refused, so a short log can't unfold into a huge one.
    """
    width = _size(kind) or WORD
    places = lambda n: F.transform(F.array_repeat(F.lit(0), n.cast("int")), lambda _, i: start + i * width)
    fits = start + count * width <= F.octet_length(data)
    of = _items_type(kind)
    if kind["type"] in ("string", "bytes") or (of and of[1] is None):
        claimed = lambda at: _count(_word(data, start + _count(_word(data, at))))
        total = F.reduce(places(count), F.lit(0).cast("long"), lambda sum_, at: sum_ + claimed(at))
        fits = F.when(fits, total <= F.octet_length(data))
    values = F.when(fits, F.transform(places(count), lambda at: _value(kind, data, start, at)))
    return _with(values, lambda v: F.when(~F.exists(v, lambda x: x.isNull()), v))


def _members(kinds: list[dict], data: Column, start: Column) -> Column:
    """The values of a tuple, or of a log's data, as a struct; null if one of them can't be read."""
    names = [kind["name"] or f"value{i}" for i, kind in enumerate(kinds)]
    values, at = [], 0
    for name, kind in zip(names, kinds):
        values.append(_value(kind, data, start, start + at).alias(name))
        at += _size(kind) or WORD
    readable = lambda s: reduce(and_, [s.getField(name).isNotNull() for name in names])
    return _with(F.struct(*values), lambda s: F.when(readable(s), s))


def _value(kind: dict, data: Column, start: Column, at: Column) -> Column:
    """The value that stands at ``at``, or whose offset from ``start`` stands there."""
    if _size(kind) is None:
        return _with(start + _count(_word(data, at)), lambda place: _content(kind, data, place))
    return _content(kind, data, at)


def _content(kind: dict, data: Column, at: Column) -> Column:
    if of := _items_type(kind):
        if of[1] is not None:
            return _items(of[0], data, at, F.lit(of[1]))
        return _with(_count(_word(data, at)), lambda n: _items(of[0], data, at + WORD, n))
    if kind["type"] == "tuple":
        return _members(kind["components"], data, at)
    if kind["type"] not in ("string", "bytes"):
        return _with(_word(data, at), lambda word: _scalar(kind["type"], word))

    def text(n: Column) -> Column:
        # The bytes are filled up to whole words.
        whole = at + WORD + F.ceil(n / WORD) * WORD <= F.octet_length(data)
        found = F.when(whole, F.substring(data, (at + WORD + 1).cast("int"), n.cast("int")))
        if kind["type"] == "string":
            return found.cast("string")
        return F.concat(F.lit("0x"), F.lower(F.hex(found)))

    return _with(_count(_word(data, at)), text)


def read_event(raw: DataFrame, event: dict) -> DataFrame:
    """The raw logs of one event, an entry of an ABI, with their values or why they have none.

    ``inputs`` is a struct with a field for each input, and ``reason`` is null where it was read:
    ``topic_count`` if the topics aren't those of the indexed inputs, ``data_length`` if the data
    ends too early, isn't hex or, where every input has a fixed size, goes on too long.
    """
    topic = event_topic(event)
    indexed = [i for i in event["inputs"] if i["indexed"]]
    others = [i for i in event["inputs"] if not i["indexed"]]
    logs = raw.where(F.lower(F.get("topics", F.lit(0))) == F.lit(topic))

    def topic_value(entry: dict, slot: int) -> Column:
        word = F.substring(F.upper(F.get("topics", F.lit(slot))), 3, 64)
        one_word = _size(entry) == WORD and entry["type"] != "tuple" and not _items_type(entry)
        return _scalar(entry["type"] if one_word else "bytes32", word)

    data = F.when(F.length("data") % 2 == 0, F.unhex(F.regexp_replace("data", "^0[xX]", "")))
    size = sum(_size(i) or 0 for i in others)
    if all(_size(i) is not None for i in others):
        data = F.when(F.octet_length(data) == size, data)
    body = _with(data, lambda d: _members(others, d, F.lit(0).cast("long"))) if others else data
    logs = logs.withColumn("_body", body)
    reason = F.when(F.size("topics") != len(indexed) + 1, "topic_count").when(
        F.col("_body").isNull(), "data_length"
    )
    values = []
    for entry in event["inputs"]:
        if entry["indexed"]:
            value = topic_value(entry, indexed.index(entry) + 1)
        else:
            value = F.col("_body").getField(entry["name"] or f"value{others.index(entry)}")
        values.append(value.alias(entry["name"]))
    inputs = F.struct(*values) if values else F.struct(F.lit(None).alias("none"))
    return logs.select(
        address("address").alias("contract"),
        F.lit(topic).alias("topic0"),
        F.lit(event["name"]).alias("event_name"),
        F.when(reason.isNull(), inputs).alias("inputs"),
        "block_number",
        F.lower("block_hash").alias("block_hash"),
        F.lower("transaction_hash").alias("transaction_hash"),
        "transaction_index",
        "log_index",
        reason.alias("reason"),
    )


def store_event(raw: DataFrame, event: dict, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the logs of one event to the new ``folder``; the decoded logs and the rejected ones.

    Both are written in one pass over the archive, apart from each other.
    """
    rows = read_event(raw, event).withColumn("decoded", F.col("reason").isNull())
    rows.write.partitionBy("decoded").parquet(folder)
    stored = raw.sparkSession.read.schema(rows.schema).parquet(folder)
    good, bad = stored.where("decoded"), stored.where("NOT decoded")
    return good.drop("decoded", "reason"), bad.drop("decoded", "inputs")
