"""The stored logs every derived table starts from.

The event log may hold a log twice (a replay stored under a later id, its hash differing in
``0x`` prefix or case) and, rarely, arguments that were cut short. Derived tables count each
natural key once, as its lowest-id row, and skip rows whose arguments are not a JSON object
holding the kind's keys.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.functions.columns import (
    address,
    hash_key,
    is_json_object,
    packed_address,
    packed_hex,
    parse_args,
    unpacked_address,
    unpacked_hex,
)
from tokenledger.operators.relational import latest_per_key
from tokenledger.schemas import AMOUNT_ARGS, KIND_ARGS

# Hex digits of a transaction hash.
HASH_DIGITS = 64


def first_copies(events: DataFrame) -> DataFrame:
    """One row per natural key (event_type, hash as lower-case hex, log_index): the lowest id.

    Adds ``tx_key``, the normalized transaction hash.
    """
    keyed = events.withColumn("tx_key", packed_hex(hash_key("transaction_hash"), HASH_DIGITS))
    first = latest_per_key(keyed, ["event_type", "tx_key", "log_index"], [F.col("id").asc()])
    return first.withColumn("tx_key", unpacked_hex("tx_key", HASH_DIGITS))


def _parsed(rows: DataFrame, kind: str) -> DataFrame:
    """Arguments as the struct ``a``, NULL unless they are a JSON object."""
    return rows.withColumn("a", F.when(is_json_object("args"), parse_args("args", KIND_ARGS[kind])))


def _is_complete(kind: str) -> Column:
    return reduce(and_, [F.col("a")[k].isNotNull() for k in KIND_ARGS[kind]])


def complete_args(rows: DataFrame, kind: str) -> DataFrame:
    """Rows whose arguments are a JSON object holding the kind's keys, parsed into ``a``."""
    return _parsed(rows, kind).where(_is_complete(kind))


def stored_logs(events: DataFrame, kind: str) -> DataFrame:
    """Logs of one kind as derived tables count them, with arguments parsed into ``a``.

    The kind filter comes first so that it reaches the Parquet scan; the key holds the kind,
    so deduplicating within it is the same as deduplicating the whole log. Arguments are parsed
    once, before the shuffle that deduplicates, which then carries only the fields that are used
    later, addresses in lower case and packed.
    """
    parsed = _parsed(events.where(F.col("event_type") == F.lit(kind)), kind)
    fields = {k: F.col("a")[k] for k in KIND_ARGS[kind]}
    packed = {
        f"_a_{k}": f if k in AMOUNT_ARGS else packed_address(address(f)) for k, f in fields.items()
    }
    parsed = parsed.withColumns({"_complete": _is_complete(kind), **packed}).drop("args", "a")
    first = first_copies(parsed).where("_complete")
    own = [
        (F.col(f"_a_{k}") if k in AMOUNT_ARGS else unpacked_address(f"_a_{k}")).alias(k)
        for k in KIND_ARGS[kind]
    ]
    return first.withColumn("a", F.struct(*own)).drop("_complete", *packed)
