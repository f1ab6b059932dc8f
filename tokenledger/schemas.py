"""Fixed schemas and event definitions of the token event log.

Every table is read with an explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Exact integer amounts: base units fit 38 digits at 18 decimals (10^20 whole tokens).
AMOUNT = T.DecimalType(38, 0)

# The zero address: sender of mints, an ordinary account otherwise.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# Base units per whole token.
TOKEN_DECIMALS = 18

# Block ranges are fetched in chunks of this many blocks.
CHUNK_SIZE = 100_000

# The three event kinds kept in the stored log, in ingest order.
STORED_KINDS = ("Transfer", "DelegateChanged", "DelegateVotesChanged")

# Argument names of each stored kind, in declared (and JSON) order.
KIND_ARGS = {
    "Transfer": ("from", "to", "value"),
    "DelegateChanged": ("delegator", "fromDelegate", "toDelegate"),
    "DelegateVotesChanged": ("delegate", "previousBalance", "newBalance"),
}

# Arguments of the stored kinds that hold amounts (written as bare JSON integers).
AMOUNT_ARGS = frozenset({"value", "previousBalance", "newBalance"})

# The stored event log. Natural key: (event_type, transaction_hash, log_index).
CHAIN_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("args", T.StringType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("transaction_index", T.IntegerType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# The eight columns a normalized log carries before it is given an id.
NORMALIZED_COLUMNS = (
    "event_type",
    "args",
    "log_index",
    "transaction_index",
    "transaction_hash",
    "address",
    "block_hash",
    "block_number",
)

# Undecoded logs as a node archive serves them.
RAW_LOGS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("transaction_index", T.IntegerType()),
        T.StructField("log_index", T.IntegerType()),
    ]
)

# Logs decoded by a client library for the stored kinds.
DECODED_LOGS = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("args", T.MapType(T.StringType(), T.StringType())),
        T.StructField("logIndex", T.IntegerType()),
        T.StructField("transactionIndex", T.IntegerType()),
        T.StructField("transactionHash", T.BinaryType()),
        T.StructField("address", T.StringType()),
        T.StructField("blockHash", T.BinaryType()),
        T.StructField("blockNumber", T.LongType()),
    ]
)

BLOCK_TIMES = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.LongType()),
    ]
)

PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("block_number", T.LongType()),
    ]
)

EVENT_INPUT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("indexed", T.BooleanType()),
    ]
)

EVENT_SPECS = T.StructType(
    [
        T.StructField("topic0", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("signature", T.StringType()),
        T.StructField("inputs", T.ArrayType(EVENT_INPUT)),
    ]
)

# Decoded logs as the decoder emits them.
DECODED = T.StructType(
    [
        T.StructField("contract", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("args", T.MapType(T.StringType(), T.StringType())),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("transaction_index", T.IntegerType()),
        T.StructField("log_index", T.IntegerType()),
    ]
)

# Raw logs that do not decode.
REJECTS = T.StructType(
    [
        T.StructField("contract", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# A block range that a node did not answer for.
FAILED_RANGE = T.StructField(
    "failed",
    T.StructType(
        [
            T.StructField("event_type", T.StringType()),
            T.StructField("first", T.LongType()),
            T.StructField("last", T.LongType()),
            T.StructField("error", T.StringType()),
        ]
    ),
)

TABLE_SCHEMAS = {
    "chain_events": CHAIN_EVENTS,
    "raw_logs": RAW_LOGS,
    "decoded_logs": DECODED_LOGS,
    "block_times": BLOCK_TIMES,
    "probes": PROBES,
    "event_specs": EVENT_SPECS,
}
