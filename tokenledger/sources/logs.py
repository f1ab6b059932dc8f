"""Raw and decoded logs: reading the archive, decoding against event definitions, normalizing.

The event definitions table is the contract's fixed list of events (seven rows), so joining
it by broadcast has a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenledger.functions.columns import address, bytes_hex, hash_key
from tokenledger.functions.words import address_text, bytes32_text, with_uint256_texts
from tokenledger.schemas import AMOUNT_ARGS, CHUNK_SIZE, DECODED_LOGS, FAILED_RANGE, KIND_ARGS


def _specs(event_specs: DataFrame) -> DataFrame:
    """Event definitions with each input's slot among the indexed or the data inputs."""
    slotted = F.expr(
        "transform(inputs, (x, i) -> named_struct('name', x.name, 'type', x.type, "
        "'indexed', x.indexed, "
        "'slot', size(filter(slice(inputs, 1, i), y -> y.indexed = x.indexed))))"
    )
    return event_specs.select(
        F.lower("topic0").alias("_topic0"),
        "event_name",
        slotted.alias("_inputs"),
        F.size(F.filter("inputs", lambda x: x["indexed"])).alias("_n_indexed"),
        F.size(F.filter("inputs", lambda x: ~x["indexed"])).alias("_n_data"),
    )


def _classified(raw: DataFrame, event_specs: DataFrame) -> DataFrame:
    """Raw logs with their matching definition (if any) and the first reason they fail."""
    logs = raw.withColumn("_t0", F.lower(F.get("topics", 0))).withColumn(
        "_data", F.regexp_replace(F.lower("data"), "^0x", "")
    )
    joined = logs.join(F.broadcast(_specs(event_specs)), F.col("_t0") == F.col("_topic0"), "left")
    reason = (
        F.when(F.col("event_name").isNull(), F.lit("unknown_topic"))
        .when(F.size("topics") != F.col("_n_indexed") + 1, F.lit("topic_count"))
        .when(
            (F.length("_data") != F.col("_n_data") * 64) | ~F.col("_data").rlike("^[0-9a-f]*$"),
            F.lit("data_length"),
        )
    )
    return joined.withColumn("_reason", reason)


def _slot_values(ok: DataFrame, slots: int) -> DataFrame:
    """Adds ``args``: each input's name mapped to its decoded text, in declared order.

    Input ``i`` takes its word from ``topics[1 + slot]`` if indexed, else from the data
    words; ``slots`` is the largest number of inputs of any definition.
    """
    words = {}
    for i in range(slots):
        spec = F.get("_inputs", i)
        words[f"_w{i}"] = F.when(
            spec["indexed"], F.substring(F.lower(F.get("topics", spec["slot"] + 1)), 3, 64)
        ).otherwise(F.substring(F.col("_data"), spec["slot"] * 64 + 1, 64))
    df = ok.withColumns(words)
    is_int = [F.get("_inputs", i)["type"].startswith("uint") | (F.get("_inputs", i)["type"] == "bool") for i in range(slots)]
    df = with_uint256_texts(df, list(words), [f"_int{i}" for i in range(slots)], is_int)
    values = {}
    for i in range(slots):
        spec = F.get("_inputs", i)
        kind = spec["type"]
        values[f"_v{i}"] = (
            F.when(kind == "address", address_text(F.col(f"_w{i}")))
            .when(kind.startswith("uint"), F.col(f"_int{i}"))
            .when(kind == "bool", F.when(F.col(f"_int{i}") == "0", F.lit("false")).otherwise(F.lit("true")))
            .otherwise(bytes32_text(F.col(f"_w{i}")))
        )
        values[f"_k{i}"] = spec["name"]
    df = df.withColumns(values)
    n = F.size("_inputs")
    names = F.slice(F.array(*[F.col(f"_k{i}") for i in range(slots)]), 1, n)
    values = F.slice(F.array(*[F.col(f"_v{i}") for i in range(slots)]), 1, n)
    scratch = [f"_{p}{i}" for p in ("w", "int", "v", "k") for i in range(slots)]
    return df.withColumn("args", F.map_from_arrays(names, values)).drop(*scratch)


def decode_logs(raw: DataFrame, event_specs: DataFrame) -> DataFrame:
    """Raw logs that decode under one of the event definitions, with named argument text.

    A log decodes when ``topics[0]`` matches a definition's ``topic0`` (ignoring case),
    ``topics`` holds one more entry than the indexed inputs, and ``data`` holds 64 hex
    digits per other input. Addresses come out as lower-case ``0x`` text, integers as exact
    decimal digits (up to 78), and ``bytes32`` as lower-case ``0x`` hex.
    """
    # The definitions table is the contract's fixed event list: reading its widest input
    # list is a bounded lookup.
    slots = event_specs.agg(F.max(F.size("inputs"))).first()[0] or 0
    ok = _classified(raw, event_specs).where(F.col("_reason").isNull())
    return _slot_values(ok, slots).select(
        address("address").alias("contract"),
        "event_name",
        "args",
        "block_number",
        F.lower("block_hash").alias("block_hash"),
        F.lower("transaction_hash").alias("transaction_hash"),
        "transaction_index",
        "log_index",
    )


def decode_rejects(raw: DataFrame, event_specs: DataFrame) -> DataFrame:
    """Raw logs that do not decode, each with the first reason it fails."""
    bad = _classified(raw, event_specs).where(F.col("_reason").isNotNull())
    return bad.select(
        address("address").alias("contract"),
        "block_number",
        "log_index",
        F.lower("transaction_hash").alias("transaction_hash"),
        F.col("_reason").alias("reason"),
    )


def read_logs(
    raw: DataFrame,
    event_specs: DataFrame,
    contract: str,
    kind: str,
    from_block: int,
    to_block: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """One contract's raw logs of one event kind over inclusive block ranges.

    The block range filter reaches the Parquet scan. Each row carries the bounds of the
    ``chunk_size`` range holding it; ranges start at ``from_block`` and the last one ends at
    ``to_block``. Malformed logs of the kind are kept for the decoder to reject.
    """
    topic = F.broadcast(
        event_specs.where(F.col("event_name") == F.lit(kind)).select(
            F.lower("topic0").alias("_topic0")
        )
    )
    logs = raw.where(
        (F.col("block_number") >= F.lit(from_block)) & (F.col("block_number") <= F.lit(to_block))
    ).where(F.lower(F.col("address")) == F.lit(contract.lower()))
    start = F.lit(from_block) + F.floor(
        (F.col("block_number") - F.lit(from_block)) / F.lit(chunk_size)
    ).cast("long") * F.lit(chunk_size)
    matched = logs.join(topic, F.lower(F.get("topics", 0)) == F.col("_topic0"), "left_semi")
    return matched.select(
        *raw.columns,
        start.cast("long").alias("range_start"),
        F.least(start + F.lit(chunk_size - 1), F.lit(to_block)).cast("long").alias("range_end"),
    )


def args_json(kind_col: Column, args_map: Column) -> Column:
    """Arguments as a JSON object in declared order: lower-case addresses, bare amounts.

    Written as ``{"k": v, ...}`` text, so amounts of any length keep every digit.
    """
    def entry(key: str) -> Column:
        value = args_map[key]
        if key in AMOUNT_ARGS:
            return F.concat(F.lit(f'"{key}": '), value)
        return F.concat(F.lit(f'"{key}": "'), F.lower(value), F.lit('"'))

    out = F.to_json(args_map)
    for kind, keys in KIND_ARGS.items():
        body = F.concat_ws(", ", *[entry(k) for k in keys])
        out = F.when(kind_col == F.lit(kind), F.concat(F.lit("{"), body, F.lit("}"))).otherwise(out)
    return out


def normalize_events(decoded: DataFrame) -> DataFrame:
    """Decoded logs flattened to the stored log's eight columns; repeats are kept."""
    return decoded.select(
        F.col("event").alias("event_type"),
        args_json(F.col("event"), F.col("args")).alias("args"),
        F.col("logIndex").alias("log_index"),
        F.col("transactionIndex").alias("transaction_index"),
        bytes_hex("transactionHash").alias("transaction_hash"),
        address("address").alias("address"),
        bytes_hex("blockHash").alias("block_hash"),
        F.col("blockNumber").alias("block_number"),
    )


def normalize_decoded(decoded: DataFrame) -> DataFrame:
    """Logs from ``decode_logs`` flattened to the stored log's eight columns."""
    return decoded.select(
        F.col("event_name").alias("event_type"),
        args_json(F.col("event_name"), F.col("args")).alias("args"),
        "log_index",
        "transaction_index",
        F.concat(F.lit("0x"), hash_key("transaction_hash")).alias("transaction_hash"),
        F.col("contract").alias("address"),
        F.concat(F.lit("0x"), hash_key("block_hash")).alias("block_hash"),
        "block_number",
    )


def log_reader():
    """A function that gives a node's log the types of ``DECODED_LOGS``.

    It is a closure, so it reaches the tasks whole, without this module.
    """

    def to_bytes(v):
        if isinstance(v, (bytes, bytearray)):
            return bytes(v)
        text = str(v)
        return bytes.fromhex(text[2:] if text.lower().startswith("0x") else text)

    def decoded(log):
        return {
            "event": log["event"],
            "args": {k: str(v) for k, v in dict(log["args"]).items()},
            "logIndex": int(log["logIndex"]),
            "transactionIndex": int(log["transactionIndex"]),
            "transactionHash": to_bytes(log["transactionHash"]),
            "address": log["address"],
            "blockHash": to_bytes(log["blockHash"]),
            "blockNumber": int(log["blockNumber"]),
        }

    return decoded


def fetch_logs(ranges: DataFrame, fetch, keep_failures: bool = False) -> DataFrame:
    """Decoded logs fetched per (event_type, range_start, range_end) range by ``fetch``.

    ``fetch(event_type, start, end)`` runs in the tasks and returns an iterable of mappings
    with the decoded-log fields (``event``, ``args``, ``logIndex``, ``transactionIndex``,
    ``transactionHash``, ``address``, ``blockHash``, ``blockNumber``); hashes may be bytes or
    hex text. ``fetch`` must have no side effects, since a retried task calls it again.

    A failing range fails the task, and with it the whole read. With ``keep_failures`` it gives
    one row instead, with the range in ``failed`` and no log; rows of logs have null there.
    """
    import pandas as pd

    decoded = log_reader()
    schema = T.StructType([*DECODED_LOGS, FAILED_RANGE]) if keep_failures else DECODED_LOGS

    def run(batches):
        for pdf in batches:
            rows = []
            for kind, start, end in zip(pdf["event_type"], pdf["range_start"], pdf["range_end"]):
                try:
                    rows += [decoded(log) for log in fetch(kind, int(start), int(end))]
                except Exception as error:
                    if not keep_failures:
                        raise
                    why = f"{type(error).__name__}: {error}"
                    failed = {"event_type": kind, "first": int(start), "last": int(end), "error": why}
                    rows.append({"failed": failed})
            frame = pd.DataFrame(rows, columns=schema.fieldNames())
            for number in ("logIndex", "transactionIndex", "blockNumber"):
                frame[number] = frame[number].astype("Int64")
            yield frame.astype(object).where(frame.notna(), None) if keep_failures else frame

    # One range per task: a fetch is I/O bound and ranges are few per run.
    spread = ranges.repartition(F.col("event_type"), F.col("range_start"))
    return spread.mapInPandas(run, schema)
