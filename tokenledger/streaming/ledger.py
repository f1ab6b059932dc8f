"""Derived tables kept up to date while stored events arrive as a stream.

The stream reads event-log files in any order and has no watermark: a late row for an old
block is never dropped, because dropping one transfer would make every later balance of both
parties wrong. Each micro-batch runs through ``foreachBatch``:

1. The batch meets the winning copies (the lowest id received so far) of its own keys, and each
   row is told what it changes: a new winner is *added*; a lower-id copy arriving later
   *retracts* the earlier winner; other copies are *duplicates*. Received rows are also appended
   to a *seen* table, in which the next batch finds its keys.
2. Balances are updated from the changes of added winners minus those of retracted ones.
3. Latest voting power per delegate and latest delegation per delegator are merged from
   added winners. Where a retracted row and its replacement differ in block or arguments, the
   addresses they name are recomputed from the seen winners.
4. Quarantine: rows failing a per-row check, and every duplicate (with ``duplicate_key``),
   so a copy that turns out to repeat a lower id moves there even if it arrived first.

State tables live in a store folder with a manifest; each batch publishes one new version
recording its stream and batch id, so a batch replayed after a restart is skipped and readers
always see a consistent set of tables. A stream under a new checkpoint goes on from the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tokenledger.functions.columns import address, amount, hash_key
from tokenledger.operators import ingest
from tokenledger.operators.balances import balance_changes
from tokenledger.operators.relational import latest_per_key
from tokenledger.operators.stored import complete_args
from tokenledger.plans.manifest import Manifest
from tokenledger.schemas import AMOUNT, CHAIN_EVENTS
from tokenledger.sources.tables import stream_id

KEY = ["event_type", "tx_key", "log_index"]

# Every received row, with its normalized hash and per-row rule checks.
SEEN_SCHEMA = T.StructType(
    list(CHAIN_EVENTS.fields)
    + [
        T.StructField("tx_key", T.StringType()),
        T.StructField("checks", T.ArrayType(T.StringType())),
    ]
)

# A key change: a received row and what it does to its key.
CHANGE_SCHEMA = T.StructType(list(SEEN_SCHEMA.fields) + [T.StructField("change", T.StringType())])

TABLES = {
    "balances": "address string, latest_block_number bigint, current_balance decimal(38,0), rows bigint",
    "power": "delegate_address string, voting_power decimal(38,0), block_number bigint, "
    "block_timestamp bigint, log_index int, id bigint",
    "delegations": "delegator string, delegate string, prior_delegate string, block_number bigint, "
    "log_index int, block_timestamp bigint, id bigint",
    "quarantine": "id bigint, reasons array<string>",
    "withdrawn": "id bigint",
}


class LedgerState:
    """The folder of one ledger stream's state tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.checkpoint = ""
        self.manifest = Manifest(spark, root)
        if not self.manifest.exists():
            self.manifest.commit(
                0, {"batch": -1, "seen": [], "clean": [], "tables": {}}
            )

    def _read(self, paths, schema) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def table(self, name: str, state: dict | None = None) -> DataFrame:
        state = state if state is not None else self.manifest.current()[1]
        path = state["tables"].get(name)
        return self._read([path] if path else [], TABLES[name])

    def seen(self, state: dict | None = None) -> DataFrame:
        state = state if state is not None else self.manifest.current()[1]
        return self._read(state["seen"], SEEN_SCHEMA)

    def clean(self, state: dict | None = None) -> DataFrame:
        """Rows that passed every check, less any later found to repeat a lower id."""
        state = state if state is not None else self.manifest.current()[1]
        rows = self._read(state["clean"], SEEN_SCHEMA)
        return rows.join(self.table("withdrawn", state), "id", "left_anti").select(
            *CHAIN_EVENTS.fieldNames()
        )

    # -- reader views -----------------------------------------------------------------------

    def current_balances(self) -> DataFrame:
        return self.table("balances").select("address", "latest_block_number", "current_balance")

    def current_delegate_power(self) -> DataFrame:
        return self.table("power").select(
            "delegate_address", "voting_power", "block_number", "block_timestamp", "log_index"
        )

    def current_delegations(self) -> DataFrame:
        state = self.manifest.current()[1]
        balances = self.table("balances", state).select(
            F.col("address").alias("delegator"), "current_balance"
        )
        return self.table("delegations", state).join(balances, "delegator", "left").select(
            "delegator",
            F.coalesce("current_balance", F.lit(0).cast(AMOUNT)).alias("delegator_balance"),
            "delegate",
            "prior_delegate",
            F.col("block_timestamp").alias("delegated_timestamp"),
        )

    def quarantine(self) -> DataFrame:
        return self.table("quarantine").select("id", "reasons")

    # -- one micro-batch ----------------------------------------------------------------------

    def apply(self, received: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of received rows into the state tables."""
        version, state = self.manifest.current()
        stream = stream_id(self.spark, self.checkpoint) if self.checkpoint else ""
        if stream == state.get("stream") and batch_id <= state["batch"]:
            return
        batch_folder = self.manifest.new_folder("changes")
        key_changes(received, self.seen(state)).write.parquet(batch_folder)
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(batch_folder)
        seg = self.manifest.new_folder("seen")
        changes.where(F.col("change") != "retract").select(*SEEN_SCHEMA.fieldNames()).write.parquet(seg)

        added = changes.where(F.col("change") == "add")
        retracted = changes.where(F.col("change") == "retract")
        duplicates = changes.where(F.col("change") == "duplicate")
        # A replayed log nearly always repeats what the first copy said; only where it doesn't is
        # anything recomputed from the received history.
        altered = retracted.join(added, [*KEY, "block_number", "args"], "left_anti")
        has_altered = not altered.isEmpty()

        tables = dict(state["tables"])
        all_seen = self._read(state["seen"] + [seg], SEEN_SCHEMA)
        tables["balances"] = self._write(
            self._balances(state, added, retracted, altered, all_seen, has_altered), "balances"
        )
        tables["power"] = self._write(
            self._power(state, added, altered, all_seen, has_altered), "power"
        )
        tables["delegations"] = self._write(
            self._delegations(state, added, altered, all_seen, has_altered), "delegations"
        )
        bad = added.where(F.size("checks") > 0).select("id", F.col("checks").alias("reasons")).unionByName(
            duplicates.select(
                "id", F.concat(F.col("checks"), F.array(F.lit("duplicate_key"))).alias("reasons")
            )
        )
        kept = self.table("quarantine", state).join(bad.select("id"), "id", "left_anti")
        tables["quarantine"] = self._write(kept.unionByName(bad), "quarantine")
        # A retracted winner that had passed every check leaves the clean output.
        withdrawn = self.table("withdrawn", state).unionByName(
            retracted.where(F.size("checks") == 0).select("id")
        )
        tables["withdrawn"] = self._write(withdrawn, "withdrawn")
        clean_seg = self.manifest.new_folder("clean")
        added.where(F.size("checks") == 0).select(*SEEN_SCHEMA.fieldNames()).write.parquet(clean_seg)

        self.manifest.commit(
            version,
            {
                "batch": batch_id,
                "stream": stream,
                "seen": state["seen"] + [seg],
                "clean": state["clean"] + [clean_seg],
                "tables": tables,
            },
        )

    def _write(self, df: DataFrame, name: str) -> str:
        folder = self.manifest.new_folder(name)
        df.write.parquet(folder)
        return folder

    def _balances(self, state, added, retracted, altered, all_seen, has_altered) -> DataFrame:
        def changes(df: DataFrame, sign: int) -> DataFrame:
            t = complete_args(df.where(F.col("event_type") == "Transfer"), "Transfer").select(
                F.concat(F.lit("0x"), F.col("tx_key")).alias("transaction_hash"),
                "log_index",
                address(F.col("a")["from"]).alias("from_address"),
                address(F.col("a")["to"]).alias("to_address"),
                amount(F.col("a")["value"]).alias("value"),
                "block_number",
            )
            c = balance_changes(t)
            return c.select(
                "address",
                (F.col("change") * F.lit(sign)).cast(AMOUNT).alias("current_balance"),
                (F.col("block_number") if sign > 0 else F.lit(None).cast("long")).alias(
                    "latest_block_number"
                ),
                F.lit(sign).cast("long").alias("rows"),
            )

        merged = (
            self.table("balances", state)
            .select("address", "current_balance", "latest_block_number", "rows")
            .unionByName(changes(added, 1))
            .unionByName(changes(retracted, -1))
        )
        totals = (
            merged.groupBy("address")
            .agg(
                F.max("latest_block_number").alias("latest_block_number"),
                F.sum("current_balance").cast(AMOUNT).alias("current_balance"),
                F.sum("rows").alias("rows"),
            )
            .where(F.col("rows") > 0)
        )
        if not has_altered:
            return totals
        # A withdrawn transfer may have been the last one of its parties.
        winners = self._winners(all_seen.where(F.col("event_type") == "Transfer"))
        last = (
            changes(winners, 1)
            .join(changes(altered, 1).select("address").distinct(), "address", "left_semi")
            .groupBy("address")
            .agg(F.max("latest_block_number").alias("last"))
        )
        return totals.join(last, "address", "left").select(
            "address",
            F.coalesce("last", "latest_block_number").alias("latest_block_number"),
            "current_balance",
            "rows",
        )

    @staticmethod
    def _winners(all_seen: DataFrame) -> DataFrame:
        return latest_per_key(all_seen, KEY, [F.col("id").asc()])

    def _power(self, state, added, altered, all_seen, has_altered) -> DataFrame:
        def rows_of(df: DataFrame) -> DataFrame:
            v = complete_args(
                df.where(F.col("event_type") == "DelegateVotesChanged"), "DelegateVotesChanged"
            )
            return v.select(
                address(F.col("a")["delegate"]).alias("delegate_address"),
                amount(F.col("a")["newBalance"]).alias("voting_power"),
                "block_number",
                "block_timestamp",
                "log_index",
                "id",
            )

        candidates = self.table("power", state).unionByName(rows_of(added))
        if has_altered:
            # Entities whose winner was replaced are recomputed from all seen winners.
            affected = rows_of(altered).select("delegate_address").distinct()
            kept = self.table("power", state).join(affected, "delegate_address", "left_anti")
            redo = rows_of(self._winners(all_seen.where(F.col("event_type") == "DelegateVotesChanged")))
            redo = redo.join(affected, "delegate_address", "left_semi")
            candidates = kept.unionByName(redo).unionByName(rows_of(added))
        return latest_per_key(
            candidates,
            ["delegate_address"],
            [F.col("block_number").desc(), F.col("log_index").desc(), F.col("id").asc()],
        )

    def _delegations(self, state, added, altered, all_seen, has_altered) -> DataFrame:
        def rows_of(df: DataFrame) -> DataFrame:
            d = complete_args(df.where(F.col("event_type") == "DelegateChanged"), "DelegateChanged")
            return d.select(
                address(F.col("a")["delegator"]).alias("delegator"),
                address(F.col("a")["toDelegate"]).alias("delegate"),
                address(F.col("a")["fromDelegate"]).alias("prior_delegate"),
                "block_number",
                "log_index",
                "block_timestamp",
                "id",
            )

        candidates = self.table("delegations", state).unionByName(rows_of(added))
        if has_altered:
            affected = rows_of(altered).select("delegator").distinct()
            kept = self.table("delegations", state).join(affected, "delegator", "left_anti")
            redo = rows_of(self._winners(all_seen.where(F.col("event_type") == "DelegateChanged")))
            redo = redo.join(affected, "delegator", "left_semi")
            candidates = kept.unionByName(redo).unionByName(rows_of(added))
        return latest_per_key(
            candidates,
            ["delegator"],
            [F.col("block_number").desc(), F.col("log_index").desc(), F.col("id").asc()],
        )


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int = 1) -> DataFrame:
    """Stored event-log files in ``folder`` read as a stream with the log's fixed schema."""
    return (
        spark.readStream.schema(CHAIN_EVENTS)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def key_changes(received: DataFrame, seen: DataFrame) -> DataFrame:
    """What each received row changes for its natural key, given the rows ``seen`` before.

    A key's winner is its copy with the lowest id. A row that becomes the winner is an ``add``; an
    earlier winner that it displaces is a ``retract`` and a ``duplicate``; every other copy is a
    ``duplicate``. The winner itself, received once more, changes nothing. Of the history, only
    rows with the batch's keys take part.
    """
    known = seen.join(received.select(*KEY).distinct(), KEY, "left_semi")
    winners = latest_per_key(known, KEY, [F.col("id").asc()])
    copies = received.select(*SEEN_SCHEMA.fieldNames(), F.lit(False).alias("_old")).unionByName(
        winners.withColumn("_old", F.lit(True))
    )
    per_key = Window.partitionBy(*KEY)
    ranked = copies.select(
        "*",
        F.row_number().over(per_key.orderBy(F.asc_nulls_last("id"), F.desc("_old"))).alias("_at"),
        F.max(F.when(F.col("_old"), F.col("id"))).over(per_key).alias("_winner"),
    )
    change = (
        F.when(F.col("_old") & (F.col("_at") > 1), F.array(F.lit("retract"), F.lit("duplicate")))
        .when(F.col("id") == F.col("_winner"), F.array().cast("array<string>"))
        .when(F.col("_at") == 1, F.array(F.lit("add")))
        .otherwise(F.array(F.lit("duplicate")))
    )
    return ranked.withColumn("change", F.explode(change)).select(*CHANGE_SCHEMA.fieldNames())


def start_ledger_stream(
    events_stream: DataFrame, state_root: str, checkpoint: str, available_now: bool = True
) -> tuple[LedgerState, StreamingQuery]:
    """Start the stream that keeps the ledger state at ``state_root`` up to date.

    ``checkpoint`` (the stream's offsets) must be on storage shared by the cluster.
    """
    state = LedgerState(events_stream.sparkSession, state_root)
    rows = events_stream.select(*CHAIN_EVENTS.fieldNames()).withColumn(
        "tx_key", hash_key("transaction_hash")
    )
    rows = rows.withColumn(
        "checks", F.filter(F.array(*ingest.row_reasons(rows)), lambda x: x.isNotNull())
    )
    state.checkpoint = checkpoint
    writer = rows.writeStream.foreachBatch(state.apply).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return state, writer.start()
