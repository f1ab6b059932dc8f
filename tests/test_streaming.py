"""Streams over files in arbitrary order, restarted halfway, equal the batch results."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import rows_of
from ledger import A, B, Z, event, frame, rows, tx
from tokenledger.operators import balances, delegation, ingest
from tokenledger.plans.store import EventStore
from tokenledger.sources.logs import normalize_decoded
from tokenledger.sources.tables import read_table
from tokenledger.operators.archive import token_logs
from tokenledger.streaming.indexer import StoreIndexer, raw_log_stream, start_store_indexer
from tokenledger.streaming.ledger import event_stream, start_ledger_stream

CONTRACT = "0x952b9bd08ce686d38aed452c8b80786bd92f749d"


def split_into_files(df, parts: int) -> list[str]:
    """Write ``df`` shuffled into ``parts`` files and return their paths in name order."""
    folder = tempfile.mkdtemp(prefix="split-")
    df.repartition(parts, F.rand(7)).write.mode("overwrite").parquet(os.path.join(folder, "all"))
    src = os.path.join(folder, "all")
    return sorted(os.path.join(src, f) for f in os.listdir(src) if f.endswith(".parquet"))


def feed(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, os.path.basename(f)))


def same(a, b):
    assert sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


def test_ledger_stream_restarted_equals_batch(spark, data_dir_root):
    folder = f"{data_dir_root}/sf0.01"
    events = read_table(spark, folder, "chain_events")
    files = split_into_files(events, 6)
    work = tempfile.mkdtemp(prefix="ledger-")
    incoming, state_root, checkpoint = (os.path.join(work, x) for x in ("in", "state", "ckpt"))

    feed(files[:3], incoming)
    state, q = start_ledger_stream(event_stream(spark, incoming), state_root, checkpoint)
    q.awaitTermination()
    feed(files[3:], incoming)
    state, q = start_ledger_stream(event_stream(spark, incoming), state_root, checkpoint)
    q.awaitTermination()

    current = balances.current_token_balances(events)
    same(state.current_balances(), current)
    power = delegation.current_delegate_power(delegation.delegate_power(events)).drop("last_refreshed")
    same(state.current_delegate_power(), power)
    same(state.current_delegations(), delegation.current_delegations(events, current))
    same(state.quarantine(), ingest.validate_events(events))
    clean_ids = {r.id for r in state.clean().select("id").collect()}
    bad_ids = {r.id for r in ingest.validate_events(events).select("id").collect()}
    all_ids = {r.id for r in events.select("id").collect()}
    assert clean_ids == all_ids - bad_ids


def test_an_earlier_copy_in_another_block_replaces_the_later_one(spark):
    # Made-up logs: the copy with the lower id arrives second, under a new checkpoint.
    first = [
        event(5, 200, 0, "Transfer", [Z, A, 10], tx_hash=tx(1)),
        event(6, 150, 0, "Transfer", [Z, B, 4], tx_hash=tx(2)),
    ]
    second = [*first, event(2, 100, 0, "Transfer", [Z, A, 10], tx_hash=tx(1))]
    root = tempfile.mkdtemp(prefix="replaced-")
    for name, log in (("first", first), ("second", second)):
        folder = os.path.join(root, name)
        frame(spark, log).write.parquet(folder)
        state, q = start_ledger_stream(
            event_stream(spark, folder), os.path.join(root, "state"), os.path.join(root, f"{name}-ckpt")
        )
        q.awaitTermination()
    assert rows(state.current_balances()) == sorted([(Z, 150, -14), (A, 100, 10), (B, 150, 4)], key=repr)
    assert rows(state.quarantine(), "id") == [(5,)]


def test_store_indexer_restarted_appends_each_key_once(spark, data_dir_root):
    folder = f"{data_dir_root}/sf0.01"
    raw = read_table(spark, folder, "raw_logs")
    specs = read_table(spark, folder, "event_specs")
    headers = read_table(spark, folder, "block_times")
    base = f"{folder}/chain_events.parquet"
    work = tempfile.mkdtemp(prefix="indexer-")
    incoming, checkpoint = os.path.join(work, "in"), os.path.join(work, "ckpt")
    store = EventStore.open(spark, os.path.join(work, "store"), base)
    files = split_into_files(raw, 4)

    for part in (files[:2], files[2:]):
        feed(part, incoming)
        indexer = StoreIndexer(store, specs, headers, CONTRACT, refresh=False)
        start_store_indexer(raw_log_stream(spark, incoming), indexer, checkpoint).awaitTermination()

    log = store.raw_events()
    assert ingest.validate_events(log).count() == ingest.validate_events(read_table(spark, folder, "chain_events")).count()
    expected = ingest.new_events(
        normalize_decoded(token_logs(raw, specs, CONTRACT).where(
            F.col("event_name").isin("Transfer", "DelegateChanged", "DelegateVotesChanged"))),
        read_table(spark, folder, "chain_events"),
    )
    appended = log.join(read_table(spark, folder, "chain_events").select("id"), "id", "left_anti")
    cols = ["event_type", "transaction_hash", "log_index", "args"]
    same(appended.select(*cols), expected.select(*cols))
    ids = [r.id for r in appended.select("id").collect()]
    top = read_table(spark, folder, "chain_events").agg(F.max("id")).first()[0]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))
