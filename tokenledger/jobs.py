"""Ready-to-run jobs: each reads the tables in a folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables
``chain_events``, ``raw_logs``, ``decoded_logs``, ``block_times``, ``probes`` and
``event_specs``. The parameters below are those of the indexed token deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tokenledger.operators import activity, airdrop, archive, average_power, balances, delegation
from tokenledger.operators import holding, ingest, origins, power_audit, search
from tokenledger.plans import correction, index, overview, refresh
from tokenledger.plans import store as store_plans
from tokenledger.plans.store import EventStore
from tokenledger.sources import logs
from tokenledger.sources.tables import fresh_dir, read_table, stream_table, table_path
from tokenledger.sources.tables import read_events as read_event_log
from tokenledger.streaming.indexer import StoreIndexer, start_store_indexer
from tokenledger.streaming.ledger import start_ledger_stream

# The indexed token contract (lower case), its first block, and the head block of a pass.
TOKEN_CONTRACT = "0x952b9bd08ce686d38aed452c8b80786bd92f749d"
START_BLOCK = 13_533_418
HEAD_BLOCK = 20_433_417

# Governance snapshot and comparison blocks used by the snapshot reports.
SNAPSHOT_BLOCK = 17_000_000
COMPARE_FROM_BLOCK = 16_000_000
COMPARE_TO_BLOCK = 17_000_000

# Lookup parameters: a well-known delegate, block windows and a balance band.
DELEGATE = "0xa169492975cc5d53001cd76bb714516429dbf37c"
HISTORY_FROM_BLOCK, HISTORY_TO_BLOCK = 14_000_000, 16_000_000
CHANGED_FROM_BLOCK, CHANGED_TO_BLOCK = 16_000_000, 16_100_000
BALANCE_BAND = (10**21, 10**22)
SEARCH_TYPE, SEARCH_FROM_BLOCK, SEARCH_TO_BLOCK = "Transfer", 15_000_000, 15_500_000
SEARCH_ARG, SEARCH_VALUE = "to", "0xe6cf2e0b01776ef0f35a8fd7baa21c5e4f602ba1"
READ_FROM_BLOCK = 19_900_000

TOP_N = 1000


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chain_events")


# ---- balances -------------------------------------------------------------------------------


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token's stored transfers with parties and exact amounts."""
    return balances.transfers(_events(spark, data_dir))


def balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A debit and a credit per transfer."""
    return balances.balance_changes(balances.transfers(_events(spark, data_dir)))


def block_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net balance change per address and block."""
    t = balances.transfers(_events(spark, data_dir))
    return balances.block_deltas(balances.balance_changes(t))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative balance per address in block order."""
    return balances.running_balance(block_deltas(spark, data_dir))


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance history with its ordinal ``unique_id``."""
    return balances.token_balances(_events(spark, data_dir))


def current_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest balance and block per address."""
    return balances.current_token_balances(_events(spark, data_dir))


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 largest positive current balances, ranked."""
    return balances.top_holders(current_token_balances(spark, data_dir), TOP_N)


def wide_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance history exact for any 256-bit amounts, as decimal text."""
    return balances.wide_token_balances(_events(spark, data_dir))


def to_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balances as exact whole-token text."""
    return balances.to_tokens(current_token_balances(spark, data_dir))


def balance_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of each probe (address, block)."""
    return balances.balance_at(_events(spark, data_dir), read_table(spark, data_dir, "probes"))


def balance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's balance at the snapshot block."""
    return balances.balance_snapshot(_events(spark, data_dir), SNAPSHOT_BLOCK)


def top_holders_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 largest positive balances at the snapshot block."""
    return balances.top_holders_at(_events(spark, data_dir), SNAPSHOT_BLOCK, TOP_N)


def balance_changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances at two blocks and the change between them."""
    return balances.balance_changes_between(
        _events(spark, data_dir), COMPARE_FROM_BLOCK, COMPARE_TO_BLOCK
    )


def supply_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minted, burned and circulating supply with holder counts."""
    return balances.supply_summary(_events(spark, data_dir))


# ---- delegation -----------------------------------------------------------------------------


def delegation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored change of delegate."""
    return delegation.delegation_changes(_events(spark, data_dir))


def delegate_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voting-power history, one row per logged change."""
    return delegation.delegate_power(_events(spark, data_dir))


def current_delegate_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest voting power per delegate."""
    return delegation.current_delegate_power(delegate_power(spark, data_dir))


def current_delegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delegator's latest delegation and present balance."""
    events = _events(spark, data_dir)
    return delegation.current_delegations(events, balances.current_token_balances(events))


def delegation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current delegators per delegate, and how many hold a positive balance."""
    return delegation.delegation_counts(current_delegations(spark, data_dir))


def voting_power_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voting power of each probe (address, block)."""
    return delegation.voting_power_at(
        _events(spark, data_dir), read_table(spark, data_dir, "probes")
    )


def voting_power_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delegate's voting power at the snapshot block, ranked."""
    return delegation.voting_power_snapshot(_events(spark, data_dir), SNAPSHOT_BLOCK)


def delegate_power_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voting power gained or lost per delegate between two blocks."""
    return delegation.delegate_power_changes(
        _events(spark, data_dir), COMPARE_FROM_BLOCK, COMPARE_TO_BLOCK
    )


def delegate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delegates ranked by current power, with delegator counts."""
    events = _events(spark, data_dir)
    power = delegation.current_delegate_power(delegation.delegate_power(events))
    counts = delegation.delegation_counts(
        delegation.current_delegations(events, balances.current_token_balances(events))
    )
    return delegation.delegate_leaderboard(power, counts)


def power_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged voting power against delegated present balances."""
    events = _events(spark, data_dir)
    power = delegation.current_delegate_power(delegation.delegate_power(events))
    delegations = delegation.current_delegations(events, balances.current_token_balances(events))
    return delegation.power_reconciliation(power, delegations)


def delegation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per (prior delegate, new delegate) pair."""
    return delegation.delegation_flows(delegation.delegation_changes(_events(spark, data_dir)))


def undelegated_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive balances that carry no votes."""
    events = _events(spark, data_dir)
    current = balances.current_token_balances(events)
    return delegation.undelegated_holders(
        current, delegation.current_delegations(events, current)
    )


def delegated_supply_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the supply currently carries votes."""
    events = _events(spark, data_dir)
    power = delegation.current_delegate_power(delegation.delegate_power(events))
    changes = balances.balance_changes(balances.transfers(events))
    return delegation.delegated_supply_share(power, changes)


# ---- activity and distribution --------------------------------------------------------------


def _clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.block_clock(_events(spark, data_dir), read_table(spark, data_dir, "block_times"))


def daily_transfer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: transfers, volume, senders, receivers, zero-value transfers and mints."""
    return activity.daily_transfer_stats(transfers(spark, data_dir), _clock(spark, data_dir))


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day balance per address on days its balance changed."""
    return activity.daily_balances(
        balances.balance_history(_events(spark, data_dir)), _clock(spark, data_dir)
    )


def daily_voting_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day voting power per delegate on days it changed."""
    return activity.daily_voting_power(delegate_power(spark, data_dir), _clock(spark, data_dir))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: first and last block, sent, received and counterparties."""
    return activity.account_activity(transfers(spark, data_dir))


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counterparties per address."""
    return activity.approx_counterparties(transfers(spark, data_dir))


def approx_daily_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active addresses per UTC day."""
    return activity.approx_daily_active_addresses(
        transfers(spark, data_dir), _clock(spark, data_dir)
    )


def approx_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive balances."""
    return activity.approx_balance_percentiles(current_token_balances(spark, data_dir))


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-holder shares and the least number of holders with a majority."""
    return activity.holder_concentration(current_token_balances(spark, data_dir))


def holders_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive holders and their supply at the end of each day with transfers."""
    events = _events(spark, data_dir)
    return activity.holders_over_time(
        balances.balance_history(events), balances.transfers(events), _clock(spark, data_dir)
    )


# ---- ingest ---------------------------------------------------------------------------------


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next block to fetch per stored kind."""
    return ingest.resume_points(_events(spark, data_dir), START_BLOCK)


def block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending fetch ranges per kind up to the head block."""
    return ingest.block_ranges(resume_points(spark, data_dir), HEAD_BLOCK)


def missing_timestamp_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks whose time is still unknown."""
    return ingest.missing_timestamp_blocks(
        _events(spark, data_dir), read_table(spark, data_dir, "block_times")
    )


def backfill_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with block times filled from looked-up headers."""
    return ingest.backfill_timestamps(
        _events(spark, data_dir), read_table(spark, data_dir, "block_times")
    )


def _incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.normalize_events(read_table(spark, data_dir, "decoded_logs"))


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded logs flattened to the stored log's eight columns."""
    return _incoming(spark, data_dir)


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows whose key is not stored yet."""
    return ingest.new_events(_incoming(spark, data_dir), _events(spark, data_dir))


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for the rows about to be appended."""
    events = _events(spark, data_dir)
    fresh = ingest.new_events(_incoming(spark, data_dir), events)
    return ingest.assign_event_ids(fresh, events).select(
        "event_type", "transaction_hash", "log_index", "block_number", "id"
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows fetched, appended and skipped per kind for one append of the decoded batch."""
    incoming = _incoming(spark, data_dir)
    return ingest.ingest_report(incoming, ingest.new_events(incoming, _events(spark, data_dir)))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows breaking the log's constraints, with reasons."""
    return ingest.validate_events(_events(spark, data_dir))


def block_hash_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks whose stored logs carry more than one block hash."""
    return ingest.block_hash_conflicts(_events(spark, data_dir))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event log with its fixed schema."""
    return read_event_log(spark, table_path(data_dir, "chain_events"))


# ---- raw archive ----------------------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_logs"), read_table(spark, data_dir, "event_specs")


def decode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw logs decoded against the seven event definitions.

    Those that don't decode are written to the shared work folder, each with its reason.
    """
    raw, specs = _raw(spark, data_dir)
    logs.decode_rejects(raw, specs).write.parquet(fresh_dir(spark, "decode-rejects"))
    return logs.decode_logs(raw, specs)


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw logs that do not decode, with the first reason."""
    return logs.decode_rejects(*_raw(spark, data_dir))


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token's raw Transfer logs over ranges of 100,000 blocks up to the head."""
    raw, specs = _raw(spark, data_dir)
    return logs.read_logs(raw, specs, TOKEN_CONTRACT, "Transfer", READ_FROM_BLOCK, HEAD_BLOCK)


def _token_logs(spark: SparkSession, data_dir: str, *event_names: str) -> DataFrame:
    raw, specs = _raw(spark, data_dir)
    return archive.token_logs(raw, specs, TOKEN_CONTRACT, *event_names)


def latest_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last allowance per owner and spender."""
    return archive.latest_approvals(_token_logs(spark, data_dir, "Approval"))


def airdrop_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airdrop claims per claimant."""
    return archive.airdrop_claims(_token_logs(spark, data_dir, "Claim"))


def contract_admin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership transfers and merkle-root changes in chain order."""
    logs = _token_logs(spark, data_dir, "OwnershipTransferred", "MerkleRootChanged")
    return archive.contract_admin_history(logs)


# ---- searches and lookups -------------------------------------------------------------------


def index_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each address gained or lost of every token in the raw archive."""
    return archive.token_changes(*_raw(spark, data_dir))


def find_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transfers to one address within a block range."""
    found = search.find_events(
        _events(spark, data_dir),
        event_type=SEARCH_TYPE,
        blocks=(SEARCH_FROM_BLOCK, SEARCH_TO_BLOCK),
        args={SEARCH_ARG: SEARCH_VALUE},
    )
    return found.select("id", "event_type", "block_number", "log_index", "transaction_hash", "args")


def balances_changed_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance-history rows within a block window."""
    return search.balances_changed_in_range(
        token_balances(spark, data_dir), CHANGED_FROM_BLOCK, CHANGED_TO_BLOCK
    )


def holders_in_balance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balances from 1,000 to 10,000 whole tokens."""
    return search.holders_in_balance_range(current_token_balances(spark, data_dir), *BALANCE_BAND)


def holder_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-holder rank and balance of the probed addresses."""
    return search.holder_lookup(top_holders(spark, data_dir), read_table(spark, data_dir, "probes"))


def delegators_of_delegate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current delegators of one delegate."""
    return search.delegators_of_delegate(current_delegations(spark, data_dir), DELEGATE)


def delegate_power_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delegate's voting-power history within a block window."""
    return search.delegate_power_history(
        delegate_power(spark, data_dir),
        DELEGATE,
        HISTORY_FROM_BLOCK,
        HISTORY_TO_BLOCK,
        ["delegate_address", "voting_power", "block_number", "block_timestamp", "log_index"],
    )


# ---- store passes (each writes a fresh store under the shared work folder) ------------------


def _store_over_log(spark: SparkSession, data_dir: str):
    return EventStore.open(spark, fresh_dir(spark, "store"), table_path(data_dir, "chain_events"))


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the decoded batch to a store holding the stored log; the rows appended."""
    store = _store_over_log(spark, data_dir)
    return store_plans.append_events(store, _incoming(spark, data_dir))


def refresh_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the six derived tables; their row counts."""
    return store_plans.refresh_views(_store_over_log(spark, data_dir))


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the decoded batch changes in the six published tables."""
    return refresh.refresh_changes(
        _store_over_log(spark, data_dir),
        _incoming(spark, data_dir),
        read_table(spark, data_dir, "block_times"),
    )


def incremental_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catch-up pass of the decoded fetch into a store holding the stored log."""
    return index.incremental_index(
        _store_over_log(spark, data_dir),
        read_table(spark, data_dir, "decoded_logs"),
        read_table(spark, data_dir, "block_times"),
        START_BLOCK,
        HEAD_BLOCK,
    )


def reorg_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's newest blocks replaced by the decoded fetch; what happened to each log."""
    return correction.reorg_catch_up(
        _store_over_log(spark, data_dir),
        read_table(spark, data_dir, "decoded_logs"),
        read_table(spark, data_dir, "block_times"),
    )


def initial_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build of a new store from the raw archive."""
    store = EventStore.open(spark, fresh_dir(spark, "store"))
    raw, specs = _raw(spark, data_dir)
    return index.initial_index(
        store, raw, specs, read_table(spark, data_dir, "block_times"),
        TOKEN_CONTRACT, START_BLOCK, HEAD_BLOCK,
    )


def fetch_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the blocks lacking a time in the header table; store successes, report all."""
    return index.backfill_block_times(
        _store_over_log(spark, data_dir), read_table(spark, data_dir, "block_times")
    )


# ---- streams (each runs to the end of the available files, then returns its table) ---------


def _ledger_stream(spark: SparkSession, data_dir: str):
    stream = stream_table(spark, data_dir, "chain_events")
    state, query = start_ledger_stream(
        stream, fresh_dir(spark, "ledger-state"), fresh_dir(spark, "ledger-checkpoint")
    )
    query.awaitTermination()
    return state


def stream_current_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balances maintained from the event log read as a stream."""
    return _ledger_stream(spark, data_dir).current_balances()


def stream_current_delegate_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest voting power per delegate maintained from the event stream."""
    return _ledger_stream(spark, data_dir).current_delegate_power()


def stream_current_delegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current delegations and present balances maintained from the event stream."""
    return _ledger_stream(spark, data_dir).current_delegations()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the event stream that break the log's rules, with reasons."""
    return _ledger_stream(spark, data_dir).quarantine()


def stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archive streamed into a store holding the stored log; the rows it appended."""
    store = _store_over_log(spark, data_dir)
    base = store.state()[1]["log"]
    raw, specs = _raw(spark, data_dir)
    indexer = StoreIndexer(store, specs, read_table(spark, data_dir, "block_times"), TOKEN_CONTRACT)
    query = start_store_indexer(
        stream_table(spark, data_dir, "raw_logs"), indexer, fresh_dir(spark, "index-checkpoint")
    )
    query.awaitTermination()
    state = store.state()[1]
    appended = [p for p in state["log"] if p not in base]

    return ingest.backfill_timestamps(store.segment_events(appended), store.block_times(state))


def delegate_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delegations gained and lost per delegate and UTC day."""
    return activity.delegate_churn(delegation_changes(spark, data_dir), _clock(spark, data_dir))


# A wall-clock instant for the time-based snapshot: 2023-01-01 00:00:00 UTC.
SNAPSHOT_TIME = 1_672_531_200


def balance_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's balance at a UTC instant, through the block times."""
    return activity.balance_at_time(_events(spark, data_dir), _clock(spark, data_dir), SNAPSHOT_TIME)


def holding_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens still held, by the month in which their holder received them."""
    return holding.holding_age(transfers(spark, data_dir), _clock(spark, data_dir))


def holder_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the holders that arrived in a month, those that still hold in each later month."""
    return holding.holder_retention(
        transfers(spark, data_dir), balance_changes(spark, data_dir), _clock(spark, data_dir)
    )


def voting_power_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged voting power against the power rebuilt from balances and delegations, over time."""
    events = _events(spark, data_dir)
    return power_audit.voting_power_audit(
        balances.balance_history(events),
        delegation.delegation_changes(events),
        delegation.delegate_power(events),
    )


def holder_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the token spread: each address's first sender and where that chain of senders began."""
    return origins.holder_origins(transfers(spark, data_dir))


def airdrop_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claimant of the airdrop: what it claimed, holds and passed on, and its delegates."""
    return airdrop.airdrop_outcome(
        transfers(spark, data_dir),
        delegation_changes(spark, data_dir),
        current_token_balances(spark, data_dir),
        current_delegations(spark, data_dir),
        TOKEN_CONTRACT,
    )


def delegate_average_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delegate's average voting power per month and its share of all votes."""
    return average_power.delegate_average_power(
        delegate_power(spark, data_dir),
        average_power.all_block_times(_events(spark, data_dir), _clock(spark, data_dir)),
    )


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account from the six derived tables, after a refresh."""
    store = _store_over_log(spark, data_dir)
    store_plans.refresh_views(store)
    return overview.account_overview(store)
