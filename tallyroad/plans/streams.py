"""Streaming jobs run by replaying the input tables in three batches, with a restart for each batch."""

from pyspark.sql import DataFrame, SparkSession

from tallyroad.jobs.addresses import STREAMED_RESULTS
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.address.replies import MATCH_COLUMNS
from tallyroad.operators.orders.ledger import Orders
from tallyroad.plans.address_replies import (
    CLASSIFIED_RESPONSES_SQL,
    LATEST_RESPONSES_SQL,
)
from tallyroad.plans.address_text import ELIGIBLE_ADDRESSES_SQL
from tallyroad.plans.ledger import LEDGER_ENTRIES_SQL
from tallyroad.plans.rollup import DATED_USAGE_SQL, GROUP_USAGE_SQL
from tallyroad.sources.inbox import TableReplay
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store
from tallyroad.streaming import addresses, claims, usage
from tallyroad.streaming.batches import run_replays


def _build_usage_replay(tables: Inputs) -> TableReplay:
    return TableReplay(tables.usage_history, "usage_history", "loaded_at")


def stream_discount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate streamed discount usage by employee, group and month."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    replay = _build_usage_replay(tables)
    run_replays(
        usage.maintain_discount_rollup(
            replay.stream, tables.employee, tables.discount_setup, store
        ),
        replay,
    )
    return usage.LIVE_DISCOUNT_USAGE.read(store)


STREAM_DISCOUNT_ROLLUP_SQL = GROUP_USAGE_SQL


def stream_usage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed purchases, regardless of how often or how late duplicates arrive."""
    replay = _build_usage_replay(Inputs(spark, data_dir))
    store = Store.temporary(spark)
    run_replays(usage.deduplicate_purchases(replay.stream, store), replay)
    return store.read(usage.PURCHASES)


STREAM_USAGE_DEDUP_SQL = "SELECT DISTINCT employee_cd, channel, used_at, member_price, qty FROM usage_history"


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts emitted when monthly balances exceed 80% and 100% of the limit."""
    replay = _build_usage_replay(Inputs(spark, data_dir))
    store = Store.temporary(spark)
    run_replays(usage.emit_limit_alerts(replay.stream, store), replay)
    return store.read(usage.ALERTS)


STREAM_LIMIT_ALERTS_SQL = f"""
SELECT employee_cd, use_month, level, min(loaded_at) AS alerted_at, arg_min(running, loaded_at) AS balance
FROM (
    SELECT *, unnest([80, 100]) AS level,
           sum(amount) OVER (PARTITION BY employee_cd, use_month ORDER BY loaded_at) AS running
    FROM ({DATED_USAGE_SQL}) WHERE employee_cd IS NOT NULL AND amount IS NOT NULL)
WHERE running > 500 * level
GROUP BY ALL
"""


def stream_usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed purchases by employee and channel."""
    replay = _build_usage_replay(Inputs(spark, data_dir))
    store = Store.temporary(spark)
    run_replays(usage.sessionize_usage(replay.stream, store), replay)
    usage.SESSIONS.compact(store)
    return store.read(usage.SESSIONS.entries)


STREAM_USAGE_SESSIONS_SQL = f"""
WITH flagged AS (
    SELECT *, used_at > lag(used_at) OVER (PARTITION BY employee_cd, channel ORDER BY used_at)
                        + INTERVAL 30 MINUTES AS opens
    FROM ({DATED_USAGE_SQL}) WHERE employee_cd IS NOT NULL AND channel IS NOT NULL)
SELECT employee_cd, channel, min(used_at) AS started_at, max(used_at) AS ended_at,
       count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY employee_cd, channel ORDER BY used_at) AS visit FROM flagged)
GROUP BY employee_cd, channel, visit
"""


def stream_channel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time usage per channel over seven-day sliding windows."""
    replay = _build_usage_replay(Inputs(spark, data_dir))
    store = Store.temporary(spark)
    run_replays(usage.aggregate_channel_windows(replay.stream, store), replay)
    return store.read(usage.CHANNEL_WINDOWS)


STREAM_CHANNEL_WINDOWS_SQL = f"""
SELECT channel, used_at::DATE - back::INT AS window_start, count(*) AS row_count, sum(amount) AS amount
FROM (SELECT *, unnest(range(7)) AS back FROM ({DATED_USAGE_SQL}))
WHERE loaded_at BETWEEN used_at AND used_at + INTERVAL 72 HOURS
GROUP BY ALL
"""


def stream_address_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize streamed delivery addresses and return the stored results."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    replay = TableReplay(tables.delivery_address, "delivery_address", "saved_at")
    run_replays(
        addresses.standardize_deliveries(
            replay.stream, Lookup.from_replies(tables.lookup_response), store
        ),
        replay,
    )
    return store.read(STREAMED_RESULTS).select(
        "customer_id", "seq", "source", "addr", *MATCH_COLUMNS
    )


STREAM_ADDRESS_STANDARDIZE_SQL = f"""
SELECT customer_id, row_id AS seq, source, addr, road_addr, building_code, zip_code
FROM ({ELIGIBLE_ADDRESSES_SQL}) JOIN ({LATEST_RESPONSES_SQL}) USING (lookup_key)
WHERE source <> 'book' AND outcome <> 'error'
QUALIFY row_number() OVER (PARTITION BY customer_id, row_id ORDER BY source) = 1
"""


def stream_address_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each saved address to its first non-error lookup response within 48 hours."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    address_replay = TableReplay(tables.address_book, "address_book", "saved_at")
    response_replay = TableReplay(
        tables.lookup_response, "lookup_response", "fetched_at"
    )
    run_replays(
        addresses.join_with_replies(
            address_replay.stream, response_replay.stream, store
        ),
        address_replay,
        response_replay,
    )
    return store.read(addresses.ADDRESS_REPLY_MATCHES).drop("at", "state")


STREAM_ADDRESS_REPLIES_SQL = f"""
SELECT row_id AS address_id, a.lookup_key, response_id, coalesce(r.outcome, 'timed_out') AS outcome, building_code
FROM ({ELIGIBLE_ADDRESSES_SQL}) a
LEFT JOIN ({CLASSIFIED_RESPONSES_SQL}) r ON r.lookup_key = a.lookup_key AND r.outcome <> 'error'
      AND fetched_at BETWEEN saved_at AND saved_at + INTERVAL 48 HOURS
WHERE source = 'book'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY fetched_at, response_id) = 1
"""


def stream_ledger_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger line's net total, updated incrementally as claims arrive."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    claims.initialize_line_totals(Orders.of(tables), tables.discount_setup, store)
    replay = TableReplay(tables.claim_line, "claim_line", "claimed_at")
    run_replays(claims.apply_claims(replay.stream, store), replay)
    return claims.read_line_totals(store.snapshot()).drop("order_id", "used_at")


STREAM_LEDGER_CLAIMS_SQL = f"""
SELECT DISTINCT line_id, employee_cd, coalesce(claim_rows, 0) AS claim_rows,
       coalesce(claimed_amount, 0) AS claimed_amount, total_price, last_claimed_at
FROM ({LEDGER_ENTRIES_SQL})
"""
