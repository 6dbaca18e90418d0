"""Incrementally maintain the net totals of ledger lines from the claims stream."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct
from pyspark.sql.streaming import DataStreamWriter

from tallyroad.functions.money import TOTAL_TYPE, null_to_zero
from tallyroad.operators.orders.ledger import (
    LINE_KEYS,
    Orders,
    aggregate_claims,
    build_ledger_entries,
)
from tallyroad.operators.usage.monthly import sum_aggs
from tallyroad.sources.schemas import select_columns
from tallyroad.sources.store import (
    Transaction,
    Snapshot,
    Store,
    Table,
    month_partition_expr,
)
from tallyroad.streaming.batches import commit_each_batch

LINE_TOTALS = Table(
    "ledger_line_total",
    {
        "line_id": "bigint",
        "employee_cd": "string",
        "claim_rows": "bigint",
        "claimed_amount": TOTAL_TYPE,
        "total_price": TOTAL_TYPE,
        "last_claimed_at": "timestamp_ntz",
        "order_id": "bigint",
        "used_at": "timestamp_ntz",
    },
    divided_by=month_partition_expr("used_at"),
)
_CLAIM_AGGREGATE_COLUMNS = ("claim_rows", "claimed_amount", "last_claimed_at")
NEW_CLAIMS = Table(
    "ledger_line_claim",
    select_columns(LINE_TOTALS.columns, [*LINE_KEYS, *_CLAIM_AGGREGATE_COLUMNS]),
)


def initialize_line_totals(orders: Orders, setup_df: DataFrame, store: Store) -> None:
    """Load the distinct ledger lines with no claims applied. Does nothing if already initialized."""

    def write_initial_totals(txn: Transaction) -> None:
        entries_df = build_ledger_entries(
            replace(orders, claims=orders.claims.limit(0)), setup_df
        )
        initial_totals_df = (
            entries_df.select(*LINE_TOTALS.columns)
            .distinct()
            .fillna(0, ["claim_rows", "claimed_amount"])
        )
        txn.replace(LINE_TOTALS, initial_totals_df)

    store.apply_once(f"{LINE_TOTALS.name}_opening", 0, write_initial_totals)


def apply_claims(claims_df: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Append each micro-batch's claim totals per line, without reading the stored lines."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(NEW_CLAIMS, aggregate_claims(batch_df))

    return [commit_each_batch(claims_df, store, LINE_TOTALS.name, process_batch)]


def read_line_totals(snapshot: Snapshot) -> DataFrame:
    """Return the stored line totals, net of all claims received so far."""
    claim_aggs = *sum_aggs("claim_rows", "claimed_amount"), F.max(
        "last_claimed_at"
    ).alias("last_claimed_at")
    new_claims_df = (
        snapshot.read(NEW_CLAIMS)
        .groupBy(*LINE_KEYS)
        .agg(struct(*claim_aggs).alias("new"))
    )
    refund = null_to_zero("new.claimed_amount")
    updates = {
        "claim_rows": col("claim_rows") + null_to_zero("new.claim_rows"),
        "claimed_amount": col("claimed_amount") + refund,
        "total_price": col("total_price") - refund,
        "last_claimed_at": greatest("last_claimed_at", "new.last_claimed_at"),
    }
    return (
        snapshot.read(LINE_TOTALS)
        .join(new_claims_df, list(LINE_KEYS), "left")
        .withColumns(updates)
        .select(*LINE_TOTALS.columns)
    )


def compact_line_totals(store: Store) -> None:
    """Merge the appended claims into the line totals table to make reads cheaper."""
    with store.release() as txn:
        if txn.folders(NEW_CLAIMS):
            txn.replace(LINE_TOTALS, read_line_totals(txn))
            txn.clear(NEW_CLAIMS)
