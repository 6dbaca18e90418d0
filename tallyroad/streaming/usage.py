"""Streaming jobs for employee purchases."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, window
from pyspark.sql.streaming import DataStreamWriter

from tallyroad.functions.dates import to_utc_instant, to_utc_date
from tallyroad.functions.money import TOTAL_TYPE
from tallyroad.jobs.journals import Journal
from tallyroad.jobs.rollup import DISCOUNT_KEY, DISCOUNT_USAGE
from tallyroad.operators.joins import filter_new_keys
from tallyroad.operators.policy import count_policy_paths
from tallyroad.operators.usage import limits, visits
from tallyroad.operators.usage.audit import PURCHASE_KEYS
from tallyroad.operators.usage.monthly import (
    sum_aggs,
    attribute_usage,
    count_and_amount_aggs,
    group_usage,
    aggregate_monthly_usage,
)
from tallyroad.sources.schemas import INPUT_COLUMNS, select_columns
from tallyroad.sources.scratch import materialize
from tallyroad.sources.store import (
    Transaction,
    Store,
    Table,
    month_partition_expr,
    materialize_with_partition_filter,
)
from tallyroad.streaming.batches import commit_each_batch

_USAGE_COLUMNS = INPUT_COLUMNS["usage_history"]
_AGGREGATE_COLUMNS = {"row_count": "bigint", "amount": TOTAL_TYPE}
_ACCOUNT_COLUMNS = dict.fromkeys(limits.ACCOUNT_KEYS, "string")
_SESSION_COLUMNS = {
    **dict.fromkeys(visits.SESSION_KEYS, "string"),
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
}

LIVE_DISCOUNT_USAGE = Journal(
    Table("live_discount_usage", DISCOUNT_USAGE.columns, DISCOUNT_USAGE.divided_by),
    lambda df: df.groupBy(*DISCOUNT_KEY).agg(*sum_aggs("amount")),
)
PURCHASES = Table(
    "purchase",
    select_columns(_USAGE_COLUMNS, PURCHASE_KEYS),
    divided_by=month_partition_expr("used_at"),
)
ALERTS = Table(
    "limit_alert",
    {
        **_ACCOUNT_COLUMNS,
        "level": "int",
        "alerted_at": "timestamp_ntz",
        "balance": TOTAL_TYPE,
    },
    divided_by="use_month",
)
SESSIONS = Journal(
    Table(
        "visit",
        {**_SESSION_COLUMNS, **_AGGREGATE_COLUMNS},
        divided_by=month_partition_expr("started_at"),
    ),
    visits.merge_visits,
)
CHANNEL_WINDOWS = Table(
    "channel_window",
    {"channel": "string", "window_start": "date", **_AGGREGATE_COLUMNS},
    divided_by=month_partition_expr("window_start"),
)
UNTIMELY_USAGE = Table("untimely_usage", _USAGE_COLUMNS)


def maintain_discount_rollup(
    usage_df: DataFrame, employee_df: DataFrame, setup_df: DataFrame, store: Store
) -> list[DataStreamWriter]:
    """Add incoming usage to each employee's total per discount group and month."""
    policy_paths = count_policy_paths(setup_df)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        increments_df = group_usage(
            attribute_usage(
                aggregate_monthly_usage(batch_df), employee_df, policy_paths
            )
        )
        txn.append(LIVE_DISCOUNT_USAGE.entries, increments_df)

    return [
        commit_each_batch(
            usage_df, store, LIVE_DISCOUNT_USAGE.entries.name, process_batch
        )
    ]


def deduplicate_purchases(usage_df: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Append each purchase once, dropping duplicates however late they arrive.

    Spark's state store tracks the purchase keys. No watermark is set, since duplicates can be arbitrarily late.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(PURCHASES, batch_df)

    return [
        commit_each_batch(
            usage_df.select(*PURCHASE_KEYS).dropDuplicates(),
            store,
            PURCHASES.name,
            process_batch,
        )
    ]


def emit_limit_alerts(
    usage_df: DataFrame, store: Store, limit: Decimal = limits.MONTHLY_LIMIT
) -> list[DataStreamWriter]:
    """Alert once per employee, month and level. Usage must arrive in ``loaded_at`` order.

    Spark's state store holds the running balances. Each micro-batch contains its own entries and the
    closing balances of the affected accounts, from which it derives their opening balances.
    """
    entries_df = limits.build_account_entries(usage_df, "loaded_at")
    balances_df = entries_df.groupBy(*limits.ACCOUNT_KEYS).agg(
        F.sum("amount").alias("closing")
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        opening_balances_df = batch_df.groupBy(*limits.ACCOUNT_KEYS).agg(
            F.sum(coalesce("closing", -col("amount"))).alias("amount")
        )
        account_entries_df = (
            batch_df.where(isnull("closing"))
            .drop("closing")
            .unionByName(opening_balances_df, allowMissingColumns=True)
        )
        alerts_df, month_filter = materialize_with_partition_filter(
            limits.generate_limit_alerts(account_entries_df, limit), ALERTS.part
        )
        txn.append(
            ALERTS,
            filter_new_keys(
                alerts_df,
                txn.read(ALERTS, month_filter),
                [*limits.ACCOUNT_KEYS, "level"],
            ),
        )

    combined_df = entries_df.unionByName(balances_df, allowMissingColumns=True)
    return [
        commit_each_batch(combined_df, store, ALERTS.name, process_batch).outputMode(
            "update"
        )
    ]


def sessionize_usage(usage_df: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Incrementally group purchases into sessions. A late purchase may extend a session or merge two into one.

    Each micro-batch appends the sessions of its own purchases, which are merged with earlier ones on read.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(
            SESSIONS.entries, SESSIONS.fold(visits.preaggregate_visits(batch_df))
        )

    return [commit_each_batch(usage_df, store, SESSIONS.entries.name, process_batch)]


def aggregate_channel_windows(
    usage_df: DataFrame, store: Store, window_days: int = 7, grace_hours: int = 72
) -> list[DataStreamWriter]:
    """Maintain sliding-window totals per channel, and quarantine rows that arrive outside the grace period.

    Usage must arrive in ``loaded_at`` order. Late and future-dated rows are filtered out before the watermark
    is applied, so a future-dated row cannot close windows early and no on-time row is dropped.
    """
    delay = col("loaded_at") - col("used_at")
    is_on_time = coalesce(
        delay.between(lit(timedelta(0)), lit(timedelta(hours=grace_hours))), lit(False)
    )
    windows_df = (
        usage_df.where(is_on_time)
        .withColumn("instant", to_utc_instant("used_at"))
        .withWatermark("instant", f"{grace_hours} hours")
        .groupBy("channel", window("instant", f"{window_days} days", "1 day"))
        .agg(*count_and_amount_aggs())
        .select(
            "channel",
            to_utc_date("window.start").alias("window_start"),
            *_AGGREGATE_COLUMNS,
        )
    )

    def upsert_windows(stored_df: DataFrame, updated_df: DataFrame) -> DataFrame:
        join_condition = [
            col(f"stored.{name}").eqNullSafe(col(f"updated.{name}"))
            for name in ("channel", "window_start")
        ]
        return (
            stored_df.alias("stored")
            .join(updated_df.alias("updated"), join_condition, "left_anti")
            .unionByName(updated_df)
        )

    def write_windows(txn: Transaction, batch_df: DataFrame) -> None:
        txn.merge(CHANNEL_WINDOWS, batch_df, upsert_windows)

    def quarantine_rows(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(UNTIMELY_USAGE, batch_df)

    return [
        commit_each_batch(
            windows_df, store, CHANNEL_WINDOWS.name, write_windows
        ).outputMode("update"),
        commit_each_batch(
            usage_df.where(~is_on_time), store, UNTIMELY_USAGE.name, quarantine_rows
        ),
    ]
