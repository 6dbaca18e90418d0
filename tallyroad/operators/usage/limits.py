"""Running monthly balances, limit breaches and threshold alerts."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tallyroad.functions.dates import format_month
from tallyroad.functions.money import discount_amount
from tallyroad.operators.joins import lookup_join, get_shuffle_partitions
from tallyroad.operators.ordered import running_sum, with_running_aggregates
from tallyroad.sources.scratch import materialize_with_aggregate

MONTHLY_LIMIT = Decimal(50_000)
ALERT_LEVELS = (80, 100)
ACCOUNT_KEYS = ("employee_cd", "use_month")


def build_account_entries(usage: DataFrame, timestamp_col: str) -> DataFrame:
    """Convert complete purchases to monthly employee account entries, timestamped by ``timestamp_col``."""
    return usage.dropna(
        subset=["employee_cd", "used_at", "member_price", "qty"]
    ).select(
        "employee_cd",
        format_month("used_at").alias("use_month"),
        col(timestamp_col).alias("at"),
        discount_amount().alias("amount"),
    )


def compute_running_balances(entries: DataFrame, threshold: Decimal) -> DataFrame:
    """Return entries with a running ``balance``, for the accounts that could exceed ``threshold``.

    Entries with the same timestamp are applied together. Accounts whose gross charges, ignoring
    returns, do not exceed the threshold are filtered out before sorting. The same pass detects
    skew: an account with more than one task's share of the rows has to be split across partitions.
    """
    account_totals = entries.groupBy(*ACCOUNT_KEYS).agg(
        F.sum(greatest("amount", lit(0))).alias("charges"),
        count("amount").alias("rows"),
    )
    candidate_accounts, max_account_share = materialize_with_aggregate(
        account_totals.where(col("charges") > threshold),
        try_divide(F.max("rows"), F.sum("rows")),
    )
    candidate_entries = lookup_join(
        entries, candidate_accounts.select(*ACCOUNT_KEYS), ACCOUNT_KEYS
    )
    if (max_account_share or 0) * get_shuffle_partitions(entries) <= 1:
        return candidate_entries.withColumn(
            "balance",
            F.sum("amount").over(Window.partitionBy(*ACCOUNT_KEYS).orderBy("at")),
        )
    timestamp_totals = candidate_entries.groupBy(*ACCOUNT_KEYS, "at").agg(
        F.sum("amount").alias("amount")
    )
    return with_running_aggregates(
        timestamp_totals, ACCOUNT_KEYS, ["at"], balance=running_sum(col("amount"))
    )


def _first_breach_aggs(
    threshold: Decimal, timestamp_alias: str, balance_alias: str
) -> list[Column]:
    """Return aliased aggregates for the timestamp and balance at the first breach of ``threshold``."""
    breach_time = when(col("balance") > threshold, col("at"))
    return [
        F.min(breach_time).alias(timestamp_alias),
        min_by("balance", breach_time).alias(balance_alias),
    ]


def find_limit_breaches(usage: DataFrame, limit: Decimal = MONTHLY_LIMIT) -> DataFrame:
    """Return the first limit breach per employee and month, with the peak and final balances."""
    return (
        compute_running_balances(build_account_entries(usage, "used_at"), limit)
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            *_first_breach_aggs(limit, "breached_at", "amount_at_breach"),
            F.max("balance").alias("peak_amount"),
            F.sum("amount").alias("final_amount"),
        )
        .where(col("breached_at").isNotNull())
    )


def generate_limit_alerts(
    entries: DataFrame,
    limit: Decimal = MONTHLY_LIMIT,
    levels: Sequence[int] = ALERT_LEVELS,
) -> DataFrame:
    """Return an alert for the first time each account exceeds each ``level``, a percentage of the limit.

    An entry with a null timestamp is an opening balance: it sorts first and raises no alert itself.
    """
    thresholds = {level: Decimal(limit) * level / 100 for level in levels}
    alerts = (
        struct(
            lit(level).alias("level"),
            *_first_breach_aggs(threshold, "alerted_at", "balance"),
        )
        for level, threshold in thresholds.items()
    )
    return (
        compute_running_balances(entries, min(thresholds.values()))
        .groupBy(*ACCOUNT_KEYS)
        .agg(array(*alerts).alias("alerts"))
        .select(*ACCOUNT_KEYS, inline("alerts"))
        .where(col("alerted_at").isNotNull())
    )
