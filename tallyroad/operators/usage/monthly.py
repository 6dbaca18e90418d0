"""Aggregate purchases into monthly totals and attribute them to discount groups.

Purchases are always aggregated before any join to avoid skew. A shared card may account for a large
share of the purchases, but like any other key it has only one total per channel and month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyroad.functions.dates import (
    month_start_datetime,
    month_start_date,
    format_month,
    month_start,
    timestamp_ntz_literal,
)
from tallyroad.functions.money import discount_amount
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.policy import get_channel_brand_groups
from tallyroad.operators.rows import filter_by_key


def count_and_amount_aggs() -> list[Column]:
    """Return the aggregates shared by all usage summaries: ``row_count`` and ``amount``."""
    return [count(lit(1)).alias("row_count"), F.sum(discount_amount()).alias("amount")]


def sum_aggs(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the same name."""
    return [F.sum(column).alias(column) for column in columns]


def filter_usage_since(
    usage: DataFrame, cutoff_month: str, inclusive: bool = False
) -> DataFrame:
    """Return the purchases after the start of the cutoff month, including future-dated ones.

    Channels that send dates without a time put purchases exactly on that midnight boundary.
    These are excluded unless ``inclusive`` is set.
    """
    used_at = col("used_at")
    lower_bound = timestamp_ntz_literal(month_start_datetime(cutoff_month))
    return usage.where(used_at >= lower_bound if inclusive else used_at > lower_bound)


def filter_by_channels(usage: DataFrame, channels: Sequence[str] | None) -> DataFrame:
    """Return the purchases on the given channels, or all purchases if ``channels`` is None."""
    return (
        usage if channels is None else usage.where(col("channel").isin(list(channels)))
    )


def aggregate_monthly_usage_since(usage: DataFrame, cutoff_month: str) -> DataFrame:
    """Return monthly totals from the cutoff month onward. Filtering on the timestamp allows predicate pushdown."""
    return aggregate_monthly_usage(
        filter_usage_since(usage, cutoff_month, inclusive=True)
    )


def aggregate_monthly_usage(
    usage: DataFrame, group_cols: Sequence[str] = ("employee_cd", "channel")
) -> DataFrame:
    """Count and sum dated purchases per month. Null keys form their own groups, and returns reduce the amount."""
    return (
        usage.where(col("used_at").isNotNull())
        .groupBy(*group_cols, month_start("used_at").alias("use_month"))
        .agg(*count_and_amount_aggs())
        .withColumn("use_month", format_month("use_month"))
    )


def usage_counts(usage: DataFrame, employee_cd: str) -> DataFrame:
    """Count one employee's purchases per month and channel, including those with a null timestamp."""
    return (
        filter_by_key(usage, {"employee_cd": employee_cd})
        .groupBy("employee_cd", format_month("used_at").alias("use_month"), "channel")
        .agg(count(lit(1)).alias("row_count"))
    )


def with_legal_entity(
    monthly: DataFrame, employee: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each employee's ``legal_cd`` to monthly totals."""
    return monthly.join(employee.select("employee_cd", "legal_cd"), "employee_cd", how)


def with_brand_groups(monthly: DataFrame, setup: DataFrame) -> DataFrame:
    """Join monthly totals to brand groups, with one row per total and channel -> brand -> group path."""
    return lookup_join(
        monthly, get_channel_brand_groups(setup), ["channel"], costly=True
    )


def attribute_usage(
    monthly: DataFrame, employee: DataFrame, path_counts: DataFrame
) -> DataFrame:
    """Return one row per monthly total and matching discount group, with the policy path count in ``chains``."""
    return lookup_join(
        with_legal_entity(monthly, employee),
        path_counts,
        ["legal_cd", "channel"],
        costly=True,
    )


def group_usage(attributed: DataFrame) -> DataFrame:
    """Sum attributed totals per employee, group and month, weighted by policy path count."""
    return attributed.groupBy(
        "employee_cd", "group_id", month_start_date("use_month").alias("month_start")
    ).agg(F.sum(col("amount") * col("chains")).alias("amount"))
