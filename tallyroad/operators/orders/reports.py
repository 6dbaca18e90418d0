"""Order reports: the accounting statement, claim rates by product, claim aging and bulk purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, unix_date

from tallyroad.functions.dates import format_month, month_start, calendar_months_between
from tallyroad.functions.money import (
    TOTAL_TYPE,
    discount_amount,
    net_quantity,
    null_to_zero,
)
from tallyroad.operators.orders.ledger import (
    attach_claims,
    filter_employee_orders,
    get_employee_order_lines,
)


def build_segment_statement(ledger: DataFrame) -> DataFrame:
    """Aggregate charges by month, accounting segment and channel. Undated rows are grouped separately."""
    return ledger.groupBy(
        format_month("used_at").alias("use_month"), "segment1", "segment2", "channel"
    ).agg(
        count(lit(1)).alias("ledger_rows"),
        count_distinct("employee_cd").alias("employees"),
        count_distinct("order_no").alias("orders"),
        F.sum("qty").alias("qty"),
        null_to_zero(F.sum(discount_amount())).alias("discount_amount"),
        null_to_zero(F.sum("total_price")).alias("sales_amount"),
    )


def compute_claim_rates(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each product's ordered, cancelled, paid and refunded totals, and its share of lines with claims."""
    return (
        attach_claims(lines, claims)
        .groupBy("goods_id")
        .agg(
            count(lit(1)).alias("lines"),
            count("claim_rows").alias("claimed_lines"),
            null_to_zero(F.sum("order_qty")).alias("ordered_qty"),
            null_to_zero(F.sum("cancel_qty")).alias("cancelled_qty"),
            null_to_zero(F.sum("paid_price")).cast(TOTAL_TYPE).alias("paid_amount"),
            null_to_zero(F.sum("claimed_amount")).alias("claimed_amount"),
        )
        .withColumn("claim_rate", col("claimed_lines") / col("lines"))
    )


def claim_aging(headers: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate claims on employee orders by order month and calendar months from order to claim.

    The running total ``claimed_so_far`` shows how long a month's ledger totals keep changing after settlement.
    """
    monthly_order_claims = claims.groupBy(
        "order_id", month_start("claimed_at").alias("claimed_in")
    ).agg(
        count(lit(1)).alias("claim_rows"), F.sum("paid_price").alias("claimed_amount")
    )
    lag_months = calendar_months_between("used_at", "claimed_in").alias("months_later")
    return (
        monthly_order_claims.join(
            filter_employee_orders(headers).dropna(subset=["used_at"]), "order_id"
        )
        .groupBy(format_month("used_at").alias("order_month"), lag_months)
        .agg(
            F.sum("claim_rows").alias("claim_rows"),
            null_to_zero(F.sum("claimed_amount")).alias("claimed_amount"),
        )
        .withColumn(
            "claimed_so_far",
            F.sum("claimed_amount").over(
                Window.partitionBy("order_month").orderBy("months_later")
            ),
        )
    )


def get_employee_purchases(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return active employee order lines with their net quantity, excluding those with no date or product."""
    purchases = get_employee_order_lines(
        headers.dropna(subset=["used_at"]), lines.dropna(subset=["goods_id"])
    )
    return purchases.select(
        "employee_cd", "goods_id", "used_at", net_quantity().alias("qty")
    )


def compute_peak_quantities(purchases: DataFrame, window_days: int = 30) -> DataFrame:
    """Return the peak rolling quantity over ``window_days`` per employee and product, and its earliest date.

    The window runs over daily totals, so each window partition has at most one row per day.
    """
    group_keys = ["employee_cd", "goods_id"]
    rolling_window = (
        Window.partitionBy(*group_keys)
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        purchases.groupBy(*group_keys, col("used_at").cast("date").alias("day"))
        .agg(F.sum("qty").alias("qty"))
        .withColumn("recent", F.sum("qty").over(rolling_window))
        .groupBy(*group_keys)
        .agg(
            F.max("recent").alias("peak_qty"),
            F.min(struct(-col("recent"), "day"))["day"].alias("peak_day"),
            F.sum("qty").alias("total_qty"),
        )
    )


def find_bulk_buyers(
    purchases: DataFrame, threshold: int = 30, window_days: int = 30
) -> DataFrame:
    """Find likely resellers: employees who bought at least ``threshold`` units of a product within ``window_days``."""
    return compute_peak_quantities(purchases, window_days).where(
        col("peak_qty") >= threshold
    )
