"""Order integrity checks and ledger audits for exclusions, double counting and discount rate mismatches."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tallyroad.functions.money import TOTAL_TYPE, net_quantity, null_to_zero, percent_of
from tallyroad.functions.text import has_code
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.orders.ledger import (
    LINE_KEYS,
    Orders,
    attach_claims,
    filter_employee_discounts,
    build_ledger_entries,
)
from tallyroad.operators.policy import (
    BRAND_TO_CHANNEL,
    get_allowed_rates,
    get_channel_brand_map,
)

# Integrity check names, keyed by the ``Orders`` table they validate.
INTEGRITY_CHECKS = {
    "headers": ("undated_order", "order_without_line", "unknown_employee"),
    "lines": ("line_without_order", "over_cancelled", "over_claimed"),
    "discounts": ("discount_without_line", "repeated_discount"),
    "claims": ("claim_without_line",),
}


def _flag_existing_keys(
    df: DataFrame, keys: DataFrame, flag_col: str, is_expensive: bool = False
) -> DataFrame:
    """Add a flag that is true if a row's key exists in ``keys`` and null otherwise. ``keys`` must be distinct."""
    return lookup_join(
        df, keys.withColumn(flag_col, lit(True)), keys.columns, "left", is_expensive
    )


def _build_violation_records(
    df: DataFrame, columns: list[str], times: Column | int = 1, **checks: Column
) -> DataFrame:
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return df.withColumn("check_name", explode(failed_checks)).select(
        "check_name",
        "order_id",
        to_json(struct(*columns)).alias("record"),
        lit(times).alias("times"),
    )


def find_integrity_violations(orders: Orders, employee: DataFrame) -> DataFrame:
    """Return each invalid row as JSON, once per failed check, with its violation count in ``times``."""
    headers = orders.headers
    lines = orders.lines
    discounts = orders.discounts
    claims = orders.claims
    line_keys = lines.select(*LINE_KEYS)
    is_orphan = col("has_parent").isNull()

    orders_with_lines = lines.select("order_id", lit(True).alias("has_line")).distinct()
    enriched_headers = _flag_existing_keys(
        headers, employee.select("employee_cd"), "is_staff"
    ).join(orders_with_lines, "order_id", "left")
    enriched_lines = attach_claims(
        _flag_existing_keys(lines, headers.select("order_id"), "has_parent"), claims
    )
    violation_dfs = [
        _build_violation_records(
            enriched_headers,
            headers.columns,
            undated_order=col("used_at").isNull(),
            order_without_line=col("has_line").isNull(),
            unknown_employee=has_code("employee_cd") & col("is_staff").isNull(),
        ),
        _build_violation_records(
            enriched_lines,
            lines.columns,
            line_without_order=is_orphan,
            over_cancelled=col("cancel_qty") > col("order_qty"),
            over_claimed=col("claimed_amount") > col("paid_price"),
        ),
        _build_violation_records(
            _flag_existing_keys(discounts, line_keys, "has_parent"),
            discounts.columns,
            discount_without_line=is_orphan,
        ),
        _build_violation_records(
            discounts.groupBy(*discounts.columns).count(),
            discounts.columns,
            times=col("count") - 1,
            repeated_discount=col("count") > 1,
        ),
        _build_violation_records(
            _flag_existing_keys(claims, line_keys, "has_parent"),
            claims.columns,
            claim_without_line=is_orphan,
        ),
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def summarize_integrity_checks(orders: Orders, violations: DataFrame) -> DataFrame:
    """Return the ``checked`` row count and ``violations`` count for each check, including checks that passed."""
    checked_counts = (
        getattr(orders, table)
        .agg(count(lit(1)).alias("checked"))
        .withColumn("check_name", explode(lit(list(check_names))))
        for table, check_names in INTEGRITY_CHECKS.items()
    )
    violation_counts = violations.groupBy("check_name").agg(
        F.sum("times").alias("violations")
    )
    summary = reduce(DataFrame.unionByName, checked_counts).join(
        violation_counts, "check_name", "left"
    )
    return summary.select(
        "check_name", "checked", null_to_zero("violations").alias("violations")
    )


def find_ledger_exclusions(orders: Orders, setup: DataFrame) -> DataFrame:
    """Return employee discounts excluded from the ledger, each with the first applicable ``reason``."""
    order_flags = orders.headers.select(
        "order_id", has_code("employee_cd").alias("by_staff")
    )
    is_active = coalesce(net_quantity() > 0, lit(False)).alias("is_live")
    lines = lookup_join(
        orders.lines.select(*LINE_KEYS, is_active), order_flags, ["order_id"], "left"
    )
    flagged = lookup_join(
        filter_employee_discounts(orders.discounts), lines, LINE_KEYS, "left"
    )
    flagged = _flag_existing_keys(
        flagged,
        get_channel_brand_map(setup, BRAND_TO_CHANNEL).select("brand_id").distinct(),
        "has_channel",
    )
    flagged = _flag_existing_keys(
        flagged, get_allowed_rates(setup).select("group_id", "brand_id"), "has_rate"
    )
    reason = (
        when(col("is_live").isNull(), "no_line")
        .when(col("by_staff").isNull(), "no_order")
        .when(~col("by_staff"), "no_employee")
        .when(~col("is_live"), "not_live")
        .when(col("has_channel").isNull(), "no_channel")
        .when(col("has_rate").isNull(), "no_rate")
    )
    return flagged.select(*LINE_KEYS, "discount_price", reason.alias("reason")).where(
        col("reason").isNotNull()
    )


def find_double_counted_lines(orders: Orders, setup: DataFrame) -> DataFrame:
    """Return order lines with multiple ledger rows and the amount by which they overstate sales."""
    rate_keys = ["brand_id", "group_id"]
    # Discounts with the same brand and group fan out identically, so pre-aggregate them before the joins.
    grouped_discounts = orders.discounts.groupBy(
        *LINE_KEYS, "discount_type", *rate_keys
    ).agg(
        count(lit(1)).alias("discounts"),
        F.max("discount_price").alias("discount_price"),
    )
    line_cols = ["line_id", "order_no", "employee_cd", "total_price"]
    counts_by_rate_key = (
        build_ledger_entries(replace(orders, discounts=grouped_discounts), setup)
        .groupBy(*line_cols, *rate_keys, "discounts")
        .agg(
            F.sum("discounts").alias("ledger_rows"),
            collect_set("channel").alias("channels"),
        )
    )
    # The collected sets stay small: the setup table bounds both the ledger's rate keys and their channels.
    channel_count = size(array_distinct(flatten(collect_set("channels"))))
    return (
        counts_by_rate_key.groupBy(*line_cols)
        .agg(
            F.sum("ledger_rows").alias("ledger_rows"),
            F.sum("discounts").alias("discounts"),
            channel_count.cast("long").alias("channels"),
        )
        .where(col("ledger_rows") > 1)
        .withColumn("overstated", col("total_price") * (col("ledger_rows") - 1))
        .drop("total_price")
    )


def audit_discount_rates(
    lines: DataFrame, discounts: DataFrame, setup: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Return employee discounts that deviate from the nearest allowed rate by at least ``tolerance`` KRW.

    Rates apply to the ``gross`` price: the paid price plus all of the line's discounts, regardless of type.
    """
    priced_discounts = discounts.where(col("discount_price").isNotNull())
    discount_totals = priced_discounts.groupBy(*LINE_KEYS).agg(
        F.sum("discount_price").alias("taken_off")
    )
    gross_prices = (
        lines.where(col("paid_price").isNotNull())
        .join(discount_totals, list(LINE_KEYS))
        .select(
            *LINE_KEYS,
            (col("paid_price") + col("taken_off")).cast(TOTAL_TYPE).alias("gross")
        )
    )
    allowed_rates = get_allowed_rates(setup).where(size("rates") > 0)
    discounts_with_rates = lookup_join(
        lookup_join(
            filter_employee_discounts(priced_discounts), gross_prices, LINE_KEYS
        ),
        allowed_rates,
        ["group_id", "brand_id"],
    )

    def compute_deviation(rate: Column) -> Column:
        expected = percent_of(col("gross"), rate)
        deviation = F.abs(col("discount_price") - expected)
        return struct(
            deviation.alias("gap"),
            rate.alias("member_rate"),
            expected.alias("expected"),
        )

    return (
        discounts_with_rates.withColumn(
            "nearest", array_min(transform("rates", compute_deviation))
        )
        .where(col("nearest.gap") >= tolerance)
        .select(
            "line_id",
            "discount_price",
            "gross",
            "nearest.member_rate",
            "nearest.expected",
        )
        .withColumn("excess", col("discount_price") - col("expected"))
    )
