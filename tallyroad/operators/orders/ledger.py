"""The ledger of order lines bought with an employee discount, net of cancellations and claims."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, isnotnull, lit, struct, when

from tallyroad.functions.money import (
    TOTAL_TYPE,
    net_quantity,
    null_to_zero,
    amount_per_unit,
)
from tallyroad.functions.text import has_code
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.policy import with_channels, with_rates
from tallyroad.operators.rows import filter_before
from tallyroad.sources.inputs import InputTables

STAFF_DISCOUNT = "GOODS_DISCOUNT_TP.EMPLOYEE"
LINE_KEYS = ("order_id", "line_id")


@dataclass(frozen=True)
class Orders:
    """The four tables of the order system."""

    headers: DataFrame
    lines: DataFrame
    discounts: DataFrame
    claims: DataFrame

    @classmethod
    def of(cls, tables: InputTables) -> "Orders":
        """Create an instance from the input tables."""
        return cls(
            tables.order_header,
            tables.order_line,
            tables.line_discount,
            tables.claim_line,
        )

    def before(self, cutoff: datetime) -> "Orders":
        """Return a copy with only the order headers paid and the claims made before ``cutoff``."""
        return replace(
            self,
            headers=filter_before(self.headers, "used_at", cutoff),
            claims=filter_before(self.claims, "claimed_at", cutoff),
        )


def ledger_filters() -> dict[str, Column]:
    """Return per-table filters for the ledger inputs, simple enough to push down to any database."""
    return {
        "order_header": isnotnull("employee_cd"),
        "line_discount": col("discount_type") == STAFF_DISCOUNT,
    }


def filter_employee_orders(headers: DataFrame) -> DataFrame:
    """Return orders that have an employee code."""
    return headers.where(has_code("employee_cd"))


def filter_employee_discounts(discounts: DataFrame) -> DataFrame:
    """Return employee discounts, excluding coupons and promotions."""
    return discounts.where(col("discount_type") == STAFF_DISCOUNT)


def filter_active_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a positive quantity after cancellations."""
    return lines.where(net_quantity() > 0)


def get_employee_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the active lines of employee orders, joined to their headers."""
    return filter_active_lines(lines).join(filter_employee_orders(headers), "order_id")


def aggregate_claims(claims: DataFrame) -> DataFrame:
    """Return the claim row count, refunded amount and latest claim time for each order line."""
    return claims.groupBy(*LINE_KEYS).agg(
        count(lit(1)).alias("claim_rows"),
        F.sum("paid_price").cast(TOTAL_TYPE).alias("claimed_amount"),
        F.max("claimed_at").alias("last_claimed_at"),
    )


def attach_claims(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Add the :func:`aggregate_claims` columns to lines, with nulls for lines that have no claims."""
    return lines.join(aggregate_claims(claims), list(LINE_KEYS), "left")


def join_employee_discounts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Join employee discounts to their order lines. A line with two discounts appears twice."""
    return (
        filter_employee_discounts(discounts)
        .drop("discount_type")
        .join(lines, list(LINE_KEYS))
    )


def with_net_amounts(lines: DataFrame) -> DataFrame:
    """Add ``qty`` net of cancellations and ``total_price`` net of claims. The total can be negative."""
    return lines.withColumns(
        {
            "qty": net_quantity(),
            "total_price": col("paid_price") - null_to_zero("claimed_amount"),
        }
    )


def with_unit_prices(lines: DataFrame) -> DataFrame:
    """Add the unit discount and price. Both amounts are pre-cancellation, so they are divided by ``order_qty``."""
    return lines.withColumns(
        {
            "member_price": amount_per_unit("discount_price", "order_qty"),
            "member_sell_price": amount_per_unit("paid_price", "order_qty"),
        }
    )


def update_segments(df: DataFrame, employee: DataFrame) -> DataFrame:
    """Set accounting segments from the employee table, preserving the row count.

    If an employee has multiple entries, the maximum struct is used so both codes come from the same
    entry. Rows with no matching entry keep their existing segments, if any.
    """
    employee_segments = employee.select(
        "employee_cd", array_max("segments").alias("entry")
    )
    entry = col("entry")
    segment_cols = {
        name: when(entry.isNotNull(), entry[name]).otherwise(
            col(name) if name in df.columns else None
        )
        for name in ("segment1", "segment2")
    }
    return (
        lookup_join(df, employee_segments, ["employee_cd"], "left")
        .withColumns(segment_cols)
        .drop("entry")
    )


def build_ledger_entries(orders: Orders, setup: DataFrame) -> DataFrame:
    """Build one row per employee discount, channel and rate, with all header and line columns.

    Headers are joined to the narrow discounts table first, so the wide lines table is shuffled only once.
    The setup joins fan out, so they run last. Adaptive query execution handles skewed orders and lines.
    """
    employee_order_discounts = orders.discounts.join(
        filter_employee_orders(orders.headers), "order_id"
    )
    lines = attach_claims(
        join_employee_discounts(
            filter_active_lines(orders.lines), employee_order_discounts
        ),
        orders.claims,
    )
    priced_lines = with_unit_prices(with_net_amounts(lines))
    return with_rates(with_channels(priced_lines, setup), setup).withColumnRenamed(
        "discount_ratio", "member_rate"
    )


def select_ledger_columns(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the 17 accounting columns plus ``extra_cols``, initializing every row as unsettled."""
    segment_cols = (
        (col(name) if name in entries.columns else lit(None).cast("string")).alias(name)
        for name in ("segment1", "segment2")
    )
    return entries.select(
        col("order_no").alias("master_order_no"),
        "employee_cd",
        "used_at",
        "channel",
        "qty",
        "goods_id",
        "goods_name",
        "member_price",
        "member_rate",
        "member_sell_price",
        "total_price",
        "line_seq",
        *segment_cols,
        lit("N").alias("settled"),
        lit(None).cast("timestamp_ntz").alias("settled_at"),
        "order_no",
        *extra_cols,
    )


def order_ledger(
    orders: Orders, setup: DataFrame, employee: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the full ledger, with ``line_id`` after the 17 accounting columns.

    Segments are joined to the order headers, which have fewer rows than the ledger.
    """
    orders_with_segments = replace(
        orders,
        headers=update_segments(filter_employee_orders(orders.headers), employee),
    )
    return select_ledger_columns(
        build_ledger_entries(orders_with_segments, setup), "line_id", *extra_cols
    )


def merge_ledger(
    existing_ledger: DataFrame, orders: Orders, setup: DataFrame, employee: DataFrame
) -> DataFrame:
    """Rebuild the ledger, preserving the settlement status of existing lines whose total is unchanged.

    ``action`` is ``inserted`` for a new line, ``reopened`` if the total changed (by ``adjustment``), and
    ``kept`` otherwise. The previous state is joined before the fan-out, while lines are still unique.
    """
    previous_state = existing_ledger.groupBy("line_id").agg(
        F.max(struct("total_price", "settled", "settled_at")).alias("old")
    )
    orders_with_state = replace(
        orders, lines=orders.lines.join(previous_state, "line_id", "left")
    )
    old = col("old")
    new_total = col("total_price")
    is_unchanged = old.isNotNull() & new_total.eqNullSafe(old["total_price"])
    merged_cols = {
        "settled": when(is_unchanged, old["settled"]).otherwise(col("settled")),
        "settled_at": when(is_unchanged, old["settled_at"]),
        "action": when(old.isNull(), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("reopened"),
        "adjustment": when(~is_unchanged, new_total - old["total_price"]),
    }
    return (
        order_ledger(orders_with_state, setup, employee, "old")
        .withColumns(merged_cols)
        .drop("old")
    )
