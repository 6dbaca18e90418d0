"""Exact monetary arithmetic. All amounts are decimals with a scale of 4."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tallyroad.functions.text import as_column

MONEY_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,4)"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(as_column(value), lit(0))


def add_known(left: Column, right: Column) -> Column:
    """Add two partial sums with SQL ``sum`` semantics: ignore nulls, and return null if both are null."""
    return coalesce(left + right, left, right)


def discount_amount() -> Column:
    """Compute the discount for a usage or ledger row as the unit discount times the quantity."""
    return col("member_price") * col("qty")


def net_quantity() -> Column:
    """Compute an order line's ordered quantity minus its cancelled quantity."""
    return col("order_qty") - null_to_zero("cancel_qty")


def amount_per_unit(amount: Column | str, quantity: Column | str) -> Column:
    """Compute the amount per unit, rounded half away from zero; return null if the quantity is zero."""
    return F.round(try_divide(amount, quantity), 4).cast(MONEY_TYPE)


def percent_of(amount: Column, rate: Column) -> Column:
    """Compute ``rate`` percent of an amount, rounded once, half away from zero.

    Spark reduces the scale to 6 for products of this precision. Multiplying by basis points needs a
    scale of exactly 6, so there is no intermediate rounding.
    """
    scaled_amount = amount * (rate * 100).cast("decimal(18,2)")
    return (F.round(scaled_amount) * lit(Decimal("0.0001"))).cast(TOTAL_TYPE)
