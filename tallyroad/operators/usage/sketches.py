"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallyroad.functions.dates import format_month, month_start
from tallyroad.functions.money import TOTAL_TYPE, discount_amount

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Below this value, a double preserves all four decimal places of an amount.
_MAX_EXACT_DOUBLE_AMOUNT = 10**11


def build_employee_sketches(usage: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of employees per channel and month, with about 1% error by default."""
    # Hash the codes first because the sketch would ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("employee_cd"), lg_config_k)
    return (
        usage.dropna(subset=["employee_cd", "channel", "used_at"])
        .groupBy("channel", month_start("used_at").alias("use_month"))
        .agg(count(lit(1)).alias("row_count"), sketch.alias("sketch"))
        .withColumn("use_month", format_month("use_month"))
    )


def active_employees(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct employees over a cube of channel and month; null means all values."""
    return sketches.cube("channel", "use_month").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("employees"),
    )


def estimate_discount_quantiles(usage: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median and upper percentiles of the discount per purchase, within ``1 / accuracy`` in rank.

    Each result is an actual amount from its group. The sketch stores doubles, so a second scan finds amounts
    large enough to lose precision and maps their estimates back to the original decimal values.
    """
    amounts = usage.dropna(subset=["used_at", "member_price", "qty"]).select(
        struct("channel", month_start("used_at").alias("month")).alias("cell"),
        discount_amount().cast(TOTAL_TYPE).alias("amount"),
        discount_amount().cast("double").alias("estimate"),
    )
    quantiles_agg = percentile_approx(
        "estimate", list(_QUANTILES.values()), accuracy
    ).alias("estimates")
    approx_quantiles = amounts.groupBy("cell").agg(
        count(lit(1)).alias("row_count"), quantiles_agg
    )
    large_amounts = amounts.where(F.abs("amount") >= _MAX_EXACT_DOUBLE_AMOUNT).groupBy(
        "cell", "estimate"
    )
    amount = coalesce("amount", col("estimate").cast(TOTAL_TYPE))
    return (
        approx_quantiles.select(
            "cell", "row_count", posexplode("estimates").alias("place", "estimate")
        )
        .join(
            large_amounts.agg(F.min("amount").alias("amount")),
            ["cell", "estimate"],
            "left",
        )
        .groupBy(
            col("cell.channel").alias("channel"),
            format_month("cell.month").alias("use_month"),
            "row_count",
        )
        .agg(
            *(
                F.max(when(col("place") == index, amount)).alias(name)
                for index, name in enumerate(_QUANTILES)
            )
        )
    )
