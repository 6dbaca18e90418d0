"""Rank employees by how anomalous their discount usage is relative to their peers, to prioritize audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tallyroad.functions.dates import month_start
from tallyroad.functions.money import discount_amount, null_to_zero
from tallyroad.operators.ordered import running_sum, with_running_aggregates
from tallyroad.operators.orders.ledger import (
    LINE_KEYS,
    Orders,
    attach_claims,
    filter_employee_discounts,
    get_employee_order_lines,
)
from tallyroad.operators.orders.reports import (
    compute_peak_quantities,
    get_employee_purchases,
)
from tallyroad.sources.scratch import materialize

# Maps each signal to the minimum scale used to normalize its deviation from the median.
SIGNALS = {
    "peak_month_amount": 1000.0,
    "largest_discount": 1000.0,
    "order_discount": 1000.0,
    "channels": 1.0,
    "night_share": 0.05,
    "return_share": 0.05,
    "peak_qty": 1.0,
    "claimed_share": 0.05,
    "stacked_share": 0.05,
}

_NIGHT_HOURS = (1, 5)
_PRIOR_ROWS = 5


def _smoothed_rate(event_count: Column, row_count: Column) -> Column:
    """Return a rate shrunk towards zero for small samples, so that a single outlier row cannot dominate."""
    return event_count / (row_count + _PRIOR_ROWS)


def compute_abuse_signals(
    usage: DataFrame, orders: Orders, employee: DataFrame
) -> DataFrame:
    """Return one row per employee with all signals, defaulting to 0 where there is no data.

    Night hours exclude the midnight hour, because date-only channels timestamp all their rows there.
    An order line is stacked if it has more than one employee discount.
    """
    usage_signals = (
        usage.groupBy("employee_cd", month_start("used_at").alias("month"), "channel")
        .agg(
            count(lit(1)).alias("rows"),
            F.sum(discount_amount()).alias("amount"),
            F.max(discount_amount()).alias("largest"),
            count_if(hour("used_at").between(*_NIGHT_HOURS)).alias("at_night"),
            count_if(col("qty") < 0).alias("returns"),
        )
        .groupBy("employee_cd", "month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "amount", "at_night", "returns")
            ),
            F.max("largest").alias("largest"),
            count("channel").alias("channels"),
        )
        .groupBy("employee_cd")
        .agg(
            F.max("amount").alias("peak_month_amount"),
            F.max("largest").alias("largest_discount"),
            F.max("channels").alias("channels"),
            _smoothed_rate(F.sum("at_night"), F.sum("rows")).alias("night_share"),
            _smoothed_rate(F.sum("returns"), F.sum("rows")).alias("return_share"),
        )
    )
    line_discounts = (
        filter_employee_discounts(orders.discounts)
        .groupBy(*LINE_KEYS)
        .agg(
            count(lit(1)).alias("discounts"), F.sum("discount_price").alias("discount")
        )
    )
    order_signals = (
        attach_claims(
            get_employee_order_lines(orders.headers, orders.lines), orders.claims
        )
        .join(line_discounts, list(LINE_KEYS), "left")
        .groupBy("employee_cd")
        .agg(
            F.sum("discount").alias("order_discount"),
            _smoothed_rate(count("claim_rows"), count(lit(1))).alias("claimed_share"),
            _smoothed_rate(count_if(col("discounts") > 1), count(lit(1))).alias(
                "stacked_share"
            ),
        )
    )
    peak_quantities = compute_peak_quantities(
        get_employee_purchases(orders.headers, orders.lines)
    )
    signals = employee.select("employee_cd", "legal_cd")
    for signal_df in (
        usage_signals,
        order_signals,
        peak_quantities.groupBy("employee_cd").agg(F.max("peak_qty").alias("peak_qty")),
    ):
        signals = signals.join(signal_df, "employee_cd", "left")
    return signals.select(
        "employee_cd",
        "legal_cd",
        *(null_to_zero(name).cast("double").alias(name) for name in SIGNALS),
    )


def compute_abuse_scores(signals: DataFrame) -> DataFrame:
    """Compute each employee's ``score``, 1-based rank (``place``) and top contributor (``main_signal``).

    Each signal's deviation above the median is scaled by the distance from the median to the
    90th percentile; both are robust to the outliers being detected. Deviations are log-transformed,
    so that several unusual signals outweigh a single extreme one.
    """
    signals = materialize(signals)
    signal_quantiles = signals.agg(
        *(percentile_approx(name, [0.5, 0.9]) for name in SIGNALS)
    ).first()

    def score_signal(name: str, quantiles: list[float] | None) -> Column:
        median, p90 = quantiles or (0.0, 0.0)
        scaled_deviation = greatest(col(name) - median, lit(0.0)) / max(
            p90 - median, SIGNALS[name]
        )
        return struct(log1p(scaled_deviation).alias("size"), lit(name).alias("signal"))

    signal_scores = array(
        *(
            score_signal(name, quantiles)
            for name, quantiles in zip(SIGNALS, signal_quantiles)
        )
    )
    score = sqrt(aggregate("excesses", lit(0.0), lambda acc, x: acc + x["size"] ** 2))
    scored = signals.withColumn("excesses", signal_scores).select(
        *signals.columns,
        score.alias("score"),
        (-score).alias("descending"),
        when(score > 0, array_max("excesses")["signal"]).alias("main_signal"),
    )
    ranked = with_running_aggregates(
        scored, [], ["descending", "employee_cd"], place=running_sum(lit(1))
    )
    return ranked.select(
        "employee_cd", "legal_cd", "place", "score", "main_signal", *SIGNALS
    )
