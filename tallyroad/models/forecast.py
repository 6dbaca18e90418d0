"""Forecast each employee's monthly discount usage.

Most employees buy rarely and a few buy frequently, so no single rule fits everyone. Candidate rules
are backtested on every historical month, and the rule with the lowest absolute error is selected
for each activity level. All rules are evaluated in a single pass over monthly totals.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    create_map,
    explode,
    get,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    transform_keys,
    transform_values,
    try_element_at,
    year,
)

from tallyroad.functions.dates import month_start_datetime, timestamp_ntz_literal
from tallyroad.functions.money import discount_amount, null_to_zero
from tallyroad.models.quality import save_model_metrics
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.ranking import first_per_key
from tallyroad.sources.scratch import materialize
from tallyroad.sources.store import Store, Table

NAME = "usage_forecast"
FORECAST_RULES = Table(
    f"{NAME}_rule", {"activity": "int", "level": "string", "factor": "double"}
)

_WINDOW_MONTHS = (3, 6, 12)
_DECAYS = (0.7, 0.85, 1.0)
_FACTORS = (0.6, 0.7, 0.8, 0.9, 1.0, 1.1)
_DEFAULT_RULE = {"level": "median_6", "factor": 1.0}


def build_monthly_series(usage: DataFrame, month: str) -> DataFrame:
    """Return ``past``, ``tenure``, ``previous`` and ``actual`` for each employee with usage before ``month``.

    ``past`` maps a lag in months to an amount. It is point-in-time correct, covering exactly the
    usage that had both occurred and been loaded before the month began.
    """
    start = month_start_datetime(month)
    is_known = (col("used_at") < timestamp_ntz_literal(start)) & (
        col("loaded_at") < timestamp_ntz_literal(start)
    )
    lag = (start.year - year("used_at")) * 12 + start.month - F.month("used_at")
    monthly_totals = (
        usage.dropna(subset=["employee_cd", "used_at", "member_price", "qty"])
        .where(is_known | (lag == 0))
        .groupBy("employee_cd", lag.alias("age"))
        .agg(F.sum(discount_amount()).alias("amount"))
    )
    return (
        monthly_totals.groupBy("employee_cd")
        .agg(
            map_from_entries(sort_array(collect_list(struct("age", "amount")))).alias(
                "amounts"
            ),
            F.max("age").alias("tenure"),
        )
        .where(col("tenure") > 0)
        .select(
            "employee_cd",
            "tenure",
            _history_as_of("amounts", lit(0)).alias("past"),
            _amount_at("amounts", lit(1)).alias("previous"),
            _amount_at("amounts", lit(0)).alias("actual"),
        )
    )


def fit_rules(series: DataFrame, store: Store) -> None:
    """Run a rolling-origin backtest and save the best ``level`` and ``factor`` for each ``activity`` value."""
    lag = col("back")
    backtests = (
        series.where(col("tenure") > 1)
        .withColumn("back", explode(sequence(lit(1), col("tenure") - 1)))
        .select(
            _amount_at("past", lag).alias("truth"),
            _history_as_of("past", lag).alias("past"),
            (col("tenure") - lag).alias("tenure"),
        )
    )
    errors = (
        backtests.select(
            "truth",
            _count_active_months(),
            explode(_candidate_levels()).alias("level", "amount"),
        )
        .withColumn("factor", explode(lit(list(_FACTORS))))
        .groupBy("activity", "level", "factor")
        .agg(
            F.sum(
                F.abs(col("amount") * col("factor") - col("truth")).cast("long")
            ).alias("error")
        )
    )
    with store.release() as release:
        release.replace(
            FORECAST_RULES,
            first_per_key(errors, ["activity"], ["error", "level", "factor"]),
        )


def forecast(series: DataFrame, store: Store) -> DataFrame:
    """Apply the saved rules and return each employee's ``forecast`` with ``previous`` and ``actual``."""
    with_rules = lookup_join(
        series.select("*", _count_active_months()),
        store.read(FORECAST_RULES),
        ["activity"],
        "left",
    )
    prediction = try_element_at(_candidate_levels(), col("level")) * col("factor")
    return with_rules.fillna(_DEFAULT_RULE).select(
        "employee_cd", "previous", "actual", prediction.alias("forecast")
    )


def forecast_month(usage: DataFrame, month: str, store: Store) -> DataFrame:
    """Fit on data available before ``month``, forecast that month and save the error metrics."""
    series = materialize(build_monthly_series(usage, month))
    fit_rules(series, store)
    forecasts = forecast(series, store)
    errors = forecasts.agg(
        avg(F.abs(col("forecast") - col("actual"))).alias("mean_error"),
        avg(F.abs(col("previous") - col("actual")).cast("double")).alias(
            "mean_error_of_repeating"
        ),
    )
    save_model_metrics(store, NAME, errors.first().asDict())
    return forecasts


def _amount_at(amounts_col: str, months_ago: Column) -> Column:
    return null_to_zero(try_element_at(amounts_col, months_ago))


def _history_as_of(amounts_col: str, months_ago: Column) -> Column:
    """Return the history older than ``months_ago``, with lags relative to that month."""
    history = map_filter(amounts_col, lambda lag, _: lag > months_ago)
    return transform_keys(history, lambda lag, _: lag - months_ago).cast(
        "map<int, double>"
    )


def _count_active_months() -> Column:
    """Count the months with non-zero usage among the last six."""
    return size(
        map_filter("past", lambda lag, amount: (lag <= 6) & (amount != 0))
    ).alias("activity")


def _candidate_levels() -> Column:
    """Build a map of candidate levels: trailing medians and means, and exponentially weighted means of all months.

    Months before an employee's first purchase are excluded.
    """

    def trailing_statistic(statistic: str, months: int) -> Column:
        count = least(lit(months), "tenure")
        amounts = transform(
            sequence(lit(1), count), lambda lag: _amount_at("past", lag)
        )
        if statistic == "mean":
            return (
                aggregate(amounts, lit(0.0), lambda total, amount: total + amount)
                / count
            )
        return (
            sum(get(sort_array(amounts), shiftright(n, 1)) for n in (count - 1, count))
            / 2
        )

    def ewma(decay: float) -> Column:
        weighted = map_values(
            transform_values("past", lambda lag, amount: amount * F.pow(decay, lag - 1))
        )
        weight_sum = (
            col("tenure") if decay == 1 else (1 - F.pow(decay, "tenure")) / (1 - decay)
        )
        return (
            aggregate(weighted, lit(0.0), lambda total, amount: total + amount)
            / weight_sum
        )

    levels = {
        f"{s}_{months}": trailing_statistic(s, months)
        for s, months in product(("median", "mean"), _WINDOW_MONTHS)
    }
    levels |= {f"decayed_{decay}": ewma(decay) for decay in _DECAYS}
    return create_map(
        *(item for name, level in levels.items() for item in (lit(name), level))
    )
