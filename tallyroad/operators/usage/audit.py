"""Data quality checks for raw usage, and audits of the rows that the rollup drops or double-counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from tallyroad.functions.dates import (
    cutoff_start_date,
    format_month,
    month_start,
    calendar_months_between,
)
from tallyroad.functions.money import null_to_zero
from tallyroad.functions.text import has_code
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.policy import (
    CHANNEL_TO_BRAND,
    get_channel_brand_map,
    count_policy_paths,
    get_setup_table,
)
from tallyroad.operators.usage.monthly import (
    count_and_amount_aggs,
    aggregate_monthly_usage,
    with_legal_entity,
)
from tallyroad.sources.scratch import materialize

# Deduplication key: rows that match on these columns are the same purchase, regardless of load time.
PURCHASE_KEYS = ("employee_cd", "channel", "used_at", "member_price", "qty")


def _rejection_reason() -> Column:
    return (
        when(~has_code("employee_cd"), "no_employee")
        .when(~has_code("channel"), "no_channel")
        .when(col("used_at").isNull(), "no_time")
        .when(col("member_price").isNull() | col("qty").isNull(), "no_amount")
        .when(col("used_at") > col("loaded_at"), "future")
    )


def deduplicate_valid_purchases(usage: DataFrame) -> DataFrame:
    """Return one row per valid purchase, with its earliest load time and its row count as ``times_sent``."""
    return (
        usage.where(_rejection_reason().isNull())
        .groupBy(*PURCHASE_KEYS)
        .agg(F.min("loaded_at").alias("loaded_at"), count(lit(1)).alias("times_sent"))
    )


def get_rejected_rows(usage: DataFrame, valid_purchases: DataFrame) -> DataFrame:
    """Return the rows that :func:`deduplicate_valid_purchases` drops, with the reason added as ``status``.

    Only duplicated purchases need row IDs, which are assigned without a shuffle. The accepted copy is
    removed by an anti join on its ID, so a heavily duplicated purchase never lands in a single task.
    """
    duplicate_keys = valid_purchases.where(col("times_sent") > 1).select(
        *PURCHASE_KEYS, lit("repeat").alias("resent")
    )
    flagged_rows = materialize(
        lookup_join(usage, duplicate_keys, PURCHASE_KEYS, "left")
        .select(
            *usage.columns, coalesce(_rejection_reason(), col("resent")).alias("status")
        )
        .where(col("status").isNotNull())
        .withColumn("row_no", monotonically_increasing_id())
    )
    first_occurrences = (
        flagged_rows.where(col("status") == "repeat")
        .groupBy(*PURCHASE_KEYS)
        .agg(min_by("row_no", "loaded_at").alias("row_no"))
    )
    return flagged_rows.join(
        first_occurrences.select("row_no"), "row_no", "left_anti"
    ).drop("row_no")


def summarize_loads(usage: DataFrame) -> DataFrame:
    """Count and sum usage rows per load month and ``status``."""
    return usage.groupBy(format_month("loaded_at").alias("load_month"), "status").agg(
        *count_and_amount_aggs()
    )


def unattributed_usage(
    usage: DataFrame, employee: DataFrame, setup: DataFrame
) -> DataFrame:
    """Summarize usage that maps to no discount group, by month, channel and first missing mapping."""

    def with_exists_flag(
        df: DataFrame, lookup: DataFrame, join_key: str, flag_col: str
    ) -> DataFrame:
        return lookup_join(
            df,
            lookup.select(join_key, lit(True).alias(flag_col)).distinct(),
            [join_key],
            "left",
        )

    staff = employee.select("employee_cd", "legal_cd", lit(True).alias("is_staff"))
    monthly = aggregate_monthly_usage(usage).join(staff, "employee_cd", "left")
    unattributed = lookup_join(
        monthly,
        count_policy_paths(setup),
        ["legal_cd", "channel"],
        "left_anti",
        costly=True,
    )
    unattributed = with_exists_flag(
        unattributed, get_setup_table(setup, "legal_policy"), "legal_cd", "has_policy"
    )
    unattributed = with_exists_flag(
        unattributed,
        get_channel_brand_map(setup, CHANNEL_TO_BRAND),
        "channel",
        "is_mapped",
    )
    reason = (
        when(col("is_staff").isNull(), "unknown_employee")
        .when(col("has_policy").isNull(), "no_policy")
        .when(col("is_mapped").isNull(), "unmapped_channel")
        .otherwise("not_covered")
    )
    return unattributed.groupBy("use_month", "channel", reason.alias("reason")).agg(
        F.sum("row_count").alias("row_count"),
        count("employee_cd").alias("employees"),
        F.sum("amount").alias("amount"),
    )


def reconcile(usage: DataFrame, employee: DataFrame, setup: DataFrame) -> DataFrame:
    """Reconcile amounts per legal entity and month: source - dropped + overcounted = attributed."""
    fanout_factors = (
        count_policy_paths(setup)
        .groupBy("legal_cd", "channel")
        .agg(F.sum("chains").alias("factor"))
    )
    per_channel = (
        with_legal_entity(aggregate_monthly_usage(usage), employee, "left")
        .groupBy("legal_cd", "channel", "use_month")
        .agg(F.sum("amount").alias("amount"))
    )
    amount = col("amount")
    factor = null_to_zero("factor")
    amount_exprs = {
        "source_amount": amount,
        "dropped_amount": when(factor == 0, amount),
        "extra_amount": when(factor > 1, amount * (factor - 1)),
        "attributed_amount": amount * factor,
    }
    return (
        lookup_join(
            per_channel, fanout_factors, ["legal_cd", "channel"], "left", costly=True
        )
        .groupBy("legal_cd", "use_month")
        .agg(
            *(
                null_to_zero(F.sum(expr)).alias(name)
                for name, expr in amount_exprs.items()
            )
        )
    )


def missed_usage(usage: DataFrame, lookback_months: int = 1) -> DataFrame:
    """Summarize the usage that a rollup with the given ``lookback_months`` never picks up.

    The reason is ``late`` if the row arrived after its month was closed, and ``midnight`` if its
    timestamp falls exactly on the rollup's exclusive lower bound.
    """
    month = month_start("used_at")
    reason = when(month < cutoff_start_date("loaded_at", lookback_months), "late").when(
        col("used_at") == month.cast("timestamp_ntz"), "midnight"
    )
    return (
        usage.withColumn("reason", reason)
        .where(col("reason").isNotNull())
        .groupBy("employee_cd", format_month("used_at").alias("use_month"), "reason")
        .agg(*count_and_amount_aggs(), F.max("loaded_at").alias("last_loaded_at"))
    )


def compute_arrival_lag(usage: DataFrame) -> DataFrame:
    """Summarize usage by channel and arrival lag in calendar months; future-dated rows count as on time.

    ``covered_share`` is the fraction of the channel's rows that a rollup with that lookback would include.
    """
    lag = greatest(calendar_months_between("used_at", "loaded_at"), lit(0)).alias(
        "months_late"
    )
    lag_totals = (
        usage.where(col("used_at").isNotNull())
        .groupBy("channel", lag)
        .agg(*count_and_amount_aggs())
    )
    channel_window = Window.partitionBy("channel")
    row_count = F.sum("row_count")
    return lag_totals.withColumn(
        "covered_share",
        row_count.over(channel_window.orderBy("months_late"))
        / row_count.over(channel_window),
    )
