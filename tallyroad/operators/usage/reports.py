"""Staff discount usage reports: statements, rankings and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    grouping,
    grouping_id,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
)

from tallyroad.functions.dates import month_start_date
from tallyroad.functions.money import TOTAL_TYPE, discount_amount, null_to_zero
from tallyroad.functions.text import has_code
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.ordered import running_sum, with_running_aggregates
from tallyroad.operators.ranking import top_per_group
from tallyroad.operators.usage.monthly import (
    sum_aggs,
    aggregate_monthly_usage,
    with_legal_entity,
)
from tallyroad.sources.scratch import materialize


def compute_combined_discount(usage: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each employee's monthly discount from the usage history, from the order ledger, and in total."""
    columns = ["employee_cd", "used_at", "member_price", "qty"]
    combined = usage.select(*columns, lit("history").alias("system")).unionByName(
        ledger.select(*columns, lit("ledger").alias("system"))
    )

    def sum_system_amount(system: str) -> Column:
        return null_to_zero(F.sum(when(col("system") == system, col("amount")))).alias(
            f"{system}_amount"
        )

    return (
        aggregate_monthly_usage(
            combined.where(has_code("employee_cd")), ["employee_cd", "system"]
        )
        .groupBy("employee_cd", "use_month")
        .agg(
            sum_system_amount("history"),
            sum_system_amount("ledger"),
            null_to_zero(F.sum("amount")).alias("total_amount"),
            when(count("system") > 1, "both")
            .otherwise(F.min("system"))
            .alias("seen_in"),
        )
    )


def compute_usage_trend(usage: DataFrame) -> DataFrame:
    """Return a statement for every month from an employee's first to their last, filling gaps with zero.

    The windows run over monthly totals, so each partition holds at most one row per month.
    """
    employee_window = Window.partitionBy("employee_cd").orderBy("month_start")
    active_months = aggregate_monthly_usage(
        usage.where(col("employee_cd").isNotNull()), ["employee_cd"]
    ).select(
        "employee_cd", month_start_date("use_month").alias("month_start"), "amount"
    )
    fill_until = coalesce(
        add_months(lead("month_start").over(employee_window), -1), "month_start"
    )
    gap_filled = (
        active_months.withColumn("until", fill_until)
        .withColumn(
            "month", explode(sequence("month_start", "until", expr("INTERVAL 1 MONTH")))
        )
        .select(
            "employee_cd",
            col("month").alias("month_start"),
            null_to_zero(when(col("month") == col("month_start"), col("amount"))).alias(
                "amount"
            ),
        )
    )
    ytd_window = Window.partitionBy("employee_cd", year("month_start")).orderBy(
        "month_start"
    )
    return gap_filled.withColumns(
        {
            "change": col("amount") - lag("amount").over(employee_window),
            "year_to_date": F.sum("amount").over(ytd_window),
        }
    )


def compute_subtotals(usage: DataFrame, employee: DataFrame) -> DataFrame:
    """Aggregate usage by legal entity, channel and month, with all subtotals.

    ``level`` is a bitmask of the rolled-up columns: 4, 2 and 1, in that order. An employee has one
    entity, so head counts are additive across entities and only channel and month need the costly cube.
    """
    employee_keys = ["legal_cd", "employee_cd"]
    grouping_sets = [["channel", "use_month"], ["channel"], ["use_month"], []]
    per_employee = (
        with_legal_entity(aggregate_monthly_usage(usage), employee, "left")
        .groupingSets(
            [[*employee_keys, *group_cols] for group_cols in grouping_sets],
            *employee_keys,
            "channel",
            "use_month",
        )
        .agg(grouping_id().alias("cell_level"), *sum_aggs("row_count", "amount"))
    )
    group_cols = ["cell_level", "channel", "use_month"]
    per_entity = per_employee.groupBy("legal_cd", *group_cols).agg(
        *sum_aggs("row_count", "amount"), count("employee_cd").alias("employees")
    )
    level = (grouping("legal_cd") * 4 + col("cell_level")).cast("int")
    return (
        per_entity.groupingSets(
            [["legal_cd", *group_cols], group_cols], "legal_cd", *group_cols
        )
        .agg(level.alias("level"), *sum_aggs("row_count", "employees", "amount"))
        .select(
            "level",
            "legal_cd",
            "channel",
            "use_month",
            "row_count",
            "employees",
            "amount",
        )
    )


def get_top_users(usage: DataFrame, employee: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top employees by amount per legal entity and month, along with the entity's total."""
    group_cols = ["legal_cd", "use_month"]
    monthly = aggregate_monthly_usage(
        usage.dropna(subset=["member_price", "qty"]), ["employee_cd"]
    )
    employee_totals = with_legal_entity(
        monthly, employee.where(col("legal_cd").isNotNull())
    )
    entity_totals = employee_totals.groupBy(*group_cols).agg(
        F.sum("amount").alias("entity_amount")
    )
    top_users = top_per_group(
        employee_totals, group_cols, [desc("amount"), "employee_cd"], limit
    )
    return top_users.join(entity_totals, group_cols).select(
        *group_cols, "employee_cd", "place", "amount", "entity_amount"
    )


def find_outliers(usage: DataFrame, iqr_multiplier: int = 10) -> DataFrame:
    """Return purchases more than ``iqr_multiplier`` interquartile ranges above their channel's third quartile.

    The quartiles are exact. They come from running counts over each channel's distinct amounts,
    which are distributed across tasks, whereas ``percentile`` would hold a whole channel in memory.
    """
    purchases = usage.select(
        "employee_cd",
        "channel",
        "used_at",
        discount_amount().cast(TOTAL_TYPE).alias("amount"),
    )
    purchases = purchases.where(col("channel").isNotNull() & (col("amount") > 0))
    cumulative_counts = with_running_aggregates(
        purchases.groupBy("channel", "amount").count(),
        ["channel"],
        ["amount"],
        up_to=running_sum(col("count")),
        beyond=running_sum(col("count"), ahead=True, own_row=False),
    )

    def quartile(n: int) -> Column:
        reaches_quartile = (
            col("up_to") * 4 >= (col("up_to") + null_to_zero("beyond")) * n
        )
        return F.min(when(reaches_quartile, col("amount")))

    upper_fences = cumulative_counts.groupBy("channel").agg(
        (quartile(3) + (quartile(3) - quartile(1)) * iqr_multiplier).alias("fence")
    )
    purchases_with_fence = lookup_join(
        purchases, materialize(upper_fences), ["channel"]
    )
    return purchases_with_fence.where(col("amount") > col("fence")).select(
        *purchases.columns, "fence"
    )
