"""Sessionize purchases into shopping visits per employee and channel, split by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tallyroad.functions.dates import periods_since_epoch
from tallyroad.operators.usage.monthly import sum_aggs, count_and_amount_aggs

SESSION_GAP = timedelta(minutes=30)
SESSION_KEYS = ("employee_cd", "channel")


def preaggregate_visits(usage: DataFrame, pause: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate purchases in tumbling windows of length ``pause``, as those in a window always share a visit.

    The aggregation runs before the shuffle and reduces even a hot key, such as a shared card, to one row per window.
    """
    return (
        usage.dropna(subset=[*SESSION_KEYS, "used_at"])
        .groupBy(*SESSION_KEYS, periods_since_epoch("used_at", pause).alias("slot"))
        .agg(
            F.min("used_at").alias("started_at"),
            F.max("used_at").alias("ended_at"),
            *count_and_amount_aggs(),
        )
        .drop("slot")
    )


def merge_visits(pieces: DataFrame, pause: timedelta = SESSION_GAP) -> DataFrame:
    """Merge partial and existing visits that overlap or are at most ``pause`` apart."""
    window = Window.partitionBy(*SESSION_KEYS).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = coalesce(
        col("started_at") > max_previous_end + lit(pause), lit(True)
    )
    return (
        pieces.withColumn("opens", is_new_visit)
        .withColumn("visit", count_if("opens").over(window))
        .groupBy(*SESSION_KEYS, "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_aggs("row_count", "amount"),
        )
        .drop("visit")
    )
