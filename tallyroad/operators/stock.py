"""Lot holding periods derived from daily stock records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_date

from tallyroad.functions.dates import parse_compact_day

MIN_VALID_DATE = date(1900, 1, 1)


def compute_lot_spans(stock: DataFrame) -> DataFrame:
    """Return the spans of consecutive days each lot was in stock, skipping rows without a lot or a valid date.

    Uses gaps and islands: date minus row number is constant within a span. Rows are aggregated
    by day first, so each lot's window partition has at most one row per day.
    """
    daily_counts = (
        stock.where(col("lot") != "")
        .groupBy("sku", "lot", parse_compact_day("ymd").alias("day"))
        .count()
        .where(col("day") >= MIN_VALID_DATE)
    )
    row_number = F.row_number().over(Window.partitionBy("sku", "lot").orderBy("day"))
    return (
        daily_counts.withColumn("run", unix_date("day") - row_number)
        .groupBy("sku", "lot", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count(lit(1)).cast("int").alias("days"),
            F.sum("count").alias("row_count"),
        )
        .drop("run")
    )
