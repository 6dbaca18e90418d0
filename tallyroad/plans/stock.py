"""Single-day stock lot correction and lot holding periods."""

from pyspark.sql import DataFrame, SparkSession

from tallyroad.jobs.stock import STOCK_LOTS, correct_lot, import_stock
from tallyroad.operators import rows
from tallyroad.operators.stock import compute_lot_spans
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store

# The SKU and date of the incorrect entry, and the corrected lot.
SKU, DAY, LOT = "1900013", "20210505", "20210506"


def patch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stock rows with the lot corrected, without writing them."""
    return rows.update_rows(
        Inputs(spark, data_dir).stock_lot, {"sku": SKU, "ymd": DAY}, {"lot": LOT}
    )


PATCH_ROWS_SQL = f"SELECT sku, ymd, if(sku = '{SKU}' AND ymd = '{DAY}', '{LOT}', lot) AS lot FROM stock_lot"


def patch_stock_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the lot correction to a stored copy of the stock table and return the result."""
    store = Store.temporary(spark)
    import_stock(Inputs(spark, data_dir).stock_lot, store)
    correct_lot(store, SKU, DAY, LOT)
    return store.read(STOCK_LOTS)


PATCH_STOCK_LOT_SQL = PATCH_ROWS_SQL


def stock_lot_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's contiguous holding periods. A one-day span often indicates a data entry error."""
    return compute_lot_spans(Inputs(spark, data_dir).stock_lot)


STOCK_LOT_SPANS_SQL = """
WITH dated AS (
    SELECT sku, lot, try_strptime(ymd, '%Y%m%d')::DATE AS held_on
    FROM stock_lot WHERE lot <> '' AND regexp_full_match(ymd, '[0-9]{8}') AND held_on >= '1900-01-01')
SELECT sku, lot, min(held_on) AS first_day, max(held_on) AS last_day,
       (last_day - first_day + 1)::INT AS days, count(*) AS row_count
FROM (SELECT *, held_on - (dense_rank() OVER (PARTITION BY sku, lot ORDER BY held_on))::INT AS run FROM dated)
GROUP BY sku, lot, run
"""
