"""Jobs that import the stock table and apply one-off corrections to it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyroad.operators.rows import update_rows
from tallyroad.sources.jdbc import Database
from tallyroad.sources.schemas import INPUT_COLUMNS
from tallyroad.sources.store import Store, Table

# Partitioned by the month of ``ymd``; values without a valid year-month prefix share one partition.
STOCK_LOTS = Table(
    "stock_lot",
    INPUT_COLUMNS["stock_lot"],
    divided_by="regexp_substr(ymd, '^20[0-9]{2}(0[1-9]|1[0-2])')",
)


def import_stock(stock_df: DataFrame, store: Store) -> int:
    """Overwrite the stock table and return the number of rows written."""
    with store.release() as release:
        return release.replace(STOCK_LOTS, stock_df)


def correct_lot(store: Store, sku: str, ymd: str, lot: str) -> None:
    """Update the lot on all rows for a SKU and date. Only that month's partition is rewritten."""
    month_filter = STOCK_LOTS.parts_of(
        store.spark.range(1, numPartitions=1).select(lit(ymd).alias("ymd"))
    )
    with store.release() as release:
        existing_df = release.require(STOCK_LOTS).read(STOCK_LOTS, month_filter)
        release.replace(
            STOCK_LOTS,
            update_rows(existing_df, {"sku": sku, "ymd": ymd}, {"lot": lot}),
            month_filter,
        )


def correct_lot_in_database(
    database: Database, table: str, sku: str, ymd: str, lot: str
) -> None:
    """Update the lot in place on all rows for a SKU and date in a database stock table."""
    with database.transaction() as transaction:
        transaction.patch(table, {"sku": sku, "ymd": ymd}, {"lot": lot})
