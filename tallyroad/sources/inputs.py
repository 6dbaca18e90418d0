"""Input table readers, backed by a directory of Parquet files or by landing tables in a store."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tallyroad.sources.schemas import INPUT_COLUMNS, to_ddl, require_columns
from tallyroad.sources.store import Store, Table, month_partition_expr


class InputTables(ABC):
    """Exposes the input tables as attributes, loading each one lazily on first access."""

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Read one input table with its declared schema."""

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_COLUMNS:
            raise AttributeError(f"there is no input table {name!r}")
        df = self._open(name)
        setattr(self, name, df)
        return df


class Inputs(InputTables):
    """Reads each table from ``<folder>/<name>.parquet``, which may be a file or a directory.

    Spark reads a missing Parquet column as nulls. Set ``verify`` to raise instead, at the cost of one footer read.
    """

    def __init__(self, spark: SparkSession, folder: str, verify: bool = False):
        self._spark = spark
        self._folder = folder
        self._verify = verify

    def _open(self, name: str) -> DataFrame:
        path = f"{self._folder}/{name}.parquet"
        if self._verify:
            require_columns(
                name, self._spark.read.parquet(path).columns, INPUT_COLUMNS[name]
            )
        return self._spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(path)


def get_landing_table(name: str) -> Table:
    """Return the landing table for an input extracted from a database.

    Usage is partitioned by month, so a cutoff filter can skip older files using their footer statistics.
    """
    return Table(
        f"landed_{name}",
        INPUT_COLUMNS[name],
        month_partition_expr("used_at") if name == "usage_history" else None,
    )


class StoredInputs(InputTables):
    """Reads the landing tables from a single snapshot of a store."""

    def __init__(self, store: Store):
        self._snapshot = store.snapshot()

    def _open(self, name: str) -> DataFrame:
        table = get_landing_table(name)
        return self._snapshot.require(table).read(table)
