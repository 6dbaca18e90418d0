"""Result tables on plain Parquet with atomic multi-table commits.

Spark cannot update Parquet in place, and overwriting a directory destroys the old table before the
new one exists. So every write goes to a new directory, and a small JSON manifest per *release*
(a committed version of the store) lists the directories that make up each table::

    <root>/data/<write id>/table=<name>/part=<label>/*.parquet
    <root>/releases/0000000007.json

Creating the manifest is the commit. A job that fails before then leaves no changes visible to
readers, and unaffected partitions are neither read nor rewritten. No file is ever deleted.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from threading import RLock
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    when,
)

from tallyroad.sources import files
from tallyroad.sources.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    create_small_dataframe,
)
from tallyroad.sources.scratch import materialize_with_aggregate, create_scratch_dir

PartitionFilter = Callable[[str], bool]

SINGLE_PARTITION = "all"
NULL_PARTITION = "none"


def every_part(label: str) -> bool:
    """Match every partition. This is the default partition filter."""
    return True


def only(*labels: str) -> PartitionFilter:
    """Return a filter that matches only the partitions with the given labels."""
    return frozenset(labels).__contains__


def select_months_from(cutoff: str) -> PartitionFilter:
    """Return a filter that matches the cutoff month and all later months, excluding the null partition."""
    return lambda label: label != NULL_PARTITION and label >= cutoff


def month_partition_expr(column: str) -> str:
    """Return a SQL expression for partitioning by the ``YYYY-MM`` month of a date or timestamp column."""
    return f"substr(CAST(CAST({column} AS date) AS string), 1, 7)"


def materialize_with_partition_filter(
    rows: DataFrame, *label_exprs: Column
) -> tuple[DataFrame, PartitionFilter]:
    """Materialize the rows and build a filter matching every partition label the expressions yield for them."""
    materialized_df, labels = materialize_with_aggregate(
        rows, concat(*(collect_set(expr) for expr in label_exprs))
    )
    return materialized_df, only(*labels)


@dataclass(frozen=True)
class Table:
    """A table definition. ``divided_by`` is a low-cardinality SQL partition expression, such as a row's month."""

    name: str
    columns: Columns
    divided_by: str | None = None

    @property
    def part(self) -> Column:
        """The expression for each row's partition label."""
        if self.divided_by is None:
            return lit(SINGLE_PARTITION)
        return coalesce(F.expr(self.divided_by), lit(NULL_PARTITION))

    def parts_of(self, rows: DataFrame) -> PartitionFilter:
        """Return a filter that matches the partitions these rows belong to."""
        return only(*rows.agg(collect_set(self.part)).first()[0])


class Snapshot:
    """A consistent view of a store's tables at one version."""

    def __init__(self, store: "Store", manifest: dict):
        self._store = store
        self._manifest = manifest

    def require(self, table: Table) -> Self:
        """Raise ``LookupError`` if the table was never written. A mistyped store path would otherwise look empty."""
        if table.name not in self._manifest["tables"]:
            raise LookupError(f"the store has no table {table.name}")
        return self

    def folders(
        self, table: Table, partition_filter: PartitionFilter = every_part
    ) -> list[str]:
        """Return the Parquet directories of a table's matching partitions."""
        partitions = self._manifest["tables"].get(table.name, {})
        return [
            f"{self._store.root}/{path}"
            for label in partitions
            if partition_filter(label)
            for path in partitions[label]
        ]

    def read(
        self, table: Table, partition_filter: PartitionFilter = every_part
    ) -> DataFrame:
        """Read the matching partitions with the declared schema. A table that was never written reads as empty."""
        spark = self._store.spark
        paths = self.folders(table, partition_filter)
        if not paths:
            return create_small_dataframe(spark, [], table.columns)
        return spark.read.schema(to_ddl(table.columns)).parquet(*paths)

    def has_applied(self, feed: str, batch_id: int) -> bool:
        """Return whether the given batch of a feed has already been applied."""
        return any(
            first <= batch_id <= last
            for first, last in self._manifest["batches"].get(feed, [])
        )

    def last_applied(self, feed: str) -> int | None:
        """Return the highest applied batch ID of a feed, or ``None`` if there is none."""
        return max(
            (last for _, last in self._manifest["batches"].get(feed, [])), default=None
        )


class Transaction(Snapshot):
    """A set of changes that commit atomically. Reads within the transaction see its uncommitted writes."""

    def clear(
        self, table: Table, partition_filter: PartitionFilter = every_part
    ) -> None:
        """Drop the matching partitions from a table."""
        partitions = self._manifest["tables"].get(table.name, {})
        self._manifest["tables"][table.name] = {
            label: partitions[label]
            for label in partitions
            if not partition_filter(label)
        }

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows, matching columns by name, and return the number of rows written."""
        write_dir = f"data/{uuid4().hex}"
        rows = conform_to_schema(rows, table.columns)
        if table.divided_by is None:
            counts = self._write(
                rows, f"{write_dir}/table={table.name}/part={SINGLE_PARTITION}", [], {}
            )
        else:
            # Rebalance so that small partitions produce few files and large ones are spread over many tasks.
            rebalanced_df = rows.withColumn("part", table.part).hint(
                "rebalance", "part"
            )
            counts = self._write(
                rebalanced_df, f"{write_dir}/table={table.name}", ["part"], {}
            )
        self._adopt(table, write_dir)
        return counts["rows"]

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partition_filter: PartitionFilter = every_part,
    ) -> int:
        """Overwrite the matching partitions, dropping any of them that receive no new rows."""
        self.clear(table, partition_filter)
        return self.append(table, rows)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> int:
        """Rewrite only the partitions affected by the new rows, as ``merge_fn(existing rows, new rows)``."""
        rows, partition_filter = materialize_with_partition_filter(rows, table.part)
        return self.replace(
            table, merge_fn(self.read(table, partition_filter), rows), partition_filter
        )

    def split(
        self,
        rows: DataFrame,
        condition: Column,
        matched_table: Table,
        unmatched_table: Table,
        **metrics: Column,
    ) -> dict[str, int]:
        """Append each row to one of two tables with few partitions, in a single pass and without a shuffle.

        Returns the total count under ``rows`` and, for each named metric, the number of rows that meet its condition.
        """
        write_dir = f"data/{uuid4().hex}"
        partition_exprs = {
            "table": when(condition, matched_table.name).otherwise(
                unmatched_table.name
            ),
            "part": when(condition, matched_table.part).otherwise(unmatched_table.part),
        }
        columns = {
            **matched_table.columns,
            **unmatched_table.columns,
            **dict.fromkeys(partition_exprs, "string"),
        }
        counts = self._write(
            conform_to_schema(rows.withColumns(partition_exprs), columns),
            write_dir,
            list(partition_exprs),
            metrics,
        )
        self._adopt(matched_table, write_dir)
        self._adopt(unmatched_table, write_dir)
        return counts

    def mark_applied(self, feed: str, batch_id: int) -> None:
        """Record a batch ID as applied. Consecutive IDs are stored as one range."""
        ranges = self._manifest["batches"].setdefault(feed, [])
        if ranges and ranges[-1][1] == batch_id - 1:
            ranges[-1][1] = batch_id
        else:
            ranges.append([batch_id, batch_id])

    def _write(
        self,
        rows: DataFrame,
        path: str,
        partition_columns: list[str],
        metrics: dict[str, Column],
    ) -> dict[str, int]:
        observation = Observation()
        count_exprs = [
            count_if(condition).alias(name) for name, condition in metrics.items()
        ]
        observed_df = rows.observe(
            observation, count(lit(1)).alias("rows"), *count_exprs
        )
        observed_df.write.partitionBy(*partition_columns).parquet(
            f"{self._store.root}/{path}"
        )
        return observation.get

    def _adopt(self, table: Table, write_dir: str) -> None:
        partitions = self._manifest["tables"].setdefault(table.name, {})
        table_dir = f"{write_dir}/table={table.name}"
        for name in files.list_names(
            self._store.spark, f"{self._store.root}/{table_dir}", "part="
        ):
            partitions.setdefault(unquote(name.removeprefix("part=")), []).append(
                f"{table_dir}/{name}"
            )


class Store:
    """A directory of tables that supports concurrent readers and one writer at a time.

    Threads that share a ``Store``, such as the streams of one job, serialize their transactions with a lock.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._turn = RLock()
        names = files.list_names(spark, f"{self.root}/releases")
        self._latest = max(
            (int(name.split(".")[0]) for name in names if name.endswith(".json")),
            default=0,
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in a scratch directory, removed when the scratch scope or the application exits."""
        return cls(spark, create_scratch_dir(spark, "store"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version. Tables read from one snapshot are mutually consistent."""
        _, manifest = self._load()
        return Snapshot(self, manifest)

    def read(
        self, table: Table, partition_filter: PartitionFilter = every_part
    ) -> DataFrame:
        """Read a table as of the latest version. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(table, partition_filter)

    @contextmanager
    def release(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error.

        Raises ``FileExistsError`` and commits nothing if another writer committed in the meantime.
        """
        with self._turn:
            version, manifest = self._load()
            new_manifest = deepcopy(manifest)
            yield Transaction(self, new_manifest)
            if new_manifest != manifest:
                files.publish_text(
                    self.spark,
                    self._manifest_path(version + 1),
                    json.dumps(new_manifest, indent=1),
                )

    def apply_once(
        self, feed: str, batch_id: int, apply_changes: Callable[[Transaction], object]
    ) -> bool:
        """Commit a batch's changes atomically with its ID. Return ``False`` if the batch was already applied."""
        with self.release() as txn:
            if txn.has_applied(feed, batch_id):
                return False
            apply_changes(txn)
            txn.mark_applied(feed, batch_id)
        return True

    def compact(
        self, table: Table, partition_filter: PartitionFilter = every_part
    ) -> None:
        """Rewrite the matching partitions to consolidate the small files left by many appends."""
        with self.release() as txn:
            txn.replace(table, txn.read(table, partition_filter), partition_filter)

    def retired_folders(self) -> list[str]:
        """List directories the latest version does not reference; safe to delete while no job or reader is active."""
        referenced = {
            path
            for partitions in self._load()[1]["tables"].values()
            for paths in partitions.values()
            for path in paths
        }
        dirs = ["data"]
        for prefix in ("", "table=", "part="):
            dirs = [
                f"{parent}/{name}"
                for parent in dirs
                for name in files.list_names(
                    self.spark, f"{self.root}/{parent}", prefix
                )
            ]
        return [f"{self.root}/{path}" for path in dirs if path not in referenced]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/releases/{version:010d}.json"

    def _load(self) -> tuple[int, dict]:
        version = self._latest
        while files.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        self._latest = version
        if version == 0:
            return 0, {"tables": {}, "batches": {}}
        return version, json.loads(
            files.read_text(self.spark, self._manifest_path(version))
        )
