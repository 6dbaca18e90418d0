"""Helpers for running Python functions in Spark tasks on size-bounded Arrow slices."""

import io
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyroad.sources import files
from tallyroad.sources.scratch import get_shared_dir

SLICE_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_library_recipients: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already deployed as a ``--py-files`` archive."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext in _library_recipients or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        path = f"{files.TemporaryDirectory(spark, get_shared_dir(spark), 'tallyroad-code').path}/tallyroad-code.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _library_recipients.add(spark.sparkContext)


def iter_slices(
    values: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of at most ``max_bytes`` bytes. An oversized row is yielded on its own."""
    if values.nbytes <= max_bytes or len(values) <= 1:
        yield values
    else:
        yield from iter_slices(values[: len(values) // 2], max_bytes)
        yield from iter_slices(values[len(values) // 2 :], max_bytes)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's slices. It must yield sequences of columns matching ``schema_ddl``."""
    ship_library(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_columns in func(
            batch_slice
            for batch in batches
            if len(batch)
            for batch_slice in iter_slices(batch, max_bytes)
        ):
            if output_columns and len(output_columns[0]):
                yield pa.record_batch(list(output_columns), schema=schema)

    return df.mapInArrow(process_partition, schema_ddl)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_partitions`, but ``func`` maps a single slice to a single output batch."""
    return map_partitions(df, lambda slices: map(func, slices), schema_ddl, max_bytes)


def sum_partition_vectors(
    df: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum one vector per partition element-wise. Entries are shuffled by index, so no task collects all vectors."""

    def emit_nonzero_entries(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        vector = compute_vector(slices)
        yield np.flatnonzero(vector), vector[vector != 0]

    sums = (
        map_partitions(df, emit_nonzero_entries, "place int, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total


def map_column_slices(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of ``column`` in an Arrow UDF, producing a column of ``return_type``."""
    ship_library(SparkSession.active())

    @arrow_udf(return_type)
    def compute(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch_slice) for batch_slice in iter_slices(batch)]
        )

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    return compute.asNondeterministic()(column)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup within the block, so each write's shuffle files are deleted when it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
