"""Batch many small records into a few binary rows for shuffling, one packet per producer and shard."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyroad.llm.arrays import to_binary_array, to_byte_buffer, flag_run_starts
from tallyroad.llm.tasks import arrow_schema, ship_library

PACKET_SCHEMA = "shard bigint, records binary"


def records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    result = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        result[name] = values
    return result


def pack(values: np.ndarray, shard_ids: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Serialize records into one packet per shard and return the :data:`PACKET_SCHEMA` columns."""
    # Downcast the shard ids because NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order].astype(np.int64)
    starts = np.flatnonzero(flag_run_starts(shard_ids))
    return shard_ids[starts], to_binary_array(
        values.take(order), np.append(starts, len(order))
    )


def unpack(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize packets into a single array of records."""
    return to_byte_buffer(packets["records"].combine_chunks())[0].view(dtype)


def map_shards(
    df: DataFrame, func: Callable[[pa.Table], Sequence], schema_ddl: str
) -> DataFrame:
    """Group rows by ``shard`` and apply ``func``, which returns columns matching ``schema_ddl``."""
    build_table = _make_table_builder(df, schema_ddl)
    return df.groupBy("shard").applyInArrow(
        lambda shard: build_table(func(shard)), schema_ddl
    )


def cogroup_shards(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``shard`` and apply ``func`` to each pair of groups, as in :func:`map_shards`."""
    build_table = _make_table_builder(left, schema_ddl)
    cogrouped = left.groupBy("shard").cogroup(right.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda left_shard, right_shard: build_table(func(left_shard, right_shard)),
        schema_ddl,
    )


def _make_table_builder(
    df: DataFrame, schema_ddl: str
) -> Callable[[Sequence], pa.Table]:
    ship_library(df.sparkSession)
    schema = arrow_schema(schema_ddl)
    return lambda columns: (
        pa.table(list(columns), schema=schema) if len(columns) else schema.empty_table()
    )
