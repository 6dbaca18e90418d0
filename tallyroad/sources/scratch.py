"""Materialize intermediate results in the cluster's shared directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from tallyroad.sources.files import TemporaryDirectory

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, removed when the active scratch scope (or else the application) exits."""
    temp_dir = TemporaryDirectory(spark, get_shared_dir(spark), f"tallyroad-{label}")
    if cleanup := _scope.get():
        cleanup.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch directories created inside the ``with`` block when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def materialize(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed only once.

    This truncates the lineage, fixes non-deterministic values, and gives the planner accurate size
    statistics for broadcast decisions. Filters on ``partition_columns`` benefit from partition
    pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also compute one small aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    return materialize_with_aggregate(df, count(lit(1)))
