"""Joins that handle data skew by salting hot keys.

Nothing here broadcasts above Spark's threshold, since file-based size estimates can be far too low.
Exploded DataFrames are never broadcast, because Spark estimates their size from the pre-explode row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyroad.operators.rows import quoted_col, unique_column_name
from tallyroad.sources.scratch import materialize

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 8
_MOST_SALTED_KEYS = 200
_SALTS_PER_PARTITION = 8


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
    grows: bool = False,
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a dimension with few rows per key.

    A dimension within the session's broadcast threshold is broadcast. A larger one is shuffled,
    with hot keys salted to spread their fact rows across all partitions. Only the dimension rows for
    those keys are replicated. Either way, the result is the same as a plain join.

    Detecting hot keys takes an extra pass over the facts' key columns. Set ``costly`` if the facts are
    themselves the result of joins, to materialize them instead of computing them twice. Set ``grows`` if the
    dimension scales with the facts, to apply :func:`with_merge_join_hint` regardless of file size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of dimension rows")
    on = list(on)
    if not grows and looks_small(dimension):
        return facts.join(
            broadcast(dimension) if _plan_has_explode(facts) else dimension, on, how
        )
    facts_are_small = looks_small(facts)
    if (
        not grows
        and facts_are_small
        and how == "inner"
        and _plan_has_explode(dimension)
    ):
        return broadcast(facts).join(dimension, on)
    if grows or _plan_has_explode(facts) or _plan_has_explode(dimension):
        dimension = with_merge_join_hint(dimension)
    if facts_are_small:
        return facts.join(dimension, on, how)

    facts = materialize(facts) if costly else facts
    key_hash = xxhash64(*(col(name).cast("string") for name in on))
    hot_hashes = _hot_values(facts, key_hash)
    if not hot_hashes:
        return facts.join(dimension, on, how)

    is_hot = key_hash.isin(hot_hashes)
    num_salts = get_shuffle_partitions(facts) * _SALTS_PER_PARTITION
    # The salt must be deterministic across task retries, so derive it from IDs rather than a random value.
    id_columns = [quoted_col(name) for name, dtype in facts.dtypes if dtype == "bigint"]
    fact_salt = when(
        is_hot, pmod(F.hash(spark_partition_id(), *id_columns), lit(num_salts))
    ).otherwise(0)
    dimension_salts = explode(
        sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    )
    salt_column = unique_column_name("_salt", facts, dimension)
    return (
        facts.withColumn(salt_column, fact_salt)
        .join(
            dimension.withColumn(salt_column, dimension_salts), [*on, salt_column], how
        )
        .drop(salt_column)
    )


def with_merge_join_hint(rows: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, which can spill to disk and avoids loading the driver.

    Spark estimates table size from compressed files, so an auto-broadcast table can take hundreds of megabytes.
    """
    return rows.hint("merge")


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to ``keys`` ahead of a join that would drop the rest, if ``keys`` can be broadcast."""
    return (
        rows.join(keys.distinct(), keys.columns, "left_semi")
        if looks_small(keys)
        else rows
    )


def filter_new_keys(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``stored``. If ``rows`` is small, a large table is scanned but not shuffled."""
    existing_keys = stored.select(*keys)
    if not looks_small(existing_keys):
        existing_keys = prefilter(existing_keys, rows.select(*keys))
    return rows.join(existing_keys, list(keys), "left_anti")


def looks_small(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for the DataFrame is within the broadcast threshold.

    Exploded DataFrames never count as small, because Spark estimates their size from the pre-explode row count.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        not _plan_has_explode(rows)
        and int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _plan_has_explode(rows: DataFrame) -> bool:
    return "explode(" in rows._jdf.queryExecution().analyzed().toString()


def _hot_values(rows: DataFrame, value: Column) -> list[int]:
    """Return the values that would each fill at least half a shuffle partition, estimated from a sample.

    Sampling affects only partitioning, not the join result. A less skewed key that is not returned is joined
    unsalted, and adaptive query execution can still split its partition.
    """
    sampled = rows.sample(_SAMPLE_FRACTION, seed=0).select(value.alias("value"))
    top_counts = (
        sampled.rollup("value")
        .count()
        .orderBy(desc("count"))
        .limit(_MOST_SALTED_KEYS + 1)
    )
    counts = dict(top_counts.collect())
    min_count = max(
        _MIN_SAMPLED_ROWS, counts.pop(None, 0) / get_shuffle_partitions(rows) / 2
    )
    return [value for value, count in counts.items() if count >= min_count]
