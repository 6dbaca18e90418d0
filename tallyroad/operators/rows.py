"""Row-level filter, update, upsert and diff operations that return new DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyroad.functions.dates import timestamp_ntz_literal


def _equality_predicate(values: Mapping[str, object]) -> Column:
    if not values:
        raise ValueError("name at least one column to compare")
    return reduce(and_, (col(name) == lit(value) for name, value in values.items()))


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name``, which must be lowercase, until it collides with no column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Catalyst duplicates expressions when it pushes filters below a projection, including the null
    filters inferred from joins. Emitting the columns from a generator prevents this pushdown.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def filter_by_key(df: DataFrame, keys: Mapping[str, object]) -> DataFrame:
    """Return rows matching ``keys``. Values are bound as literals, allowing predicate pushdown."""
    return df.where(_equality_predicate(keys))


def filter_with_params(
    df: DataFrame, condition: str, params: dict[str, object] | list[object]
) -> DataFrame:
    """Filter by a SQL condition, binding its ``:name`` or ``?`` placeholders to ``params``."""
    escaped_condition = condition.replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(
        "SELECT * FROM {rows} WHERE " + escaped_condition, params, rows=df
    )


def filter_before(df: DataFrame, column: str, cutoff: datetime | None) -> DataFrame:
    """Return rows dated strictly before ``cutoff``, or all rows if it is ``None``."""
    return (
        df if cutoff is None else df.where(col(column) < timestamp_ntz_literal(cutoff))
    )


def update_rows(
    df: DataFrame, keys: Mapping[str, object], updates: Mapping[str, object]
) -> DataFrame:
    """Set columns to constants in rows matching ``keys``, leaving everything else unchanged."""
    is_match = _equality_predicate(keys)
    return df.withColumns(
        {
            name: when(is_match, lit(value)).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    may_update: Column | None = None,
) -> DataFrame:
    """Upsert source rows into the target on a unique key, recording each row's outcome in ``action``.

    New keys are ``inserted``. Existing keys are ``updated`` if any of ``compare_cols`` differs and the
    source row satisfies ``may_update``. All other rows are ``kept``. Columns missing from the source
    keep their target values.
    """
    value_cols = [name for name in target_df.columns if name not in (*keys, "action")]
    source_cols = [name for name in value_cols if name in source_df.columns]
    update_condition = lit(True) if may_update is None else may_update
    joined = target_df.select(*keys, struct(*value_cols).alias("old")).join(
        source_df.select(
            *keys, struct(*source_cols).alias("new"), update_condition.alias("allowed")
        ),
        list(keys),
        "full",
    )
    old, new = col("old"), col("new")
    is_unchanged = reduce(
        and_, (old[name].eqNullSafe(new[name]) for name in compare_cols)
    )
    action = (
        when(old.isNull(), "inserted")
        .when(col("allowed") & ~is_unchanged, "updated")
        .otherwise("kept")
    )

    def merge_column(name: str) -> Column:
        if name not in source_cols:
            return old[name]
        return when(col("action") == "kept", old[name]).otherwise(new[name])

    return joined.withColumn("action", action).select(
        *keys, *(merge_column(name).alias(name) for name in value_cols), "action"
    )


def diff_multisets(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return how many ``copies`` of each row to ``add`` to or ``remove`` from ``old_df`` to get ``new_df``."""
    signed_rows = new_df.select(*columns, lit(1).alias("sign")).unionByName(
        old_df.select(*columns, lit(-1).alias("sign"))
    )
    net_counts = (
        signed_rows.groupBy(*columns)
        .agg(F.sum("sign").alias("net"))
        .where(col("net") != 0)
    )
    change_type = when(col("net") > 0, "add").otherwise("remove")
    return net_counts.select(
        *columns, change_type.alias("change"), F.abs("net").alias("copies")
    )
