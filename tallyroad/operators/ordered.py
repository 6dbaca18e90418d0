"""Running totals, row numbers and as-of joins that scale to skewed groups.

A standard window sends an entire group to one task. Here rows are range-partitioned into evenly
sized slices, so a large group spans many slices. Each slice is aggregated independently, then combined
with the contributions of the other slices from a small table of the groups that span slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tallyroad.functions.money import add_known
from tallyroad.sources.scratch import materialize

SLICE_COL = "_slice"
_PIECE_COL = "_piece"
_GLOBAL_GROUP_COL = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the preceding rows of a group, or the following rows if ``ahead``."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    ahead: bool = False
    own_row: bool = True

    def over(
        self, value: Column, keys: Sequence[str], order: Sequence[str], own_row: bool
    ) -> Column:
        """Return the aggregate as a window expression, including the current row if ``own_row``."""
        direction = desc if self.ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
        )


def running_sum(value: Column, **frame_options: bool) -> RunningAggregate:
    """Define a running sum. Summing ones gives a row number."""
    return RunningAggregate(F.sum, add_known, value, **frame_options)


def running_max(value: Column, **frame_options: bool) -> RunningAggregate:
    """Define a running maximum. For a struct that starts with the sort key, this is the latest value."""
    return RunningAggregate(F.max, greatest, value, **frame_options)


def running_min(value: Column, **frame_options: bool) -> RunningAggregate:
    """Define a running minimum. With ``ahead`` and a struct that starts with the sort key, this is the next value."""
    return RunningAggregate(F.min, least, value, **frame_options)


def assign_range_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's range partition ID as ``_slice``. Rows must be unique on ``keys`` plus ``order``.

    Range boundaries are sampled, so the result is materialized to keep slices stable across reads.
    """
    return materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            SLICE_COL, spark_partition_id()
        )
    )


def with_sliced_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate to the output of :func:`assign_range_slices`, or a subset of it."""
    slice_key = struct(SLICE_COL, *keys).alias(_PIECE_COL)
    slice_totals = sliced_df.groupBy(SLICE_COL, *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover = slice_totals.select(
        slice_key,
        count(lit(1)).over(Window.partitionBy(*keys)).alias("_slices"),
        *(
            agg.over(col(name), keys, [SLICE_COL], own_row=False).alias(
                f"_carried_{name}"
            )
            for name, agg in aggregates.items()
        ),
    )
    # Only one group can span each boundary, so the broadcast has at most two rows per slice.
    boundary_carryover = broadcast(carryover.where(col("_slices") > 1))
    running_cols = [
        agg.combine(
            agg.over(agg.value, [SLICE_COL, *keys], order, agg.own_row),
            col(f"_carried_{name}"),
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        sliced_df.select("*", slice_key)
        .join(boundary_carryover, _PIECE_COL, "left")
        .select(*sliced_df.columns, *running_cols)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group, or over the whole table if there are no keys."""
    if not keys:
        rows = rows.withColumn(_GLOBAL_GROUP_COL, lit(0))
        keys = [_GLOBAL_GROUP_COL]
    return with_sliced_running_aggregates(
        assign_range_slices(rows, keys, order), keys, order, **aggregates
    ).drop(SLICE_COL, _GLOBAL_GROUP_COL)


def as_of_join(
    probe_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    position: str,
    probe_id: str,
    sides: Sequence[str] = ("before", "after"),
) -> DataFrame:
    """Join each probe row to its group's nearest reference rows at or ``before`` and at or ``after`` its position.

    Reference rows must be unique on keys and position. Each side becomes a struct of the matched row's
    position and other non-key columns, or null. Uses a union and an ordered scan to avoid a pairwise join.
    """
    reference_struct = struct(
        position,
        *(name for name in reference_df.columns if name not in (*keys, position)),
    )
    tiebreakers = {"before": -1, "after": 1}
    combined = probe_df.withColumn("_turn", lit(0)).unionByName(
        reference_df.select(
            *keys,
            position,
            reference_struct.alias("_mark"),
            explode(array(*(lit(tiebreakers[side]) for side in sides))).alias("_turn"),
        ),
        allowMissingColumns=True,
    )
    nearest_aggs = {
        "before": running_max(col("_mark")),
        "after": running_min(col("_mark"), ahead=True),
    }
    matched = with_running_aggregates(
        combined,
        keys,
        [position, "_turn", probe_id],
        **{side: nearest_aggs[side] for side in sides},
    )
    return matched.where(col("_turn") == 0).select(*probe_df.columns, *sides)
