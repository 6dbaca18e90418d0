"""Reports on address standardization match rates and lookup volume."""

import math
from itertools import combinations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from tallyroad.operators.address.replies import (
    ERROR,
    MATCHED,
    NO_EXACT_MATCH,
    NO_RESULT,
    NOT_REQUESTED,
)
from tallyroad.operators.address.typed import (
    BOOK,
    DELIVERY,
    STREET,
    count_addresses_per_key,
)

_OUTCOME_COUNT_COLUMNS = {
    MATCHED: "matched",
    NO_RESULT: "no_result",
    NO_EXACT_MATCH: "no_exact_match",
    ERROR: "errors",
    NOT_REQUESTED: "unasked",
}
_NUM_MERGE_GROUPS = 256


def _group_by_partition_bucket(df: DataFrame) -> GroupedData:
    """Group partitions into a fixed number of buckets so that no single task merges every partition's sketch."""
    return df.withColumn(
        "merge_group", spark_partition_id() % _NUM_MERGE_GROUPS
    ).groupBy("merge_group")


def _with_outcome(key_counts: DataFrame, outcomes: DataFrame) -> DataFrame:
    return key_counts.join(
        outcomes.select("lookup_key", "outcome"), "lookup_key", "left"
    ).fillna({"outcome": NOT_REQUESTED})


def compute_match_rates(addresses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute outcome counts and match rate per source and input province. Misspelled provinces have a zero rate."""
    with_outcomes = _with_outcome(
        count_addresses_per_key(addresses, "source", "province"), outcomes
    )
    outcome_counts = (
        F.sum(when(col("outcome") == outcome, col("addresses")).otherwise(0)).alias(
            name
        )
        for outcome, name in _OUTCOME_COUNT_COLUMNS.items()
    )
    totals = with_outcomes.groupBy("source", "province").agg(
        F.sum("addresses").alias("addresses"), *outcome_counts
    )
    return totals.withColumn("match_rate", col("matched") / col("addresses"))


def top_missed_keys(
    addresses: DataFrame, outcomes: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the unresolved keys that affect the most addresses, to prioritize manual repair."""
    key_counts = addresses.groupBy("lookup_key").agg(
        count(lit(1)).alias("addresses"), count_distinct("addr").alias("spellings")
    )
    unresolved = _with_outcome(key_counts, outcomes).where(col("outcome") != MATCHED)
    order = [desc("addresses"), "lookup_key"]
    # The unpartitioned window runs after the limit, so only the top rows are moved to a single partition.
    rank = row_number().over(Window.orderBy(*order)).alias("place")
    return (
        unresolved.orderBy(*order)
        .limit(limit)
        .select("lookup_key", rank, "outcome", "addresses", "spellings")
    )


def hot_keys(addresses: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the keys that account for at least ``share`` of all addresses, using fixed-size top-k sketches.

    A hot key reaches that share in at least one partition bucket, where a sketch of ``8 / share`` counters
    is guaranteed to retain it. A second pass counts these candidates exactly, grouping all other keys together
    for the total. The bucket count and sketch size therefore bound the data that is broadcast or collected.
    """
    keys = addresses.select("lookup_key")
    k = math.ceil(2 / share)
    top_k = call_function("approx_top_k", col("lookup_key"), lit(k), lit(4 * k))
    bucket_top_k = _group_by_partition_bucket(keys).agg(
        count(lit(1)).alias("rows"), top_k.alias("leaders")
    )
    # The sketch never underestimates.
    frequent_items = bucket_top_k.select("rows", inline("leaders")).where(
        col("count") / col("rows") >= share
    )
    candidates = frequent_items.select(col("item").alias("suspect")).distinct()
    flagged = keys.join(
        broadcast(candidates), col("lookup_key") == col("suspect"), "left"
    )
    key_counts = count_addresses_per_key(
        flagged.select(col("suspect").alias("lookup_key"))
    )
    return (
        key_counts.agg(
            F.sum("addresses").alias("total"),
            collect_list(struct(*key_counts.columns)).alias("keys"),
        )
        .select("total", inline("keys"))
        .where(
            col("lookup_key").isNotNull() & (col("addresses") / col("total") >= share)
        )
        .drop("total")
    )


def lookup_volume(addresses: DataFrame, lg_entries: int = 16) -> DataFrame:
    """Estimate distinct key counts per source, and for the union and intersection of each pair of sources.

    ``keys_both`` is the number of calls that a shared cache would save. A single pass builds a theta
    sketch per source, merged in two stages; with the default size the standard error is 0.4%.
    """
    source_names = [source.name for source in (BOOK, DELIVERY, STREET)]
    partial_sketches = _group_by_partition_bucket(addresses).agg(
        *(
            theta_sketch_agg(
                when(col("source") == name, col("lookup_key")), lg_entries
            ).alias(name)
            for name in source_names
        )
    )
    sketches = partial_sketches.agg(
        *(theta_union_agg(name, lg_entries).alias(name) for name in source_names)
    )
    overlaps = (
        struct(
            lit(a).alias("source_a"),
            lit(b).alias("source_b"),
            theta_sketch_estimate(a).alias("keys_a"),
            theta_sketch_estimate(b).alias("keys_b"),
            theta_sketch_estimate(theta_union(a, b, lg_entries)).alias("keys_either"),
            theta_sketch_estimate(theta_intersection(a, b)).alias("keys_both"),
        )
        for a, b in combinations(source_names, 2)
    )
    return sketches.select(inline(array(*overlaps)))
