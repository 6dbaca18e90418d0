"""Frequent itemset mining for products ordered together, with no limit on order size.

As in parallel FP-growth (Li et al., 2008), items are hashed into shards, and each shard mines the
itemsets whose least frequent item it owns. Baskets are sorted by ascending item frequency, so a shard
only needs the suffix starting at the first item it owns. Popular items sort last, so their suffixes are
short, mostly duplicates, and aggregated before the shuffle. Mining is iterative because MLlib's
recursive implementation overflows the stack on a basket of about 300 items.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tallyroad.operators.joins import lookup_join, get_shuffle_partitions
from tallyroad.operators.orders.ledger import filter_active_lines
from tallyroad.sources.scratch import materialize, materialize_with_aggregate

_ITEMS_PER_SHARD = 1_000_000


def find_frequent_itemsets(
    lines: DataFrame,
    min_orders: int = 5,
    min_share: Fraction = Fraction(5, 10_000),
    shards: int | None = None,
) -> DataFrame:
    """Return all sets of two or more items that appear in at least ``min_orders`` and ``min_share`` of orders.

    Infrequent items are pruned before building baskets. This does not affect the result and caps basket
    size at the number of frequent items. By default, ``shards`` scales with the data volume.
    """
    order_items = materialize(
        filter_active_lines(lines).select("order_id", "goods_id").dropna().distinct()
    )
    order_count = order_items.select("order_id").distinct().count()
    min_support = max(min_orders, math.ceil(order_count * min_share))
    frequent_items, total_occurrences = materialize_with_aggregate(
        order_items.groupBy("goods_id").count().where(col("count") >= min_support),
        F.sum("count"),
    )
    baskets = (
        lookup_join(order_items, frequent_items, ["goods_id"])
        .groupBy("order_id")
        .agg(
            sort_array(collect_list(struct("count", "goods_id")))["goods_id"].alias(
                "items"
            )
        )
    )
    shards = shards or max(
        get_shuffle_partitions(lines), (total_occurrences or 0) // _ITEMS_PER_SHARD
    )
    itemsets = _mine_itemsets(_build_basket_suffixes(baskets, shards), min_support)
    share = try_divide("support", lit(order_count)).alias("share")
    return itemsets.select(
        "goods_ids", size("goods_ids").alias("set_size"), "support", share
    )


def _build_basket_suffixes(baskets: DataFrame, shards: int) -> DataFrame:
    """Return distinct basket suffixes per ``shard``, with their ``count`` and an ``own`` mask of the shard's items."""

    def get_shard_id(item: Column) -> Column:
        return pmod(xxhash64(item), lit(shards))

    sharded_baskets = baskets.withColumn("shards", transform("items", get_shard_id))
    suffix = F.slice("items", array_position("shards", col("shard")), size("items"))
    suffixes = sharded_baskets.withColumn(
        "shard", explode(array_distinct("shards"))
    ).select("shard", suffix.alias("items"))
    suffix_counts = suffixes.where(size("items") > 1).groupBy("shard", "items").count()
    return suffix_counts.withColumn(
        "own", transform("items", lambda item: get_shard_id(item) == col("shard"))
    )


def _mine_itemsets(suffixes: DataFrame, min_support: int) -> DataFrame:
    """Mine itemsets depth-first, tracking each by the positions of its last item in the suffixes containing it."""
    schema = pa.schema({"goods_ids": pa.list_(pa.int64()), "support": pa.int64()})

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def mine_shard(shard: pa.Table) -> pa.Table:
        item_lists = shard["items"].combine_chunks()
        items = item_lists.flatten().to_numpy()
        lengths = item_lists.value_lengths().to_numpy()
        end_offsets = np.repeat(np.cumsum(lengths), lengths)
        weights = np.repeat(shard["count"].to_numpy(), lengths)

        def find_frequent_extensions(
            prefix: list[int], positions: np.ndarray
        ) -> list[tuple[list[int], int, np.ndarray]]:
            positions = positions[np.argsort(items[positions])]
            unique_items, starts, counts = np.unique(
                items[positions], return_index=True, return_counts=True
            )
            support = np.add.reduceat(weights[positions], starts)
            return [
                (
                    [*prefix, int(unique_items[i])],
                    int(support[i]),
                    positions[starts[i] :][: counts[i]].copy(),
                )
                for i in np.flatnonzero(support >= min_support)
            ]

        owned_mask = (
            shard["own"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        stack = find_frequent_extensions([], np.flatnonzero(owned_mask))
        results = []
        while stack:
            itemset, support, positions = stack.pop()
            if len(itemset) > 1:
                results.append({"goods_ids": sorted(itemset), "support": support})
            remaining = end_offsets[positions] - positions - 1
            stack += find_frequent_extensions(
                itemset,
                np.repeat(end_offsets[positions] - np.cumsum(remaining), remaining)
                + np.arange(remaining.sum()),
            )
        return pa.Table.from_pylist(results, schema)

    return suffixes.groupBy("shard").applyInArrow(
        mine_shard, "goods_ids array<bigint>, support bigint"
    )
