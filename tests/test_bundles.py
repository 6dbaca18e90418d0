"""Test that frequent itemset mining is exact regardless of shard count and order size."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyroad.operators.orders.bundles import find_frequent_itemsets
from tests.support import to_multiset, get_physical_plan, table


@pytest.mark.parametrize("shards", [1, 3, 50])
def test_frequent_itemsets_equal_brute_force(spark, shards):
    rng = random.Random(5)
    sizes = [9, 9, 9, *rng.choices([1, 2, 3, 4, 4], k=57)]
    baskets = [sorted(rng.sample(range(10), size)) for size in sizes]
    lines = [
        {"order_id": n, "goods_id": item, "order_qty": 1}
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    support = Counter(
        itemset
        for basket in baskets
        for size in range(2, 10)
        for itemset in combinations(basket, size)
    )
    expected = [
        (itemset, len(itemset), n, n / 60) for itemset, n in support.items() if n >= 6
    ]
    assert {size for _, size, _, _ in expected} == {2, 3}
    itemsets_df = find_frequent_itemsets(
        table(spark, "order_line", lines * 2), min_orders=6, shards=shards
    )
    assert to_multiset(itemsets_df) == to_multiset(expected)


@pytest.mark.parametrize(("articles", "long_orders"), [(3000, 1), (400, 3), (2000, 4)])
def test_orders_with_many_frequent_items_count_toward_support(
    spark, articles, long_orders
):
    goods_id_expr = f"id % {articles} AS goods_id"
    pair_orders_df = spark.range(articles * (5 - long_orders)).selectExpr(
        "id div 2 AS order_id", goods_id_expr
    )
    large_orders_df = spark.range(articles * long_orders).selectExpr(
        f"-1 - id div {articles} AS order_id", goods_id_expr
    )
    lines_df = pair_orders_df.union(large_orders_df).selectExpr(
        "*", "1 AS order_qty", "0 AS cancel_qty"
    )
    assert to_multiset(
        find_frequent_itemsets(lines_df), "goods_ids", "support"
    ) == to_multiset(((n, n + 1), 5) for n in range(0, articles, 2))


def test_many_large_orders_are_mined_without_self_join(spark):
    # Items are points on a 149 x 149 grid and orders are lines through it, so two items share at most one order.
    lines_df = spark.range(6 * 149 * 149).selectExpr(
        "id div 149 AS order_id",
        "id % 149 * 149 + (id div 149 + id div (149 * 149) * id) % 149 AS goods_id",
    )
    frequent_pair_df = spark.range(8).selectExpr(
        "-1 - id div 2 AS order_id", "id % 2 * 149 AS goods_id"
    )
    itemsets_df = find_frequent_itemsets(
        lines_df.union(frequent_pair_df).selectExpr(
            "*", "1 AS order_qty", "0 AS cancel_qty"
        )
    )
    assert get_physical_plan(itemsets_df).count("Join") == 1
    assert to_multiset(itemsets_df, "goods_ids", "support") == {((0, 149), 5): 1}
