"""Test that the generic operators match brute-force results and handle a hot key with a third of all rows."""

import random
import re
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, collect_list, lit, spark_partition_id

from tallyroad.operators import ordered, rows
from tallyroad.operators.components import connected_components
from tallyroad.operators.joins import lookup_join, filter_new_keys
from tallyroad.operators.ranking import top_per_group
from tallyroad.operators.similarity import find_most_similar
from tallyroad.sources.schemas import create_small_dataframe
from tests.support import to_multiset, get_physical_plan


def make_skewed_df(spark, hot_key="0", size=60_000):
    return spark.range(size, numPartitions=2).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 1000 + 1) AS key"
    )


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_unsalted_join(large_spark, how):
    fact_df = make_skewed_df(large_spark, size=9000)
    dim_df = large_spark.range(1200).selectExpr(
        "CAST(id % 600 AS INT) AS key", "id AS value"
    )
    joined_df = lookup_join(fact_df, dim_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(fact_df.join(dim_df, "key", how))


def test_salting_preserves_columns_with_conflicting_or_dotted_names(large_spark):
    fact_df = make_skewed_df(large_spark, size=9000).selectExpr(
        "key", "id AS _SALT", "id AS `a.b`"
    )
    joined_df = lookup_join(fact_df, large_spark.range(1200).toDF("key"), ["key"])
    assert "_salt_" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(fact_df)


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salted_join_reduces_partition_skew(large_spark, hot):
    fact_df = make_skewed_df(large_spark, hot)
    dim_df = large_spark.range(2000).selectExpr("id AS key", "id AS value")
    assert get_max_partition_share(fact_df.join(dim_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_share(lookup_join(fact_df, dim_df, ["key"], "left")) < 1 / 5
    )


def test_dimension_is_broadcast_only_within_threshold(spark):
    fact_df = make_skewed_df(spark, size=2_000_000)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(fact_df, spark.range(10).toDF("key"), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(fact_df, spark.range(10**9).toDF("key"), ["key"])
    )


def test_filter_new_keys_uses_broadcast_semi_join_for_small_input(spark):
    new_keys_df = filter_new_keys(spark.range(-2, 2), spark.range(5_000_000), ["id"])
    assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(new_keys_df))
    assert to_multiset(new_keys_df) == to_multiset([(-2,), (-1,)])


def test_top_per_group_discards_rows_before_shuffle(spark):
    plan = get_physical_plan(top_per_group(make_skewed_df(spark), ["key"], ["id"], 3))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_hot_key_is_split_across_balanced_range_slices(large_spark):
    sliced_df = ordered.assign_range_slices(
        make_skewed_df(large_spark), ["key"], ["id"]
    )
    assert max(to_multiset(sliced_df, ordered.SLICE_COL).values()) < 60_000 / 5


def test_running_aggregates_across_slices_equal_brute_force(large_spark):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot", "hot", "hot", "a", "b", None]),
            position,
            rng.randint(-9, 9),
        )
        for position in range(400)
    ]
    result_df = ordered.with_running_aggregates(
        create_small_dataframe(
            large_spark, data, {"key": "string", "at": "int", "value": "int"}
        ),
        ["key"],
        ["at"],
        total=ordered.running_sum(col("value")),
        highest_before=ordered.running_max(col("value"), own_row=False),
        lowest_ahead=ordered.running_min(col("value"), ahead=True),
    )
    expected = []
    for _, group in groupby(
        sorted(data, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [value for _, _, value in group]
        for n, (row, total) in enumerate(zip(group, accumulate(values))):
            expected.append(
                (*row, total, max(values[:n], default=None), min(values[n:]))
            )
    assert to_multiset(result_df) == to_multiset(expected)


def test_global_row_numbers(large_spark):
    numbered_df = ordered.with_running_aggregates(
        large_spark.range(1000), [], ["id"], number=ordered.running_sum(lit(1))
    )
    assert to_multiset(numbered_df) == to_multiset((n, n + 1) for n in range(1000))


def test_as_of_join_equals_brute_force(large_spark):
    rng = random.Random(2)
    left_rows = [(n, rng.choice("aaabc"), rng.randrange(40)) for n in range(300)]
    right_rows = [
        ("a", 7, "x"),
        ("a", 8, "y"),
        ("a", 33, None),
        ("b", 20, "z"),
        ("d", 1, "w"),
    ]
    joined_df = ordered.as_of_join(
        create_small_dataframe(
            large_spark, left_rows, {"id": "int", "key": "string", "at": "int"}
        ),
        create_small_dataframe(
            large_spark, right_rows, {"key": "string", "at": "int", "name": "string"}
        ),
        ["key"],
        position="at",
        probe_id="id",
    )
    expected = [
        (
            *(n, key, position),
            max(
                (row[1:] for row in right_rows if row[0] == key and row[1] <= position),
                default=None,
            ),
            min(
                (row[1:] for row in right_rows if row[0] == key and row[1] >= position),
                default=None,
            ),
        )
        for n, key, position in left_rows
    ]
    assert to_multiset(joined_df) == to_multiset(expected)


def test_connected_components_of_chain_star_and_pair_in_small_chunks(spark):
    chain = random.Random(3).sample(range(300), 300)
    leaves = range(1001, 1200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in leaves),
        (-1, -2),
        (-2, -1),
        (-3, -3),
        (-4, None),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, {"a": "bigint", "b": "bigint"}),
        links_per_chunk=60,
    )
    components = {
        frozenset(nodes)
        for _, nodes in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }
    assert components == {
        frozenset(chain),
        frozenset([1000, *leaves]),
        frozenset([-1, -2]),
    }
    assert components_df.count() == 502


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_most_similar_equals_brute_force(large_spark, threshold):
    rng = random.Random(4)

    def generate_texts(count):
        return {
            "".join(rng.choices("가나다라🎁1 ", k=rng.randrange(11)))
            for _ in range(count)
        }

    def jaccard_similarity(a, b):
        a, b = (
            set(zip(text, text[1:]))
            for text in (a.replace(" ", ""), b.replace(" ", ""))
        )
        return len(a & b) / len(a | b) if a and b else 0

    targets = generate_texts(400)
    probes = generate_texts(200) | {target + "가" for target in targets}
    matches = find_most_similar(
        *(
            create_small_dataframe(
                large_spark, [(text,) for text in texts], {"text": "string"}
            )
            for texts in (probes, targets)
        ),
        threshold,
    ).collect()
    best_scores = {
        probe: max(jaccard_similarity(probe, target) for target in targets)
        for probe in probes
    }
    assert to_multiset((row.probe, row.similarity) for row in matches) == to_multiset(
        p for p in best_scores.items() if p[1] >= threshold
    )
    assert all(
        row.similarity == jaccard_similarity(row.probe, row.target) for row in matches
    )


def test_upsert(spark):
    target_df = create_small_dataframe(
        spark,
        [(1, "a", 10), (2, None, 20), (3, "c", 30), (4, "d", 40)],
        {"id": "int", "v": "string", "rank": "int"},
    )
    source_df = create_small_dataframe(
        spark,
        [(1, None), (2, None), (3, "no"), (5, "no")],
        {"id": "int", "v": "string"},
    )
    merged_df = rows.upsert(
        target_df, source_df, ["id"], ["v"], may_update=~col("v").eqNullSafe("no")
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            (1, None, 10, "updated"),
            (2, None, 20, "kept"),
            (3, "c", 30, "kept"),
            (4, "d", 40, "kept"),
            (5, "no", None, "inserted"),
        ]
    )


def test_diff_multisets_counts_added_and_removed_rows(spark):
    old_df = create_small_dataframe(
        spark, [(1,), (1,), (1,), (2,), (None,)], {"v": "int"}
    )
    new_df = create_small_dataframe(spark, [(1,), (2,), (None,), (None,)], {"v": "int"})
    assert to_multiset(rows.diff_multisets(old_df, new_df, ["v"])) == to_multiset(
        [(1, "remove", 2), (None, "add", 1)]
    )


def test_bound_parameters_prevent_sql_injection(spark):
    payload = "x' OR '1'='1"
    codes_df = create_small_dataframe(
        spark, [(payload,), ("x",), ("{x}",)], {"code": "string"}
    )
    assert to_multiset(rows.filter_by_key(codes_df, {"code": payload})) == {
        (payload,): 1
    }
    assert to_multiset(
        rows.filter_with_params(codes_df, "code = :code", {"code": payload})
    ) == {(payload,): 1}
    assert to_multiset(
        rows.filter_with_params(codes_df, "code IN (?, '{x}')", ["x"])
    ) == to_multiset([("x",), ("{x}",)])
