"""Test that approximate results stay within error bounds on edge-case data and inputs exceeding sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from tallyroad.operators.address import reports
from tallyroad.operators.usage import sketches
from tallyroad.plans.address_replies import approx_lookup_volume
from tallyroad.plans.address_text import ELIGIBLE_ADDRESSES_SQL
from tallyroad.plans.rollup import DATED_USAGE_SQL
from tallyroad.plans.usage_reports import (
    approx_active_employees,
    approx_discount_quantiles,
)
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return (
        odd_dir
        if request.param == "odd"
        else f"{request.getfixturevalue('data_root')}/sf0.1"
    )


def test_active_employees(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT channel, use_month, count(*), count(DISTINCT employee_cd) FROM ({DATED_USAGE_SQL})
            WHERE employee_cd IS NOT NULL AND channel IS NOT NULL GROUP BY CUBE (channel, use_month)""",
    )
    estimated = {
        row[:3]: row.employees
        for row in approx_active_employees(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_discount_quantiles(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"""SELECT channel, use_month, list(amount ORDER BY amount)
            FROM ({DATED_USAGE_SQL}) WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row for row in approx_discount_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(groups)
    for channel, month, amounts in groups:
        row, rank_tolerance = estimated[channel, month], 0.002 * len(amounts) + 1
        assert row.row_count == len(amounts)
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_lookup_volume(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"SELECT source, list(lookup_key) FROM ({ELIGIBLE_ADDRESSES_SQL}) GROUP BY ALL",
    )
    keys_by_source = {source: set(keys) for source, keys in groups}
    rows = approx_lookup_volume(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [
        ("book", "delivery"),
        ("book", "street"),
        ("delivery", "street"),
    ]
    for row in rows:
        a = keys_by_source[row.source_a]
        b = keys_by_source[row.source_b]
        assert row[2:] == pytest.approx(
            (len(a), len(b), len(a | b), len(a & b)), rel=0.03, abs=2
        )


def test_lookup_volume_beyond_sketch_capacity_with_empty_source(spark):
    book_df = spark.range(400_000).selectExpr(
        "'book' AS source", "CAST(id AS STRING) AS lookup_key"
    )
    street_df = spark.range(300_000, 500_000).selectExpr(
        "'street' AS source", "CAST(id AS STRING) AS lookup_key"
    )
    estimates = [
        row[2:]
        for row in reports.lookup_volume(
            book_df.union(street_df).union(street_df)
        ).collect()
    ]
    exact = [
        (400_000, 0, 400_000, 0),
        (400_000, 200_000, 500_000, 100_000),
        (0, 200_000, 200_000, 0),
    ]
    assert estimates == [pytest.approx(row, rel=0.03) for row in exact]


def test_merged_sketches_do_not_double_count_employees(spark):
    usage_df = spark.range(600_000).selectExpr(
        "CAST(id % 200000 AS STRING) AS employee_cd",
        "CAST(id % 3 AS STRING) AS channel",
        "TIMESTAMP_NTZ'2021-05-02' AS used_at",
    )
    counts = sketches.active_employees(
        sketches.build_employee_sketches(usage_df)
    ).collect()
    assert [row.employees for row in counts] == pytest.approx([200_000] * 8, rel=0.05)


def test_hot_keys_are_detected_when_followed_by_many_distinct_keys(spark):
    key = (
        when(col("id") < 200, "hot")
        .when(col("id") < 299, "warm")
        .otherwise(col("id").cast("string"))
    )
    addresses_df = spark.range(100_000, numPartitions=3).select(key.alias("lookup_key"))
    assert to_multiset(reports.hot_keys(addresses_df)) == {("hot", 200): 1}
