"""Check the core jobs' plans for predicate pushdown, column pruning, JVM-only execution and minimal shuffles."""

import re

import pytest
from tallyroad.operators import joins
from tallyroad.operators.address import repair, replies, reports, typed
from tallyroad.operators.address.gazetteer import match_buildings
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.orders.ledger import Orders, order_ledger
from tallyroad.operators.policy import count_policy_paths
from tallyroad.operators.usage import monthly
from tallyroad.sources.inputs import Inputs
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Inputs(session, odd_dir)


def get_table_scan(df, table_name):
    (scan,) = (
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table_name}.parquet" in line
    )
    return scan


def test_employee_filter_is_pushed_down(tables):
    scan = get_table_scan(
        monthly.usage_counts(tables.usage_history, "test"), "usage_history"
    )
    assert "EqualTo(employee_cd,test)" in scan and "member_price" not in scan


def test_ledger_scans_each_order_table_once(tables):
    ledger_df = order_ledger(Orders.of(tables), tables.discount_setup, tables.employee)
    assert "EqualTo(discount_type,GOODS_DISCOUNT_TP.EMPLOYEE)" in get_table_scan(
        ledger_df, "line_discount"
    )
    assert "claim_id" not in get_table_scan(ledger_df, "claim_line")
    assert "IsNotNull(employee_cd)" in get_table_scan(ledger_df, "order_header")
    assert "goods_name" not in get_table_scan(
        ledger_df.select("total_price"), "order_line"
    )


def test_superseded_responses_are_dropped_before_shuffle_and_parsing(tables):
    plan = get_physical_plan(replies.get_lookup_outcomes(tables.lookup_response))
    before_shuffle = plan[plan.index("Exchange") :]
    assert plan.count("Exchange") == 1
    assert "Partial" in before_shuffle and "from_json" not in before_shuffle


def test_normalization_avoids_shuffle_and_reads_both_delivery_columns_in_one_scan(
    tables,
):
    eligible_df = typed.get_all_eligible_addresses(
        tables.address_book, tables.delivery_address
    )
    assert "Exchange" not in get_physical_plan(eligible_df)
    assert "street_addr" in get_table_scan(eligible_df, "delivery_address")


def test_addresses_are_aggregated_by_key_before_gazetteer_join(tables):
    eligible_df = typed.get_all_eligible_addresses(
        tables.address_book, tables.delivery_address
    )
    plan = get_physical_plan(repair.find_unmatched_roads(eligible_df, tables.gazetteer))
    assert plan.index("Join") < plan.index("partial_count")


def test_large_joins_avoid_broadcasts_cartesian_products_and_python_udfs(
    large_spark, odd_dir
):
    tables = Inputs(large_spark, odd_dir)
    totals_df = monthly.aggregate_monthly_usage(tables.usage_history)
    for df in (
        monthly.group_usage(
            monthly.attribute_usage(
                totals_df, tables.employee, count_policy_paths(tables.discount_setup)
            )
        ),
        order_ledger(Orders.of(tables), tables.discount_setup, tables.employee),
        match_buildings(
            typed.select_preferred_delivery_addresses(tables.delivery_address),
            tables.gazetteer,
        ),
        replies.get_lookup_outcomes(tables.lookup_response),
    ):
        assert not re.search(
            "Broadcast|CartesianProduct|Python|SinglePartition", get_physical_plan(df)
        )


def test_cutoff_month_and_address_flag_filters_are_pushed_down(tables):
    recent_df = monthly.aggregate_monthly_usage_since(tables.usage_history, "2021-05")
    assert "GreaterThanOrEqual(used_at,2021-05-01T00:00)" in get_table_scan(
        recent_df, "usage_history"
    )
    eligible_df = typed.get_all_eligible_addresses(
        tables.address_book, tables.delivery_address
    )
    assert "EqualTo(in_use,Y)" in get_table_scan(eligible_df, "address_book")
    assert "EqualTo(addr_kind,0001)" in get_table_scan(eligible_df, "delivery_address")


def test_large_backlog_lookup_parses_only_matching_responses(large_spark, odd_dir):
    tables = Inputs(large_spark, odd_dir)
    backlog_df = typed.get_eligible_addresses(tables.address_book, typed.BOOK)
    plan = get_physical_plan(
        Lookup.from_replies(tables.lookup_response).resolve(backlog_df)
    )
    before_parsing = plan[plan.rindex("from_json") :]
    assert re.search(
        r"SortMergeJoin \[lookup_key.*WindowGroupLimit.*Partial.*in_use",
        before_parsing,
        re.DOTALL,
    )
    assert before_parsing.count("Exchange") == 2


def test_prefilter_deduplicates_keys_before_broadcast(spark):
    filtered_df = joins.prefilter(
        spark.range(10_000_000), spark.range(50_000).selectExpr("id div 50000 AS id")
    )
    assert len(filtered_df.collect()) == 1
    plan = spark._jvm.PythonSQLUtils.explainString(
        filtered_df._jdf.queryExecution(), "formatted"
    )
    assert re.search(r"BroadcastQueryStage .*rowCount=1\)", plan)


def test_exploded_dataframe_is_not_estimated_as_small(spark):
    assert not joins.looks_small(
        spark.range(1000).selectExpr("explode(sequence(id, id + 1000000))")
    )


@pytest.mark.parametrize("report", [reports.lookup_volume, reports.hot_keys])
def test_sketches_use_two_stage_aggregation(tables, report):
    plan = get_physical_plan(
        report(
            typed.get_all_eligible_addresses(
                tables.address_book, tables.delivery_address
            )
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(merge_group.*\n.*partial_(theta_sketch_agg|approx_top_k)",
        plan,
    )


def test_large_ledger_shuffles_lines_once_without_sampling_order_keys(
    large_spark, odd_dir, monkeypatch
):
    # Treat only the discount setup and employee tables as small.
    monkeypatch.setattr(joins, "looks_small", lambda df: "order_id" not in df.columns)
    monkeypatch.setattr(joins, "_hot_values", None)
    tables = Inputs(large_spark, odd_dir)
    plan = get_physical_plan(
        order_ledger(Orders.of(tables), tables.discount_setup, tables.employee)
    )
    line_shuffle_pattern = r"Exchange hashpartitioning\(order_id\S+, line_id"
    assert re.search(
        line_shuffle_pattern + r".*\n.*Filter.*\n.*FileScan.*goods_name", plan
    )
    assert len(re.findall(line_shuffle_pattern, plan)) == 3
