"""Test that each named query returns exactly the same rows as its reference SQL, where one exists."""

import pytest

from tallyroad.plans import discover_queries, get_reference_sql
from tests.support import to_multiset, run_sql

QUERIES = discover_queries()

# These queries use different code paths on large tables: salted joins and groups split across multiple slices.
SIZE_DEPENDENT_QUERIES = (
    *(name for name in QUERIES if name.startswith(("standardize_", "stream_"))),
    "address_batch_run",
    "customer_address_history",
    "customer_households",
    "employee_order_ledger",
    "group_usage",
    "monthly_limit_breaches",
    "nearest_building_number",
    "pending_pages",
    "usage_outliers",
)
CASES = [
    (name, setting)
    for setting in ("odd", "sample")
    for name, query in QUERIES.items()
    if get_reference_sql(query)
]
CASES += [(name, "large") for name in SIZE_DEPENDENT_QUERIES]


@pytest.mark.parametrize(("name", "setting"), CASES)
def test_query_matches_sql(query_result, name, setting):
    data_dir, columns, rows = query_result
    expected_columns, expected_rows = run_sql(
        data_dir, get_reference_sql(QUERIES[name])
    )
    assert columns == expected_columns
    assert expected_rows, "the tables give this query nothing to do"
    assert to_multiset(rows) == to_multiset(expected_rows)


@pytest.mark.parametrize(("name", "setting"), [(name, "empty") for name in QUERIES])
def test_query_runs_on_empty_tables(query_result, name, setting):
    data_dir, _, rows = query_result
    if sql := get_reference_sql(QUERIES[name]):
        assert to_multiset(rows) == to_multiset(run_sql(data_dir, sql)[1])
