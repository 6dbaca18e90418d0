"""Tests for the order ledger, its derived tables and stock corrections."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import monotonically_increasing_id
from tallyroad.jobs import stock
from tallyroad.operators.orders import audit, ledger
from tallyroad.operators.orders.ledger import STAFF_DISCOUNT, Orders
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.schemas import create_small_dataframe
from tests.support import SIMPLE_SETUP, to_multiset, table


def make_orders(spark, *lines):
    """Build one employee order from (ordered qty, cancelled qty, discount, paid amount, claim amounts) tuples."""
    numbered = list(enumerate(lines, start=1))
    return Orders(
        table(spark, "order_header", [(1, "A", "E1", "2021-01-01")]),
        table(
            spark,
            "order_line",
            [(n, 1, n, 500, "tofu", line[0], line[1], line[3]) for n, line in numbered],
        ),
        table(
            spark,
            "line_discount",
            [(n, 1, STAFF_DISCOUNT, 1, 11, line[2]) for n, line in numbered],
        ),
        table(
            spark,
            "claim_line",
            [
                (1, 1, n, amount, "2021-02-01")
                for n, line in numbered
                for amount in line[4]
            ],
        ),
    )


@pytest.fixture(scope="module")
def dimensions(spark):
    return table(spark, "discount_setup", SIMPLE_SETUP), table(
        spark, "employee", [("E1", "L1", [("010", "A")])]
    )


def test_unit_prices_and_net_amounts(spark, dimensions):
    orders = make_orders(
        spark,
        (3, None, 1000, 2000, []),
        (4, 1, 400, 3600, [500, 400]),
        (32, 0, 1, 100, [150]),
        (32, 0, -1, None, [None]),
        (0, -1, 10, 10, []),
        (2, 2, 10, 10, []),
    )
    ledger_df = ledger.order_ledger(orders, *dimensions)
    assert to_multiset(
        ledger_df, "qty", "member_price", "member_sell_price", "total_price"
    ) == to_multiset(
        [
            (3, Decimal("333.3333"), Decimal("666.6667"), 2000),
            (3, 100, 900, 2700),
            (32, Decimal("0.0313"), Decimal("3.125"), -50),
            (32, Decimal("-0.0313"), None, None),
            (1, None, None, 10),
        ]
    )


def test_update_segments_uses_one_register_entry_and_preserves_unmatched_rows(spark):
    employee_df = table(
        spark,
        "employee",
        [("E1", "L1", [("1", "Z"), ("2", None), (None, "Z")]), ("E2", "L1", [])],
    )
    schema = dict.fromkeys(("employee_cd", "segment1", "segment2"), "string")
    df = create_small_dataframe(
        spark, [(code, "old", "old") for code in ("E1", "E1", "E2", "E3", None)], schema
    )
    assert to_multiset(ledger.update_segments(df, employee_df)) == to_multiset(
        [
            ("E1", "2", None),
            ("E1", "2", None),
            *((code, "old", "old") for code in ("E2", "E3", None)),
        ]
    )


def test_each_employee_discount_is_either_in_ledger_or_excluded(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    tagged_df = inputs.line_discount.withColumn(
        "discount_price", monotonically_increasing_id().cast("decimal(18,4)")
    )
    orders = replace(Orders.of(inputs), discounts=tagged_df)
    included_df = (
        ledger.build_ledger_entries(orders, inputs.discount_setup)
        .select("discount_price")
        .distinct()
    )
    excluded_df = audit.find_ledger_exclusions(orders, inputs.discount_setup)
    assert to_multiset(included_df) + to_multiset(
        excluded_df, "discount_price"
    ) == to_multiset(ledger.filter_employee_discounts(tagged_df), "discount_price")


def test_lot_correction_is_atomic_idempotent_and_preserves_other_partitions(
    spark, store, stop_at_commit
):
    other_rows = [
        ("7", "20210405", "A"),
        ("7", "20210506", "A"),
        ("7 ", "20210505", "A"),
        ("7", None, "A"),
    ]
    rows = [("7", "20210505", "A"), ("7", "20210505", None), *other_rows]
    stock.import_stock(table(spark, "stock_lot", rows), store)
    unaffected_dirs = store.snapshot().folders(
        stock.STOCK_LOTS, lambda month: month != "202105"
    )
    with stop_at_commit():
        stock.correct_lot(store, "7", "20210505", "B")
    assert to_multiset(store.read(stock.STOCK_LOTS)) == to_multiset(rows)
    for _ in range(2):
        stock.correct_lot(store, "7", "20210505", "B")
        assert to_multiset(store.read(stock.STOCK_LOTS)) == to_multiset(
            [("7", "20210505", "B")] * 2 + other_rows
        )
    assert set(unaffected_dirs) < set(store.snapshot().folders(stock.STOCK_LOTS))
