"""Tests for incremental address standardization: stored results, pending rows and crash recovery."""

import logging
from dataclasses import replace

import pytest

from tallyroad.jobs import addresses
from tallyroad.jobs.addresses import BOOK_RESULTS, DELIVERY_RESULTS
from tallyroad.operators.address import typed
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.address.typed import BOOK
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store
from tests.support import to_multiset, candidate, make_reply_body, table

HIT, MISS, BROKEN, UNASKED = (f"서울 중구 가람로 {number}" for number in (1, 2, 3, 4))
LOT_ADDRESS = "서울 중구 가람동 1"


def answers(spark, *bodies):
    responses = [
        (n, f"서울특별시 가람로 {n}", body, "2021-01-01")
        for n, body in enumerate(bodies, start=1)
    ]
    return Lookup.from_replies(table(spark, "lookup_response", responses))


@pytest.fixture(scope="module")
def lookup(spark):
    return answers(
        spark, make_reply_body([candidate("1")]), make_reply_body([], "0"), None
    )


@pytest.fixture(scope="module")
def later_lookup(spark):
    return answers(
        spark,
        make_reply_body([], "0"),
        make_reply_body([candidate("2", code="B2")]),
        make_reply_body([candidate("3", code="B3")]),
    )


def book(spark, *texts):
    return table(
        spark,
        "address_book",
        [(n, text, "Y", "2021-01-01") for n, text in enumerate(texts, start=1)],
    )


def delivery(spark, *address_pairs):
    rows = [
        ("C", n, "0001", *texts, "2021-01-01")
        for n, texts in enumerate(address_pairs, start=1)
    ]
    return table(spark, "delivery_address", rows)


def test_hits_and_misses_are_stored_and_failures_stay_pending(
    spark, store, lookup, later_lookup, caplog
):
    with caplog.at_level(logging.INFO, "tallyroad"):
        report = addresses.standardize(
            book(spark, HIT, MISS, BROKEN, UNASKED, LOT_ADDRESS, None),
            BOOK,
            lookup,
            store,
        )
    assert report == addresses.RunReport(
        1, "book", pending=4, pages=1, matched=1, missed=1, failed=2, stored=2
    )
    assert "4 addresses are pending" in caplog.text
    assert to_multiset(
        store.read(addresses.get_failures_table(BOOK)), "address_id", "outcome"
    ) == to_multiset([(3, "error"), (4, "unasked")])

    edited_df = book(spark, MISS, MISS, BROKEN, UNASKED)
    assert (
        addresses.standardize(edited_df, BOOK, later_lookup, store, run_no=2).pending
        == 2
    )
    stored = to_multiset(
        store.read(BOOK_RESULTS), "address_id", "addr", "building_code", "run_no"
    )
    assert stored == to_multiset(
        [(1, HIT, "B1", 1), (2, MISS, None, 1), (3, BROKEN, "B3", 2)]
    )
    assert to_multiset(
        store.read(addresses.get_failures_table(BOOK)), "address_id"
    ) == {(4,): 1}


def test_source_supports_custom_province_aliases(spark, store, lookup):
    source = replace(BOOK, aliases={**BOOK.aliases, "서울,": "서울특별시"})
    assert (
        addresses.standardize(
            book(spark, HIT, "서울, 중구 가람로 1"), source, lookup, store
        ).matched
        == 2
    )


def test_falls_back_to_street_column_when_general_column_has_no_result(
    spark, store, lookup
):
    delivery_df = delivery(
        spark,
        (MISS, HIT),
        (LOT_ADDRESS, HIT),
        (None, HIT),
        (BROKEN, HIT),
        (UNASKED, MISS),
        (LOT_ADDRESS, None),
    )
    addresses.run_address_jobs(book(spark), delivery_df, lookup, store)
    assert to_multiset(
        store.read(DELIVERY_RESULTS), "seq", "source", "building_code"
    ) == to_multiset(
        [
            (1, "delivery", None),
            (2, "street", "B1"),
            (3, "street", "B1"),
            (4, "street", "B1"),
            (5, "street", None),
        ]
    )


@pytest.mark.parametrize("after", [False, True])
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    spark, store, lookup, stop_at_commit, after
):
    inputs = book(spark, HIT, MISS), delivery(spark, (HIT, MISS), (LOT_ADDRESS, HIT))
    with stop_at_commit(2, after):
        addresses.run_address_jobs(*inputs, lookup, store)
    reports = addresses.run_address_jobs(*inputs, lookup, store)
    assert [(report.run_no, report.pending) for report in reports] == [
        (1, 0),
        (1, 0 if after else 1),
        (1, 1),
    ]
    assert to_multiset(store.read(BOOK_RESULTS), "address_id") == to_multiset(
        [(1,), (2,)]
    )
    assert to_multiset(
        store.read(DELIVERY_RESULTS), "seq", "building_code"
    ) == to_multiset([(1, "B1"), (2, "B1")])


def test_purged_misses_are_retried_without_rewriting_hits(
    spark, store, lookup, later_lookup
):
    addresses.standardize(book(spark, HIT, MISS), BOOK, lookup, store)
    folders = set(store.snapshot().folders(BOOK_RESULTS))
    addresses.purge_misses(store)
    assert set(store.snapshot().folders(BOOK_RESULTS)) < folders
    addresses.standardize(book(spark, HIT, MISS), BOOK, later_lookup, store, run_no=2)
    assert to_multiset(
        store.read(BOOK_RESULTS), "building_code", "run_no"
    ) == to_multiset([("B1", 1), ("B2", 2)])


def test_refresh_updates_misses_and_preserves_hits(spark, store, lookup, later_lookup):
    book_df = book(spark, HIT, MISS, BROKEN, UNASKED)
    addresses.standardize(book_df, BOOK, lookup, store)
    addresses.refresh_results(book_df, BOOK, later_lookup, store)
    actions = to_multiset(store.read(BOOK_RESULTS), "building_code", "action")
    assert actions == to_multiset(
        [("B1", "kept"), ("B2", "updated"), ("B3", "inserted")]
    )
    addresses.refresh_results(book_df, BOOK, later_lookup, store)
    assert to_multiset(
        store.read(BOOK_RESULTS), "building_code", "action"
    ) == to_multiset((f"B{n}", "kept") for n in (1, 2, 3))


def test_single_pass_matches_two_delivery_jobs_with_gazetteer(spark, store, odd_dir):
    tables = Inputs(spark, odd_dir)
    single_pass_store = Store.temporary(spark)
    lookup = Lookup.from_gazetteer(tables.gazetteer)
    addresses.run_address_jobs(
        tables.address_book, tables.delivery_address, lookup, store
    )
    addresses.standardize_preferred(tables.delivery_address, lookup, single_pass_store)
    assert to_multiset(single_pass_store.read(DELIVERY_RESULTS)) == to_multiset(
        store.read(DELIVERY_RESULTS)
    )
    assert (
        addresses.standardize_preferred(
            tables.delivery_address, lookup, single_pass_store
        ).pending
        == 0
    )


@pytest.mark.parametrize(("pending", "pages"), [(0, 1), (999, 1), (1000, 2)])
def test_page_count_is_full_pages_plus_one(spark, pending, pages):
    assert to_multiset(typed.count_backlog(spark.range(pending))) == {
        (pending, pages): 1
    }


def test_only_last_page_is_partial(large_spark):
    paginated_df = typed.paginate(large_spark.range(25), ["id"], page_size=10)
    assert to_multiset(paginated_df) == to_multiset(
        (n, n // 10 + 1, n % 10 + 1) for n in range(25)
    )
