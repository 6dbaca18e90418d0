"""Test streaming jobs on handcrafted micro-batches: late data, restarts and streams that progress unevenly."""

from datetime import date, datetime

import pytest

from tallyroad.jobs.addresses import (
    DELIVERY_RESULTS,
    merge_streamed_results,
    run_address_jobs,
)
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.orders.ledger import STAFF_DISCOUNT, Orders
from tallyroad.sources.inbox import TableReplay
from tallyroad.sources.inputs import Inputs
from tallyroad.streaming import addresses, claims, usage
from tallyroad.streaming.batches import (
    commit_each_batch,
    process_available,
    run_replays,
)
from tests.support import (
    SIMPLE_SETUP,
    FileStreamSource,
    to_multiset,
    candidate,
    make_reply_body,
    table,
)

KEY = "서울특별시 가람로 12"
TEXT = "서울 중구 가람로 12"
GOOD = make_reply_body([candidate()])


@pytest.fixture
def purchases(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "usage_history")


def purchase(used_at, amount=1, loaded_at="2021-12-31"):
    return ("E1", "web", used_at, amount, 1, loaded_at)


def feed(source, writers, *batches):
    for rows in batches:
        source.receive(*rows)
        process_available(writers)


def test_replay_emits_each_row_once_in_arrival_order(spark, store, odd_dir):
    history_df = Inputs(spark, odd_dir).usage_history
    batches = []
    replay = TableReplay(history_df, "usage_history", "loaded_at", deliveries=4)
    run_replays(
        [
            commit_each_batch(
                replay.stream,
                store,
                "seen",
                lambda _, batch_df: batches.append(batch_df.collect()),
            )
        ],
        replay,
    )
    arrival_times = [[row.loaded_at for row in batch] for batch in batches]
    assert len(batches) == 4
    assert all(
        max(earlier) < min(later)
        for earlier, later in zip(arrival_times, arrival_times[1:])
    )
    assert to_multiset(row for batch in batches for row in batch) == to_multiset(
        history_df
    )


@pytest.mark.parametrize("after", [False, True])
def test_rollup_applies_batch_exactly_once_after_crash(
    spark, store, purchases, stop_at_commit, after
):
    dimensions = table(spark, "employee", [("E1", "L1")]), table(
        spark, "discount_setup", SIMPLE_SETUP
    )
    writers = usage.maintain_discount_rollup(purchases.stream, *dimensions, store)
    with stop_at_commit(after=after):
        feed(purchases, writers, [purchase("2021-05-02", 1), purchase("2021-06-02", 2)])
    feed(purchases, writers, [purchase("2021-05-01", 10)])
    totals = to_multiset(usage.LIVE_DISCOUNT_USAGE.read(store), "month_start", "amount")
    assert totals == to_multiset([(date(2021, 5, 1), 11), (date(2021, 6, 1), 2)])


def test_deduplication_drops_late_duplicates_even_with_null_event_time(
    store, purchases
):
    originals = [
        purchase("2020-01-02", loaded_at="2020-01-02"),
        (None, None, None, None, None, "2020-01-02"),
    ]
    duplicates = [(*row[:5], "2021-12-31") for row in originals]
    feed(
        purchases,
        usage.deduplicate_purchases(purchases.stream, store),
        originals * 2,
        [purchase("2021-11-01")],
        duplicates,
    )
    deduplicated = to_multiset(store.read(usage.PURCHASES), "used_at")
    assert deduplicated == to_multiset(
        [(datetime(2020, 1, 2),), (None,), (datetime(2021, 11, 1),)]
    )


def test_each_alert_fires_once_when_balance_recrosses_threshold(store, purchases):
    def make_batch(*days_and_amounts):
        return [
            purchase("2021-05-02", amount, f"2021-06-{day:02d}")
            for day, amount in days_and_amounts
        ]

    feed(
        purchases,
        usage.emit_limit_alerts(purchases.stream, store),
        make_batch((1, 40_000), (2, 20_000), (2, -20_000), (3, 1), (4, -30_000)),
        make_batch((5, 35_000), (6, 5_000), (7, 1)),
        make_batch((8, 1)),
    )
    alerts = to_multiset(store.read(usage.ALERTS), "level", "alerted_at", "balance")
    assert alerts == to_multiset(
        [(80, datetime(2021, 6, 3), 40_001), (100, datetime(2021, 6, 6), 50_001)]
    )


@pytest.mark.parametrize("after", [False, True])
def test_balance_and_deduplication_state_survive_restart(
    store, purchases, stop_at_commit, after
):
    jobs = usage.emit_limit_alerts(
        purchases.stream, store
    ), usage.deduplicate_purchases(purchases.stream, store)
    purchases.receive(purchase("2021-05-02", 45_000, "2021-05-02"))
    for writers in jobs:
        with stop_at_commit(after=after):
            process_available(writers)
    feed(purchases, jobs[0] + jobs[1], [purchase("2021-05-02", 45_000, "2021-05-03")])
    assert to_multiset(store.read(usage.ALERTS), "level", "balance") == to_multiset(
        [(80, 45_000), (100, 90_000)]
    )
    assert store.read(usage.PURCHASES).count() == 1


def test_late_purchase_merges_sessions_across_month_boundary(store, purchases):
    feed(
        purchases,
        usage.sessionize_usage(purchases.stream, store),
        [
            purchase("2021-04-30 23:30"),
            purchase("2021-05-01 00:30"),
            purchase("2021-05-01 01:00:00.000001"),
        ],
        [purchase("2021-05-01 00:00")],
        [purchase("2021-04-30 23:00")],
    )
    last_ts = datetime(2021, 5, 1, 1, 0, 0, 1)
    sessions = to_multiset(
        usage.SESSIONS.read(store), "started_at", "ended_at", "row_count"
    )
    assert sessions == to_multiset(
        [
            (datetime(2021, 4, 30, 23), datetime(2021, 5, 1, 0, 30), 4),
            (last_ts, last_ts, 1),
        ]
    )


@pytest.mark.parametrize("after", [False, True])
def test_windows_handle_restart_and_future_dated_row(
    store, purchases, stop_at_commit, after
):
    writers = usage.aggregate_channel_windows(purchases.stream, store)
    invalid_time_rows = [
        purchase("2022-01-01", loaded_at="2021-05-10"),
        purchase(None, loaded_at="2021-05-10"),
    ]
    with stop_at_commit(after=after):
        feed(
            purchases,
            writers[:1],
            [purchase("2021-05-10", loaded_at="2021-05-10"), *invalid_time_rows],
        )
    feed(purchases, writers, [purchase("2021-05-07", loaded_at="2021-05-10")])
    expected = [(date(2021, 5, day), 2 if 4 <= day <= 7 else 1) for day in range(1, 11)]
    assert to_multiset(
        store.read(usage.CHANNEL_WINDOWS), "window_start", "row_count"
    ) == to_multiset(expected)
    assert store.read(usage.UNTIMELY_USAGE).count() == 2


def test_deliveries_fall_back_to_street_address_or_queue_for_retry(
    spark, store, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "delivery_address")
    unresolved = "서울 중구 가람로 99"
    lookup = Lookup.from_replies(
        table(spark, "lookup_response", [(1, KEY, GOOD, "2021-01-01")])
    )
    address_pairs = [
        (TEXT, TEXT),
        (unresolved, TEXT),
        (unresolved, unresolved),
        (None, "가람동 1"),
    ]
    rows = [
        ("C", seq, "0001", *pair, "2021-01-01")
        for seq, pair in enumerate(address_pairs, start=1)
    ]
    run_address_jobs(None, table(spark, "delivery_address", rows[1:2]), lookup, store)
    feed(
        source,
        addresses.standardize_deliveries(source.stream, lookup, store),
        rows[:1],
        rows,
    )
    merge_streamed_results(store)
    assert to_multiset(store.read(DELIVERY_RESULTS), "seq", "source") == to_multiset(
        [(1, "delivery"), (2, "street")]
    )
    assert to_multiset(store.read(addresses.DELIVERY_RETRIES), "seq") == {(3,): 1}


@pytest.mark.parametrize("turns", ["SSRR", "RRSS", "RSRS"])
def test_stream_join_is_independent_of_batch_interleaving(
    spark, store, tmp_path, turns
):
    sources = {
        "S": FileStreamSource(spark, tmp_path, "address_book"),
        "R": FileStreamSource(spark, tmp_path, "lookup_response"),
    }
    address_rows = [(day, TEXT, "Y", f"2021-05-0{day}") for day in (1, 2, 4, 5, 9)]
    batches = {
        "S": [address_rows[:2], address_rows[2:]],
        "R": [
            [(9, KEY, None, "2021-05-02"), (8, KEY, GOOD, "2021-05-04")],
            [
                (7, KEY, make_reply_body([], "0"), "2021-05-04"),
                (6, KEY, GOOD, "2021-05-06"),
            ],
        ],
    }
    writers = addresses.join_with_replies(
        sources["S"].stream, sources["R"].stream, store
    )
    for source_id in turns:
        feed(sources[source_id], writers, batches[source_id].pop(0))
    assert to_multiset(
        store.read(addresses.ADDRESS_REPLY_MATCHES),
        "address_id",
        "response_id",
        "outcome",
        "state",
    ) == to_multiset(
        [
            (1, None, "timed_out", "final"),
            (2, 7, "no_result", "final"),
            (4, 7, "no_result", "final"),
            (5, 6, "matched", "open"),
            (9, None, "timed_out", "open"),
        ]
    )


def test_claim_replayed_after_crash_is_applied_once(
    spark, store, tmp_path, stop_at_commit
):
    orders = Orders(
        table(spark, "order_header", [(1, "A", "E1", None)]),
        table(spark, "order_line", [(1, 1, 1, 500, "tofu", 1, 0, 90)]),
        table(spark, "line_discount", [(1, 1, STAFF_DISCOUNT, 1, 11, 10)] * 2),
        table(spark, "claim_line", []),
    )
    setup_df = table(spark, "discount_setup", SIMPLE_SETUP)
    source = FileStreamSource(spark, tmp_path, "claim_line")
    claims.initialize_line_totals(orders, setup_df, store)
    writers = claims.apply_claims(source.stream, store)
    with stop_at_commit(after=True):
        feed(
            source, writers, [(1, 1, 1, 60, "2021-03-01"), (1, 2, 1, 999, "2021-09-01")]
        )
    claims.initialize_line_totals(orders, setup_df, store)
    feed(source, writers, [(2, 1, 1, 60, "2021-02-01"), (2, 1, 1, None, "2021-02-01")])
    totals = to_multiset(
        claims.read_line_totals(store.snapshot()),
        "claim_rows",
        "claimed_amount",
        "total_price",
        "last_claimed_at",
    )
    assert totals == {(3, 120, -30, datetime(2021, 3, 1)): 1}
