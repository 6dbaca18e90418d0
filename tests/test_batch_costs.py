"""Test that small batches cause no write amplification regardless of table size, and that no late rows are dropped."""

import pytest

from tallyroad.jobs.addresses import STREAMED_RESULTS
from tallyroad.jobs.usage import USAGE_TOTALS, merge_usage_batch
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.orders.ledger import STAFF_DISCOUNT, Orders
from tallyroad.sources.store import Transaction
from tallyroad.streaming import addresses, claims, usage
from tallyroad.streaming.batches import process_available
from tests.support import SIMPLE_SETUP, FileStreamSource, to_multiset, table

LARGE, BATCHES = 3000, 20
EMPLOYEES = [(f"E{n}", "L1") for n in range(LARGE)]
USAGE_HISTORY = [
    (f"E{n}", "web", f"2020-{n % 12 + 1:02d}-02", 40_000, 1, "2021-01-01")
    for n in range(LARGE)
]
LATE_USAGE = [
    (f"E{n}", "web", f"2020-{n % 12 + 1:02d}-02 00:30", 1, 1, f"2021-06-{n + 1:02d}")
    for n in range(BATCHES)
]


@pytest.fixture(scope="module")
def spark(spark):
    """Use two shuffle partitions, since each stateful micro-batch runs one task per partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def costs(monkeypatch):
    """Record the row count of each store write and the names of the tables read by transactions."""
    rows_written, tables_read = [], set()
    original_write = Transaction._write
    original_folders = Transaction.folders

    def counting_write(*args):
        counts = original_write(*args)
        rows_written.append(counts["rows"])
        return counts

    monkeypatch.setattr(Transaction, "_write", counting_write)
    monkeypatch.setattr(
        Transaction,
        "folders",
        lambda *args: tables_read.add(args[1].name) or original_folders(*args),
    )
    return rows_written, tables_read


@pytest.fixture
def trickle(spark, tmp_path, costs):
    """Return a helper that runs a job on one large batch, then on single-row batches, and checks its I/O."""

    def run_batches(
        table_name, job, initial_rows, late_rows, allowed_reads=frozenset()
    ):
        source = FileStreamSource(spark, tmp_path, table_name, maxFilesPerTrigger="1")
        writers, (rows_written, tables_read) = job(source.stream), costs
        source.receive(*initial_rows)
        process_available(writers)
        rows_written.clear()
        for row in late_rows:
            source.receive(row)
        process_available(writers)
        assert rows_written == [1] * BATCHES and tables_read <= allowed_reads

    return run_batches


def test_upserts(spark, store, costs):
    for batch_id, rows in enumerate([USAGE_HISTORY, *([row] for row in LATE_USAGE)]):
        merge_usage_batch(table(spark, "usage_history", rows), batch_id, store)
    assert costs == ([LARGE] + [1] * BATCHES, set())
    before_compaction = to_multiset(USAGE_TOTALS.read(store))
    assert to_multiset(USAGE_TOTALS.read(store), "amount") == {
        (40_000,): LARGE - BATCHES,
        (40_001,): BATCHES,
    }
    USAGE_TOTALS.compact(store)
    assert to_multiset(store.read(USAGE_TOTALS.entries)) == before_compaction


def test_rollup(spark, store, trickle):
    dimensions = table(spark, "employee", EMPLOYEES), table(
        spark, "discount_setup", SIMPLE_SETUP
    )
    trickle(
        "usage_history",
        lambda stream: usage.maintain_discount_rollup(stream, *dimensions, store),
        USAGE_HISTORY,
        LATE_USAGE,
    )
    assert to_multiset(usage.LIVE_DISCOUNT_USAGE.read(store), "amount") == {
        (40_000,): LARGE - BATCHES,
        (40_001,): BATCHES,
    }


def test_purchase_deduplication(store, trickle):
    trickle(
        "usage_history",
        lambda stream: usage.deduplicate_purchases(stream, store),
        USAGE_HISTORY,
        LATE_USAGE,
    )
    assert store.read(usage.PURCHASES).count() == LARGE + BATCHES


def test_alerts(store, trickle):
    trickle(
        "usage_history",
        lambda stream: usage.emit_limit_alerts(stream, store),
        USAGE_HISTORY,
        LATE_USAGE,
        {usage.ALERTS.name},
    )
    assert to_multiset(store.read(usage.ALERTS), "level", "balance") == {
        (80, 40_001): BATCHES
    }


def test_sessionization(store, trickle):
    trickle(
        "usage_history",
        lambda stream: usage.sessionize_usage(stream, store),
        USAGE_HISTORY,
        LATE_USAGE,
    )
    assert to_multiset(usage.SESSIONS.read(store), "row_count") == {
        (1,): LARGE - BATCHES,
        (2,): BATCHES,
    }


def test_claims(spark, store, trickle):
    orders = Orders(
        table(
            spark,
            "order_header",
            [
                (n, "A", employee_cd, used_at)
                for n, (employee_cd, _, used_at, *_) in enumerate(USAGE_HISTORY)
            ],
        ),
        table(
            spark,
            "order_line",
            [(n, n, 1, 500, "tofu", 1, 0, 90) for n in range(LARGE)],
        ),
        table(
            spark,
            "line_discount",
            [(n, n, STAFF_DISCOUNT, 1, 11, 10) for n in range(LARGE)],
        ),
        table(spark, "claim_line", []),
    )
    claims.initialize_line_totals(
        orders, table(spark, "discount_setup", SIMPLE_SETUP), store
    )
    refunds = [(n, n, n, 10, "2021-06-01") for n in range(LARGE)]
    trickle(
        "claim_line",
        lambda stream: claims.apply_claims(stream, store),
        refunds,
        refunds[:BATCHES],
    )
    for _ in range(2):
        assert to_multiset(
            claims.read_line_totals(store.snapshot()), "total_price"
        ) == {(80,): LARGE - BATCHES, (70,): BATCHES}
        claims.compact_line_totals(store)


def test_deliveries(spark, store, trickle):
    lookup = Lookup.from_gazetteer(table(spark, "gazetteer", []))
    rows = [
        ("C", seq, "0001", "서울 중구 가람로 12", None, "2021-01-01")
        for seq in range(LARGE + BATCHES)
    ]

    def job(stream):
        return addresses.standardize_deliveries(stream, lookup, store)

    trickle("delivery_address", job, rows[:LARGE], rows[LARGE:])
    assert store.read(STREAMED_RESULTS).count() == len(rows)
