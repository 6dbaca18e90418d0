"""End-to-end tests for the CLI commands."""

import json
import shutil

import pytest

from tallyroad import cli
from tallyroad.jobs import addresses, usage
from tallyroad.operators.address.replies import MATCH_COLUMNS
from tallyroad.plans.gazetteer import GAZETTEER_MATCH_SQL
from tallyroad.plans.ledger import EMPLOYEE_ORDER_LEDGER_SQL
from tallyroad.plans.order_reports import (
    ORDER_INTEGRITY_REPORT_SQL,
    SEGMENT_SETTLEMENT_SQL,
)
from tallyroad.plans.rollup import GROUP_USAGE_SQL, MONTHS_SINCE_SQL, USAGE_COUNTS_SQL
from tallyroad.plans.stock import PATCH_STOCK_LOT_SQL, STOCK_LOT_SPANS_SQL
from tallyroad.plans.streams import STREAM_USAGE_DEDUP_SQL
from tallyroad.plans.usage_reports import USAGE_VALIDATED_LOAD_SQL
from tallyroad.streaming.usage import PURCHASES
from tests.support import to_multiset, candidate, make_reply_body, run_sql, table


@pytest.fixture
def agrees(odd_dir):
    def matches_sql(df, sql):
        columns, expected = run_sql(odd_dir, sql)
        return to_multiset(df, *columns) == to_multiset(expected)

    return matches_sql


@pytest.fixture
def places(store, odd_dir):
    return ["--data", odd_dir, "--store", store.root]


def test_addresses(store, places, agrees):
    cli.main(["addresses", *places, "--lookup", "gazetteer", "--purge-misses"])
    assert agrees(store.read(addresses.BOOK_RESULTS), GAZETTEER_MATCH_SQL)


def test_validation_commands_write_summary(spark, places, tmp_path, agrees):
    for command, sql in (
        ("load-usage", USAGE_VALIDATED_LOAD_SQL),
        ("check-orders", ORDER_INTEGRITY_REPORT_SQL),
    ):
        cli.main([command, *places, "--output", str(tmp_path / command)])
        assert agrees(spark.read.parquet(str(tmp_path / command)), sql)


def test_address_jobs_use_fetched_responses(store, places, monkeypatch):
    body = make_reply_body([candidate()])
    # Stub the search service with a dummy endpoint and access key.
    monkeypatch.setenv("SEARCH_KEY", "made-up")
    monkeypatch.setattr(
        cli,
        "http_search_service",
        lambda _: lambda _, key: body if key == "made-up" else None,
    )
    service_args = [
        "--endpoint=https://search.invalid",
        "--access-key-variable=SEARCH_KEY",
    ]
    cli.main(["fetch", *places, *service_args, "--again=errors"])
    cli.main(["addresses", *places, "--lookup=fetched"])
    matched_df = store.read(addresses.BOOK_RESULTS).where("outcome = 'matched'")
    assert set(to_multiset(matched_df, "lookup_key", "building_code")) == {
        ("서울특별시 가람로 12", "B1")
    }


def test_compaction_merges_batches_and_lists_unreferenced_folders(spark, store, capsys):
    for batch_id in (1, 2):
        usage.merge_usage_batch(
            table(spark, "usage_history", [("E1", "web", "2021-05-02", 5, 1)]),
            batch_id,
            store,
        )
    batch_folders = store.snapshot().folders(usage.USAGE_TOTALS.entries)
    cli.main(["compact", "--store", store.root])
    assert to_multiset(store.read(usage.USAGE_TOTALS.entries), "amount") == {(10,): 1}
    assert capsys.readouterr().out.splitlines() == sorted(batch_folders)


def test_stream(store, places, odd_dir, tmp_path, agrees):
    input_dir = tmp_path / "inbox" / "usage_history"
    input_dir.mkdir(parents=True)
    shutil.copy(f"{odd_dir}/usage_history.parquet", input_dir)
    cli.main(["stream", "purchases", *places, "--inbox", str(input_dir.parent)])
    assert agrees(store.read(PURCHASES), STREAM_USAGE_DEDUP_SQL)


def test_results_are_written_to_parquet_or_stdout(
    spark, odd_dir, tmp_path, agrees, capsys
):
    cli.main(
        [
            "query",
            "stock_lot_spans",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "spans"),
        ]
    )
    cli.main(
        [
            "usage-counts",
            "--data",
            odd_dir,
            "--employee",
            "test",
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert agrees(spark.read.parquet(str(tmp_path / "spans")), STOCK_LOT_SPANS_SQL)
    assert agrees(spark.read.parquet(str(tmp_path / "counts")), USAGE_COUNTS_SQL)
    cli.main(["usage-counts", "--data", odd_dir, "--employee", "test"])
    assert "row_count" in capsys.readouterr().out


def test_unknown_query_is_rejected_before_spark_starts(odd_dir):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--data", odd_dir])
