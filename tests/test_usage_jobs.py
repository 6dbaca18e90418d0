"""Tests for the discount rollup and the other jobs that persist usage data."""

from datetime import datetime

import pytest
from tallyroad.jobs import usage as usage_jobs
from tallyroad.operators.policy import count_policy_paths
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.schemas import SchemaError
from tests.support import SIMPLE_SETUP, to_multiset, make_setup_rows, table


@pytest.fixture(scope="module")
def chains(spark):
    extra_setup_rows = make_setup_rows(
        channel_brand_map=[
            {"channel": "twice", "brand_id": 1, "direction": "N"},
            {"channel": "twice", "brand_id": 2, "direction": "N"},
            {"channel": "back", "brand_id": 1, "direction": "R"},
        ],
        brand_group_brand=[{"brand_group_id": 51, "brand_id": 2}],
    )
    return count_policy_paths(
        table(spark, "discount_setup", SIMPLE_SETUP + extra_setup_rows)
    )


@pytest.mark.parametrize("after", [False, True])
def test_batch_replay_after_crash_is_idempotent_and_preserves_other_partitions(
    spark, store, stop_at_commit, after
):
    first_batch_df = table(
        spark,
        "usage_history",
        [(None, None, "2021-04-02", 1, 1), (None, None, "2021-05-02", None, 1)],
    )
    second_batch_df = table(spark, "usage_history", [(None, None, "2021-05-03", 5, 1)])
    usage_jobs.merge_usage_batch(first_batch_df, 1, store)
    april_folders = store.snapshot().folders(
        usage_jobs.USAGE_TOTALS.entries, lambda month: month == "2021-04"
    )
    with stop_at_commit(after=after):
        usage_jobs.merge_usage_batch(second_batch_df, 2, store)
    assert usage_jobs.merge_usage_batch(second_batch_df, 2, store) is not after
    totals = to_multiset(
        usage_jobs.USAGE_TOTALS.read(store),
        "use_month",
        "row_count",
        "amount",
        "last_batch",
    )
    assert totals == to_multiset([("2021-04", 1, 1, 1), ("2021-05", 2, 5, 2)])
    assert set(april_folders) < set(
        store.snapshot().folders(usage_jobs.USAGE_TOTALS.entries)
    )


def test_validated_load_stores_each_row_exactly_once_when_rerun(spark, store, odd_dir):
    usage_df = Inputs(spark, odd_dir).usage_history
    for _ in range(2):
        usage_jobs.load_validated(usage_df, store)
    clean_rows, quarantined_rows = (
        to_multiset(store.read(t), *usage_df.columns)
        for t in (usage_jobs.CLEAN_USAGE, usage_jobs.QUARANTINE)
    )
    assert clean_rows + quarantined_rows == to_multiset(usage_df)


def test_accepts_first_valid_duplicate_when_earlier_copy_is_future_dated(spark, store):
    load_dates = ["2021-05-01", "2021-05-03", "2021-05-03", "2021-05-04"]
    usage_df = table(
        spark,
        "usage_history",
        [("E1", "web", "2021-05-02", 1, 1, loaded_at) for loaded_at in load_dates],
    )
    summary_df = usage_jobs.load_validated(usage_df, store)
    assert to_multiset(summary_df, "status", "row_count") == to_multiset(
        [("future", 1), ("accepted", 1), ("repeat", 2)]
    )
    assert to_multiset(store.read(usage_jobs.CLEAN_USAGE), "loaded_at") == {
        (datetime(2021, 5, 3),): 1
    }


def test_validated_load_rejects_missing_columns(spark, store):
    with pytest.raises(SchemaError, match="loaded_at"):
        usage_jobs.load_validated(
            table(spark, "usage_history", []).drop("loaded_at"), store
        )
