"""Tests for exact deduplication within a batch, across batches, and after an interrupted run."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from tallyroad.llm import corpus
from tallyroad.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tallyroad.sources.scratch import materialize
from tests.llm.support import make_corpus
from tests.support import to_multiset, get_physical_plan

REPORT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "it's an index"


@pytest.fixture
def index(spark, folder):
    return DigestIndex(spark, str(folder), buckets=4)


def test_normalizes_only_ascii_whitespace_runs(spark, index):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        " a b",
        "a\xa0b",
        "A b",
        None,
        "",
        " ",
        "\n\n",
    ]
    report = find_exact_duplicates(
        make_corpus(spark, enumerate(texts)), index
    ).collect()
    keep_ids = [0, 0, 0, 3, 4, 5, 6, 6, 8, 8]
    assert to_multiset(row[:4] for row in report) == to_multiset(
        (n, k, keep_ids.count(k), n == k) for n, k in enumerate(keep_ids)
    )
    assert {row.digest for row in report if row.keep_id == 0} == {
        hashlib.sha256(b"a b").digest()
    }


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark, index):
    rows = [(5, "x"), (5, "x"), (None, "x"), (5, "y"), (None, "z"), (None, "z")]
    expected = [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False), (5, 5, 1, True)]
    expected += [(None, None, 2, True), (None, None, 2, False)]
    assert to_multiset(
        find_exact_duplicates(make_corpus(spark, rows), index), *REPORT_COLUMNS
    ) == to_multiset(expected)
    assert to_multiset(
        drop_exact_duplicates(make_corpus(spark, rows), index)
    ) == to_multiset([(5, "x"), (5, "y"), (None, "z")])


def test_incremental_deduplication_prefers_indexed_rows_and_is_idempotent(
    spark, large_spark, index, folder
):
    find_exact_duplicates(make_corpus(spark, [(10, "old"), (11, "other")]), index)
    reopened = DigestIndex(large_spark, str(folder), buckets=99)
    batch = make_corpus(
        large_spark, [(1, "old"), (20, "new"), (21, "new"), (22, "newer")]
    )
    # Simulate a partial write left by an interrupted attempt.
    partial_entries = [(hashlib.sha256(b"new").digest(), 20)]
    reopened.append(
        large_spark.createDataFrame(partial_entries, "digest binary, keep_id bigint")
    )
    for _ in range(2):
        report = to_multiset(find_exact_duplicates(batch, reopened), *REPORT_COLUMNS)
        assert report == to_multiset(
            [
                (1, 10, 1, False),
                (20, 20, 2, True),
                (21, 20, 2, False),
                (22, 22, 1, True),
            ]
        )
    assert reopened.buckets == 4
    assert to_multiset(reopened.entries(), "keep_id") == to_multiset(
        [(10,), (11,), (20,), (22,)]
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("digest_index")
    ]


def test_anti_join_does_not_shuffle_bucketed_index(spark, index):
    find_exact_duplicates(
        make_corpus(spark, ((n, f"text {n}") for n in range(50))), index
    )
    plan = get_physical_plan(
        index.unseen(
            spark.sql("SELECT unhex(sha2(string(id), 256)) AS digest FROM range(9)")
        )
    )
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_select_rows_by_key_shuffles_texts_once_after_map_side_deduplication(
    large_spark,
):
    docs = materialize(make_corpus(large_spark, [(1, "a")]))
    plan = get_physical_plan(
        corpus.select_rows_by_key(
            docs, materialize(docs.select(corpus.row_key().alias("key")))
        )
    )
    assert plan.count("Exchange") == 2 and re.search(
        "Exchange.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_compaction_writes_one_sorted_file_per_bucket(spark, index, tmp_path):
    for start in (0, 100):
        find_exact_duplicates(
            make_corpus(spark, ((n, f"text {n}") for n in range(start, start + 150))),
            index,
        )
    compacted = index.compacted(str(tmp_path / "compacted"), buckets=6)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("compacted/entries/*.parquet")
    ]
    assert len(digests_per_file) == 6 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert to_multiset(compacted.entries(), "keep_id") == to_multiset(
        (n,) for n in range(250)
    )


def test_hot_key_does_not_skew_partitions(large_spark):
    docs = large_spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    report = find_exact_duplicates(docs, DigestIndex.temporary(large_spark))
    assert to_multiset(report.where("group_size > 1"), "keep_id", "group_size") == {
        (1, 10_000): 10_000
    }
    assert (
        max(
            to_multiset(
                report.selectExpr("spark_partition_id()", "keep_id * 0")
            ).values()
        )
        < 30_000 / 5
    )
