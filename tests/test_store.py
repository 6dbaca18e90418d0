"""Test that store writes are atomic, modify only the affected partitions and preserve existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, upper

from tallyroad.sources.inputs import Inputs, StoredInputs
from tallyroad.sources.schemas import SchemaError, create_small_dataframe
from tallyroad.sources.scratch import materialize, scratch_scope, get_shared_dir
from tallyroad.sources.store import Store, Table, select_months_from
from tests.support import SimulatedCrash, to_multiset

COLUMNS = {"month": "string", "code": "string"}
MONTHLY_TABLE = Table("monthly", COLUMNS, divided_by="month")
UNPARTITIONED_TABLE = Table("plain", COLUMNS)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, COLUMNS)


def test_unwritten_table_reads_as_empty(store):
    assert store.read(MONTHLY_TABLE).dtypes == list(COLUMNS.items())
    assert store.read(MONTHLY_TABLE).isEmpty()


def test_append_matches_columns_by_name_and_keeps_leading_zeros(store, rows):
    with store.release() as txn:
        assert (
            txn.append(
                MONTHLY_TABLE,
                rows(("01", "007"), ("a/b=c", ""), ("", None)).select("code", "month"),
            )
            == 3
        )
    assert to_multiset(store.read(MONTHLY_TABLE)) == to_multiset(
        [("01", "007"), ("a/b=c", ""), ("", None)]
    )
    assert to_multiset(
        store.read(MONTHLY_TABLE, lambda partition: partition == "a/b=c")
    ) == to_multiset([("a/b=c", "")])


def test_range_replace_clears_stale_partitions_and_preserves_those_out_of_range(
    store, rows
):
    with store.release() as txn:
        txn.append(
            MONTHLY_TABLE,
            rows(
                ("2021-04", "old"),
                ("2021-05", "old"),
                ("2021-06", "old"),
                (None, "old"),
            ),
        )
    april_dirs = txn.folders(MONTHLY_TABLE, lambda partition: partition == "2021-04")
    with store.release() as txn:
        txn.replace(
            MONTHLY_TABLE, rows(("2021-05", "new")), select_months_from("2021-05")
        )
    assert to_multiset(store.read(MONTHLY_TABLE)) == to_multiset(
        [("2021-04", "old"), ("2021-05", "new"), (None, "old")]
    )
    assert set(april_dirs) < set(store.snapshot().folders(MONTHLY_TABLE))


def test_failed_transaction_commits_no_tables(store, rows):
    with store.release() as txn:
        txn.append(UNPARTITIONED_TABLE, rows(("2021-04", "old")))
    with pytest.raises(SimulatedCrash), store.release() as txn:
        txn.replace(UNPARTITIONED_TABLE, rows(("2021-04", "new")))
        txn.append(MONTHLY_TABLE, rows(("2021-04", "new")))
        raise SimulatedCrash
    reopened = Store(store.spark, store.root)
    assert to_multiset(reopened.read(UNPARTITIONED_TABLE)) == to_multiset(
        [("2021-04", "old")]
    )
    assert reopened.read(MONTHLY_TABLE).isEmpty()


def test_overwriting_table_from_itself_preserves_snapshot_isolation(store, rows):
    with store.release() as txn:
        txn.append(UNPARTITIONED_TABLE, rows(("2021-04", "old")))
    snapshot_df = store.read(UNPARTITIONED_TABLE)
    files_before = set(Path(store.root).rglob("*"))
    with store.release() as txn:
        txn.replace(
            UNPARTITIONED_TABLE,
            txn.read(UNPARTITIONED_TABLE).withColumn("code", upper("code")),
        )
    assert to_multiset(store.read(UNPARTITIONED_TABLE), "code") == {("OLD",): 1}
    assert to_multiset(snapshot_df, "code") == {("old",): 1}
    assert files_before <= set(Path(store.root).rglob("*"))


def test_concurrent_write_conflict_fails_the_later_commit(store, rows):
    with pytest.raises(FileExistsError), store.release() as slow_txn:
        slow_txn.append(UNPARTITIONED_TABLE, rows(("2021-04", "slow")))
        with Store(store.spark, store.root).release() as fast_txn:
            fast_txn.append(UNPARTITIONED_TABLE, rows(("2021-04", "fast")))
    assert to_multiset(store.read(UNPARTITIONED_TABLE), "code") == {("fast",): 1}


def test_batches_are_applied_exactly_once_in_any_order(store, rows):
    def apply_batch(batch_id):
        return store.apply_once(
            "feed",
            batch_id,
            lambda txn: txn.append(UNPARTITIONED_TABLE, rows(("", str(batch_id)))),
        )

    assert [apply_batch(batch_id) for batch_id in (3, 4, 1, 4, 3, 2, 1)] == [
        True,
        True,
        True,
        False,
        False,
        True,
        False,
    ]
    assert to_multiset(store.read(UNPARTITIONED_TABLE), "code") == to_multiset("1234")


def test_compaction_preserves_rows_and_retires_old_directories(store, rows):
    for code in "abc":
        with store.release() as txn:
            txn.append(MONTHLY_TABLE, rows(("2021-04", code)))
    assert store.retired_folders() == []
    store.compact(MONTHLY_TABLE)
    (compacted_dir,) = store.snapshot().folders(MONTHLY_TABLE)
    assert to_multiset(store.read(MONTHLY_TABLE), "code") == to_multiset("abc")
    assert [
        compacted_dir.startswith(retired_dir) for retired_dir in store.retired_folders()
    ] == [False] * 3


def test_split_treats_null_condition_as_false(store, rows):
    with store.release() as txn:
        df = rows(("2021-04", "a"), ("2021-04", "b"), ("2021-04", None))
        counts = txn.split(
            df,
            col("code") == "a",
            MONTHLY_TABLE,
            UNPARTITIONED_TABLE,
            coded=col("code").isNotNull(),
        )
    assert counts == {"rows": 3, "coded": 2}
    assert to_multiset(store.read(MONTHLY_TABLE), "code") == to_multiset("a")
    assert to_multiset(store.read(UNPARTITIONED_TABLE), "code") == to_multiset(
        [("b",), (None,)]
    )


def test_materialize_writes_to_session_shared_directory(spark, rows):
    file_path, *_ = materialize(rows(("2021-04", "a"))).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file_path


def test_scratch_scope_removes_only_its_own_intermediate_tables(rows):
    outer_df = materialize(rows(("2021-04", "a")))
    with scratch_scope():
        scoped_file, *_ = materialize(outer_df).inputFiles()
    assert not Path(scoped_file.removeprefix("file:")).exists()
    assert outer_df.count() == 1


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_input_with_missing_column_fails_schema_validation(spark, odd_dir, tmp_path):
    Inputs(spark, odd_dir).usage_history.drop("qty").write.parquet(
        str(tmp_path / "usage_history.parquet")
    )
    with pytest.raises(SchemaError, match="qty"):
        Inputs(spark, str(tmp_path), verify=True).usage_history.count()


def test_reading_input_before_ingestion_raises(store):
    with pytest.raises(LookupError, match="employee"):
        StoredInputs(store).employee.count()
