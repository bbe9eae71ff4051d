"""Test that stored tables stay consistent after failed, repeated and out-of-order writes."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, raise_error, when

from martloom.operators.literals import literal_table
from martloom.storage.concurrency import run_concurrently
from martloom.storage.scratch import materialize, scratch_folder, scratch_scope
from martloom.storage.tables import AppendTable, UpsertTable, VersionedTable
from tests.support.compare import assert_rows_equal


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    """Return a DataFrame that fails in one partition to simulate a partial write."""
    id_or_error = when(col("id") == 9, raise_error("made to fail")).otherwise(col("id"))
    return spark.range(10).select(id_or_error.alias("id"))


def test_replace_overwrites_all_rows_without_affecting_existing_readers(spark, folder):
    table = VersionedTable(folder)
    table.replace(spark.range(5))
    previous_df = table.read()
    table.replace(spark.range(2))
    assert (ids(table.read()), ids(previous_df)) == ([0, 1], [0, 1, 2, 3, 4])


def test_failed_replace_leaves_table_unchanged(spark, folder):
    table = VersionedTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert ids(table.read()) == [0, 1]


def test_commit_fails_on_concurrent_write_conflict(spark, folder):
    table = VersionedTable(folder)
    stale_draft = table.draft(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        stale_draft.commit()


def test_append_is_atomic_and_idempotent(spark, folder):
    table = AppendTable(folder, "id long")
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), 1)
    assert ids(table.read()) == []
    append_results = [table.append(spark.range(2), 1), table.append(spark.range(9), 1)]
    table.append(spark.range(5, 6), 2)
    assert append_results == [True, False]
    assert ids(table.read()) == ids(spark.read.parquet(folder.path)) == [0, 1, 5]
    assert ids(table.read([2])) == [5]


def test_out_of_order_upserts_keep_latest_version_across_compaction(spark, folder):
    table = UpsertTable(folder, ["key"], [desc("edition")], compact_every=2)
    expected = {}
    for batch in (
        [("a", 5), ("b", 1), ("b", 2)],
        [("a", 3), (None, 1)],
        [],
        [("b", 9), ("a", 5)],
    ):
        table.upsert(literal_table(spark, batch, "key string, edition int"))
        for key, version in batch:
            expected[key] = max(version, expected.get(key, 0))
        assert_rows_equal(table.read().collect(), expected.items())


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    before_scope = scratch_folder(spark, "test")
    with pytest.raises(ZeroDivisionError), scratch_scope():
        outer_dir = scratch_folder(spark, "test")
        thread_dirs = run_concurrently(
            spark, {"job": "test"}, lambda _, name: scratch_folder(spark, name)
        )
        with scratch_scope():
            inner_dir = scratch_folder(spark, "test")
        assert outer_dir.exists() and not inner_dir.exists()
        raise ZeroDivisionError
    after_scope = scratch_folder(spark, "test")
    assert before_scope.exists() and after_scope.exists()
    assert not outer_dir.exists() and not thread_dirs["job"].exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "test")
