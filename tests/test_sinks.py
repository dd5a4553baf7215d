"""Tests that sink tables stay consistent across replays and failed writes."""

import threading
from datetime import UTC, date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cellgauge.functions.times import iso_time
from cellgauge.sinks.batches import BatchLog
from cellgauge.sinks.snapshots import SnapshotTable, list_obsolete_folders
from cellgauge.workspace import new_workspace, get_shared_dir, run_concurrently
from tests.support.rows import collect_sorted_column
from tests.support.streams import list_parquet_files

SCHEMA = "id bigint, at timestamp"


def create_daily_df(spark, *days: int):
    """Create a DataFrame with one row for each given day of March 2025, using the day as the id."""
    return spark.createDataFrame(
        [(day, datetime(2025, 3, day, tzinfo=UTC)) for day in days], SCHEMA
    )


def inject_task_failure(df):
    return df.withColumn(
        "id",
        F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("lost executor")),
    )


def test_append_is_idempotent_per_label(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.read().isEmpty()
    log.append(create_daily_df(spark, 1), "first")
    log.append(create_daily_df(spark, 2), "first")
    log.append(create_daily_df(spark, 3), "second")
    assert (
        collect_sorted_column(log.read(), "id")
        == collect_sorted_column(spark.read.parquet(str(tmp_path)), "id")
        == [1, 3]
    )


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    with pytest.raises(Exception, match="lost executor"):
        log.append(inject_task_failure(create_daily_df(spark, 1, 2, 3)), "first")
    assert "first" not in log and log.read().isEmpty()
    log.append(create_daily_df(spark, 1, 2, 3), "first")
    assert collect_sorted_column(log.read(), "id") == [1, 2, 3]


def test_staged_batch_is_not_visible_until_released(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(create_daily_df(spark, 1), "first")
    log.hold(create_daily_df(spark, 2), "second")
    assert (log.held(), collect_sorted_column(log.read(), "id")) == (["second"], [1])
    log.release("second")
    assert (log.held(), collect_sorted_column(log.read(), "id")) == ([], [1, 2])


def test_only_missing_rows_are_appended(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append_missing(create_daily_df(spark, 1, 2), ["id"])
    log.append_missing(create_daily_df(spark, 2, 3), ["id"])
    files_before = list_parquet_files(tmp_path)
    log.append_missing(create_daily_df(spark, 1, 3), ["id"])
    assert (
        collect_sorted_column(log.read(), "id") == [1, 2, 3]
        and list_parquet_files(tmp_path) == files_before
    )


def test_merge_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "at")
    table.replace(create_daily_df(spark, 1, 2))
    pre_merge_df = table.read()
    table.merge(create_daily_df(spark, 2, 3), lambda df: df)
    assert collect_sorted_column(table.read(), "id") == [1, 2, 2, 3]
    assert collect_sorted_column(
        table.read([date(2025, 3, 3), date(2025, 3, 4)]), "id"
    ) == [3]
    assert collect_sorted_column(pre_merge_df, "id") == [1, 2]
    assert list_obsolete_folders(spark, str(tmp_path)) == [
        f"{tmp_path}/0000000001/day=2025-03-02"
    ]
    with pytest.raises(FileNotFoundError):
        list_obsolete_folders(spark, f"{tmp_path}/misspelt")


def test_merge_writes_one_file_per_partition(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "at")
    table.merge(create_daily_df(spark, *list(range(1, 21)) * 4), lambda df: df)
    assert (table.read().count(), len(list_parquet_files(tmp_path))) == (80, 20)


def test_timestamps_outside_python_date_range_are_preserved(spark, tmp_path):
    rows = [("0001-01-01T00:00:00+01:00",), ("9999-12-31T23:59:59-05:00",)]
    input_df = spark.createDataFrame(rows, "text string").select(
        F.lit(1).alias("id"), iso_time("text").alias("at")
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "at")
    table.merge(input_df, lambda df: df)
    assert (
        table.days() == [date.min, date.max]
        and input_df.exceptAll(table.read()).isEmpty()
    )


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "at")
    table.replace(create_daily_df(spark, 1), label="good")
    with pytest.raises(Exception, match="lost executor"):
        table.replace(inject_task_failure(create_daily_df(spark, 2, 3)))
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(create_daily_df(spark, 1, 2), [date(2025, 3, 2)])
    assert (table.last_label(), collect_sorted_column(table.read(), "id")) == (
        "good",
        [1],
    )


def test_workspace_is_under_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_workspace(spark, "test")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "sparkContext.getCheckpointDir.return_value": None,
            "conf.get.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_steps_run_concurrently_and_complete_when_another_fails(spark):
    barrier = threading.Barrier(2, timeout=10)
    results = []
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
