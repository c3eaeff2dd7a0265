"""Tests for table storage and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, raise_error, when

from creditmart import filesystem
from creditmart.scratch import materialize, create_scratch_folder, tracked_scratch
from creditmart.session import create_local_df, run_concurrently
from creditmart.sources import tables
from creditmart.sources.receipts import CorruptSnapshotError
from creditmart.sources.tables import UpsertTable, MonthlyTable, Table, grouped_by_month
from tests.builders import row_multiset, get_parquet_mtimes, get_physical_plan

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)


@pytest.fixture
def monthly(spark, tmp_path):
    return MonthlyTable(
        spark, str(tmp_path / "t"), {"snapshot_date": "date", "id": "string"}
    )


def snapshots(spark, *rows):
    return create_local_df(spark, rows, "snapshot_date date, id string")


def test_replace_overwrites_only_requested_partitions(spark, monthly):
    counts = monthly.replace(
        snapshots(spark, (JAN, "a"), (FEB, "b"), (FEB, "b"), (MAR, "c")),
        [JAN, FEB, MAR],
    )
    assert counts == {JAN: 1, FEB: 2, MAR: 1}
    january_mtimes = get_parquet_mtimes(f"{monthly.path}/snapshot_date={JAN}")

    assert monthly.replace(
        snapshots(spark, (JAN, "ignored"), (FEB, "new")), [FEB, MAR]
    ) == {FEB: 1, MAR: 0}
    assert row_multiset(monthly.read()) == {(JAN, "a"): 1, (FEB, "new"): 1}
    assert get_parquet_mtimes(f"{monthly.path}/snapshot_date={JAN}") == january_mtimes


def test_read_distinguishes_empty_from_missing_partition(spark, monthly):
    monthly.replace(snapshots(spark), [JAN])
    assert monthly.months() == [JAN]
    assert monthly.read([JAN]).dtypes == [("snapshot_date", "date"), ("id", "string")]
    assert monthly.read([JAN]).isEmpty()
    with pytest.raises(LookupError, match="2024-02-01"):
        monthly.read([JAN, FEB])


def test_read_prunes_unrequested_partitions(spark, monthly):
    monthly.replace(snapshots(spark, (JAN, "a"), (FEB, "b")), [JAN, FEB])
    for file in get_parquet_mtimes(f"{monthly.path}/snapshot_date={JAN}"):
        file.write_text("deliberately corrupted for the test")
    assert row_multiset(monthly.read([FEB])) == {(FEB, "b"): 1}
    assert "PartitionFilters: []" not in get_physical_plan(monthly.read([FEB]))


def test_failed_write_preserves_existing_partitions(spark, monthly):
    monthly.replace(snapshots(spark, (JAN, "a")), [JAN])
    error_expr = when(col("id") == 3, raise_error("lost"))
    failing_df = spark.range(4).select(
        lit(JAN).alias("snapshot_date"), error_expr.alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        monthly.replace(failing_df.withColumn("id", col("id").cast("string")), [JAN])
    assert row_multiset(monthly.read()) == {(JAN, "a"): 1}


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, monthly):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    ids_df = spark.range(40_000, numPartitions=2).select(
        lit(JAN).alias("snapshot_date"), col("id").cast("string")
    )
    flaky_df = ids_df.mapInArrow(fail_first_attempt, ids_df.schema)
    assert monthly.replace(flaky_df, [JAN]) == {JAN: 40_000}
    assert monthly.read().count() == monthly.read().distinct().count() == 40_000
    assert materialize(flaky_df)[1] == 40_000


@pytest.mark.parametrize(
    "bytes_per_salt", [1, 2**30], ids=["large input", "small input"]
)
def test_partition_write_is_salted_only_for_large_input(
    spark, monthly, monkeypatch, bytes_per_salt
):
    monkeypatch.setattr(tables, "_INPUT_BYTES_PER_SALT", bytes_per_salt)
    duplicates_df = spark.range(1000, numPartitions=8).select(
        lit(JAN).alias("snapshot_date"), lit("copy").alias("id")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert monthly.replace(grouped_by_month(duplicates_df), [JAN]) == {JAN: 1000}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (len(get_parquet_mtimes(monthly.path)) > 1) == (
        bytes_per_salt == 1 and spark.sparkContext.defaultParallelism > 1
    )


def test_grouped_by_month_handles_unknown_input_size(spark, monthly):
    df = spark.createDataFrame(
        [(JAN, "a"), (FEB, "b")], "snapshot_date date, id string"
    )
    assert monthly.replace(grouped_by_month(df), [JAN, FEB]) == {JAN: 1, FEB: 1}


def test_batch_replay_is_idempotent(spark, monthly):
    for batch_id, row_id in ((0, "a"), (1, "b"), (1, "b")):
        monthly.put_batch(snapshots(spark, (JAN, row_id)), batch_id)
    assert row_multiset(monthly.read([JAN])) == {(JAN, "a"): 1, (JAN, "b"): 1}


def test_rewrite_can_read_from_target_and_preserves_data_on_failure(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"))
    assert table.replace(spark.range(5)) == 5
    assert table.rewrite(table.read().where("id > 2")) == 2
    with pytest.raises(Exception, match="lost"):
        table.rewrite(table.read().where(assert_true(col("id") < 4, "lost").isNull()))
    assert row_multiset(table.read()) == {(3,): 1, (4,): 1}
    assert table.rewrite(table.read().where("id > 9")) == 0
    assert table.read().columns == ["id"] and table.read().isEmpty()


def test_rewrite_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, stop_before_publishing
):
    table = Table(spark, str(tmp_path / "whole"))
    table.replace(spark.range(2))
    mtimes_before = get_parquet_mtimes(tmp_path)
    with stop_before_publishing():
        table.rewrite(table.read().where("id > 0"))
    assert (
        mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
        and table.read().count() == 2
    )


def test_rewrite_finalizes_to_table_path_without_leftover_files(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "t"))
    table.replace(spark.range(5))
    table.rewrite(table.read().where("id > 1"))
    assert sorted(
        row["id"]
        for file in get_parquet_mtimes(table.path)
        for row in pq.read_table(file).to_pylist()
    ) == [2, 3, 4]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "settle", Mock(side_effect=InterruptedError))
        table.rewrite(table.read().where("id > 3"))
    assert row_multiset(table.read()) == {(4,): 1}
    table.settle()
    assert row_multiset(spark.read.parquet(table.path).select("id")) == {(4,): 1}


def test_failed_replace_preserves_table_and_missing_file_fails_read(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"))
    table.replace(spark.range(4, numPartitions=2))
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(4).where(assert_true(col("id") < 3, "lost").isNull()))
    assert table.read().count() == 4 and not table.is_damaged()
    min(get_parquet_mtimes(table.path)).unlink()
    with pytest.raises(CorruptSnapshotError):
        table.read()


def test_small_upsert_preserves_existing_files_and_runs_are_compacted(
    spark, tmp_path, monkeypatch, stop_before_publishing
):
    monkeypatch.setattr(tables, "_RUNS_PER_MERGE", 3)
    column_types = {"key": "string", "top": "int"}
    max_expr = F.max("top").alias("top")
    table = UpsertTable(
        spark,
        str(tmp_path / "t"),
        column_types,
        lambda df: df.groupBy("key").agg(max_expr),
    )

    def upsert_batch(rows, batch_id):
        table.upsert(create_local_df(spark, rows, "key string, top int"), batch_id)

    assert table.read().isEmpty()
    upsert_batch([(str(i), 1) for i in range(400)] + [(None, 1)], 0)
    mtimes_before = get_parquet_mtimes(table.path)
    with stop_before_publishing():
        upsert_batch([("7", 5), ("7", 0)], 1)
    for _ in range(2):
        upsert_batch([("7", 5), ("7", 0)], 1)
    mtimes_after = get_parquet_mtimes(table.path)
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in mtimes_after.keys() - mtimes_before.keys()
        )
        == 1
    )

    for batch_id in range(2, 10):
        upsert_batch([("8", batch_id)], batch_id)
    assert dict(table.read().collect()) == {str(i): 1 for i in range(400)} | {
        None: 1,
        "7": 5,
        "8": 9,
    }
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batches=0-8",
        "batches=9-9",
    }
    assert {file.parent.name for file in get_parquet_mtimes(table.path)} == {
        "batches=0-8",
        "batches=9-9",
    }
    with pytest.raises(ValueError, match="checkpoint"):
        upsert_batch([("8", 0)], 0)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df, count = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert count == df.count() == 3
    assert all(
        Path(checkpoint_dir.removeprefix("file:")).as_posix() in file
        for file in df.inputFiles()
    )


def test_cleanup_removes_only_tracked_scratch_and_library_owned_folders(
    spark, tmp_path
):
    def input_file_exists(df):
        return filesystem.exists(spark, df.inputFiles()[0])

    untracked_df, _ = materialize(spark.range(1))
    with tracked_scratch(spark) as cleanup:
        first_df, last_df = (materialize(spark.range(1))[0] for _ in range(2))
        cleanup(keep_last=1)
    assert list(map(input_file_exists, (untracked_df, first_df, last_df))) == [
        True,
        False,
        True,
    ]
    assert (
        not filesystem.remove_owned_folder(
            spark, filesystem.make_owned_folder(spark, str(tmp_path))
        )
        and tmp_path.exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
