"""Tests for table storage, recovery from interrupted merges, and the temporary workspace."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from clickmart import workspace
from clickmart.session import default_settings
from clickmart.sources.files import Files
from clickmart.sources.merge import finish_interrupted_merge, merge_into
from clickmart.sources.streams import Batch
from clickmart.sources.tables import MissingTableError, Table
from tests.compare import assert_rows_equal
from tests.failures import (
    INJECTED_FAILURE_MESSAGE,
    changed_folders,
    list_data_files,
    with_failing_task,
    stopped,
)
from tests.rows import make_arrow_table, day, make_df

COUNTS_SCHEMA = "n int, date date"
EXISTING_ROWS = [(1, day(0)), (2, day(1)), (3, None)]


@pytest.fixture
def dated(spark, lake) -> Table:
    table = lake.table("counts", COUNTS_SCHEMA, "date")
    table.overwrite(make_df(spark, EXISTING_ROWS, COUNTS_SCHEMA))
    return table


def plus_ten(stored):
    return stored.withColumn("n", col("n") + 10)


def test_unwritten_table_reads_as_empty(spark, lake):
    df = lake.table("counts", COUNTS_SCHEMA, "date").read(spark)
    assert (df.dtypes, df.count()) == ([("n", "int"), ("date", "date")], 0)


def test_overwrite_removes_all_existing_partitions(spark, dated):
    with default_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert_rows_equal(
            dated.overwrite(make_df(spark, [(9, day(5))], COUNTS_SCHEMA)), [(9, day(5))]
        )


@pytest.mark.parametrize("partition_by", [[], ["date"]])
def test_failed_write_preserves_existing_rows(spark, lake, partition_by):
    table = lake.table("counts", COUNTS_SCHEMA, *partition_by)
    df = make_df(spark, EXISTING_ROWS, COUNTS_SCHEMA)
    table.overwrite(df)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.overwrite(with_failing_task(plus_ten(df)))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        merge_into(spark, table, lambda stored: with_failing_task(plus_ten(stored)))
    finish_interrupted_merge(spark, table)
    assert_rows_equal(table.required(spark).read(spark), EXISTING_ROWS)
    assert_rows_equal(table.overwrite(df.limit(0)), [])


def test_table_exists_only_after_successful_write_even_if_empty(spark, lake):
    table = lake.table("counts", COUNTS_SCHEMA)
    df = make_df(spark, EXISTING_ROWS, COUNTS_SCHEMA)
    with pytest.raises(MissingTableError):
        table.required(spark)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.overwrite(with_failing_task(df))
    with pytest.raises(MissingTableError):
        table.required(spark)
    table.overwrite(df.limit(0))
    assert table.required(spark).read(spark).isEmpty()


def test_overwrite_replaces_appended_batches_and_files_from_other_writers(spark, lake):
    table = lake.table("counts", COUNTS_SCHEMA)
    df = make_df(spark, EXISTING_ROWS, COUNTS_SCHEMA)
    df.write.parquet(table.path)
    assert_rows_equal(
        table.overwrite(table.read(spark).filter("n = 1")), EXISTING_ROWS[:1]
    )
    table.append_once(df, "first")
    assert_rows_equal(table.overwrite(df.filter("n = 2")), EXISTING_ROWS[1:2])


def test_merge_updates_table_created_by_another_writer(spark, lake):
    table = lake.table("counts", COUNTS_SCHEMA)
    Path(table.path).mkdir(parents=True)
    pq.write_table(
        make_arrow_table(EXISTING_ROWS, COUNTS_SCHEMA), f"{table.path}/theirs.parquet"
    )
    merge_into(spark, table, plus_ten)
    assert_rows_equal(table.read(spark), [(n + 10, date) for n, date in EXISTING_ROWS])


def test_read_partitions_scans_only_requested_partitions(spark, dated):
    df = dated.read_partitions(spark, ["2024-01-01", None, "1999-01-01"])
    assert_rows_equal(df, [(1, day(0)), (3, None)])
    assert len(df.inputFiles()) == 2


def test_append_does_not_commit_orphan_files_from_killed_job(spark, dated):
    orphan_dir = Path(dated.path, "_temporary/0/task_of_a_killed_job/date=2024-01-01")
    orphan_dir.mkdir(parents=True)
    shutil.copy(
        min(list_data_files(dated.path)), orphan_dir / "part-left-behind.parquet"
    )
    dated.append(make_df(spark, [(4, day(0))], COUNTS_SCHEMA))
    assert_rows_equal(dated.read(spark), [*EXISTING_ROWS, (4, day(0))])


def test_append_once_is_idempotent_and_atomic(spark, lake):
    table = lake.table("counts", COUNTS_SCHEMA)
    df = make_df(spark, EXISTING_ROWS, COUNTS_SCHEMA)
    with stopped(Files, "move"):
        table.append_once(df, "first")
    assert table.read(spark).isEmpty()
    assert [
        table.append_once(df, batch_name) for batch_name in ("first", "first", "second")
    ] == [True, False, True]
    assert_rows_equal(table.read(spark), EXISTING_ROWS * 2)


def test_append_once_recovers_from_partial_move(spark, lake):
    table = lake.table("counts", COUNTS_SCHEMA)
    df = make_df(spark, EXISTING_ROWS, COUNTS_SCHEMA)
    with stopped(Files, "move"):
        table.append_once(df, "first")
    staged_file = min(Path(table.path).rglob("part-*"))
    target_dir = Path(table.path, "first")
    target_dir.mkdir()
    staged_file.rename(target_dir / staged_file.name)
    table.append_once(df, "first")
    assert_rows_equal(table.read(spark), EXISTING_ROWS)


def test_merge_rewrites_only_target_partitions_and_can_empty_a_partition(spark, dated):
    with changed_folders(dated.path) as changed_partitions:
        merge_into(
            spark,
            dated,
            lambda stored: plus_ten(stored.filter("n = 3")),
            ["2024-01-01", None],
        )
    assert_rows_equal(dated.read(spark), [(2, day(1)), (13, None)])
    assert "date=2024-01-02" not in changed_partitions


@pytest.mark.parametrize(
    ("owner", "step", "after", "on_call"),
    [
        *((Files, "write_bytes", False, call) for call in (1, 2, 3)),
        *((Table, "replace_partitions", after, 1) for after in (False, True)),
    ],
)
def test_merge_applies_exactly_once_regardless_of_failure_point(
    spark, dated, owner, step, after, on_call
):
    def merge_second_batch():
        dates = ["2024-01-01", "2024-01-03", None]
        merge_into(
            spark,
            dated,
            lambda stored: plus_ten(stored.filter("n <> 4")),
            dates,
            Batch("stream", 1),
        )

    dated.append(make_df(spark, [(4, day(2))], COUNTS_SCHEMA))
    merge_into(spark, dated, plus_ten, [None], Batch("stream", 0))
    with stopped(owner, step, after, on_call):
        merge_second_batch()
    for _ in range(2):
        merge_second_batch()
    assert_rows_equal(dated.read(spark), [(11, day(0)), (2, day(1)), (23, None)])


def test_merge_recovers_from_crash_between_partition_swaps(spark, dated, tmp_path):
    with stopped(Table, "replace_partitions"):
        merge_into(spark, dated, plus_ten, batch=Batch("stream", 0))
    # Simulate an interrupted commit: one partition replaced, one removed but not replaced, and one untouched.
    table_dir = Path(dated.path)
    staging_dir = Path(dated.path, ".spark-staging-killed")
    plus_ten(dated.read(spark)).write.parquet(str(staging_dir), partitionBy="date")
    for partition in ("date=2024-01-01", "date=2024-01-02"):
        (table_dir / partition).rename(tmp_path / partition)
    (staging_dir / "date=2024-01-01").rename(table_dir / "date=2024-01-01")
    for batch_id in (0, 1):
        merge_into(spark, dated, plus_ten, batch=Batch("stream", batch_id))
    assert_rows_equal(dated.read(spark), [(n + 20, date) for n, date in EXISTING_ROWS])


def test_merge_writes_once_and_updates_only_rows_with_matching_keys(
    spark, dated, monkeypatch
):
    original_save, writes = DataFrameWriter.save, []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda *args, **kwargs: writes.append(original_save(*args, **kwargs)),
    )
    merge_into(spark, dated, plus_ten, keys=make_df(spark, [(None,)], "date date"))
    assert len(writes) == 1
    assert_rows_equal(dated.read(spark), [*EXISTING_ROWS[:2], (13, None)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_catalog_tables_are_refreshed_after_append(spark, lake, file_format):
    database = f"shop_{file_format}"
    spark.sql(f"CREATE DATABASE {database}")
    lake = replace(lake, format=file_format, database=database)
    df = make_df(spark, EXISTING_ROWS, COUNTS_SCHEMA)
    for batch_id, batch_df in enumerate([df.filter("n = 1"), df.filter("n > 1")]):
        lake.table("plain", COUNTS_SCHEMA).append_once(batch_df, f"load-{batch_id}")
        lake.table("by_date", COUNTS_SCHEMA, "date").append(batch_df)
        assert (
            spark.read.table(f"{database}.plain").count()
            == spark.read.table(f"{database}.by_date").count()
        )
    assert_rows_equal(
        spark.sql(f"FROM {database}.plain UNION ALL FROM {database}.by_date"),
        EXISTING_ROWS * 2,
    )


def test_layer_rejects_conflicting_load_mode(spark, lake):
    lake.claim(spark, "silver", "rebuild")
    lake.claim(spark, "silver", "rebuild")
    with pytest.raises(ValueError, match="'rebuild', not 'stream'"):
        lake.claim(spark, "silver", "stream")


def test_workspace_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unrelated_file = tmp_path / "not ours"
    unrelated_file.write_text("")
    with workspace.temporary_folder(session, "step") as temp_dir:
        assert_rows_equal(
            workspace.materialize(session.range(2), temp_dir), [(0,), (1,)]
        )
        assert len(list_data_files(tmp_path)) > 1
    assert list_data_files(tmp_path) == {unrelated_file}


def test_workspace_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(spark)


def test_default_settings_preserve_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_dictionary_encoding_and_statistics_are_disabled_only_for_plain_columns(
    spark, lake
):
    table = replace(lake.table("visits"), plain_columns=("user_id",))
    rows = [("u", "acme")] * 50
    assert_rows_equal(
        table.overwrite(
            make_df(spark, rows, "user_id string, brand string").coalesce(1)
        ),
        rows,
    )
    (file,) = list_data_files(table.path)
    columns = map(pq.read_metadata(file).row_group(0).column, range(2))
    assert [
        (column.has_dictionary_page, column.is_stats_set) for column in columns
    ] == [(False, False), (True, True)]
