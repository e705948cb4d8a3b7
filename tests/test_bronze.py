"""Test that bronze compaction preserves every row exactly."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from clickmart.bronze import compaction, queries
from clickmart.bronze.sql import ROWS_PER_EVENT_DATE
from clickmart.sources.archive import bronze_events
from clickmart.sources.tables import Table, ValidationError
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.failures import list_data_files


def test_compaction_preserves_all_rows_and_is_idempotent(spark, lake, awkward):
    bronze_df = bronze_events(spark, awkward)
    table = compaction.compacted_table(lake)
    for _ in range(2):
        compaction.compact(bronze_df, lake, max_rows_per_file=200)
    assert_rows_equal(table.read(spark).drop("event_date"), collect_rows(bronze_df))
    files = list_data_files(table.path)
    assert max(pq.read_metadata(file).num_rows for file in files) == 200
    files_per_date = Counter(file.parent for file in files).values()
    assert_rows_equal(
        compaction.summarize_compacted_partitions(spark, lake).select("file_count"),
        [(count,) for count in files_per_date],
    )


def test_partition_summary_matches_source_row_counts(spark, awkward, empty):
    for data_dir in (awkward, empty):
        assert_matches_sql(
            queries.bronze_compaction(spark, data_dir).drop("file_count"),
            ROWS_PER_EVENT_DATE,
            data_dir,
        )


def test_compaction_raises_on_row_count_mismatch(spark, lake, awkward, monkeypatch):
    original_overwrite = Table.overwrite
    monkeypatch.setattr(
        Table, "overwrite", lambda table, df: original_overwrite(table, df.limit(5))
    )
    with pytest.raises(ValidationError, match="holds 5 rows"):
        compaction.compact(bronze_events(spark, awkward), lake)
