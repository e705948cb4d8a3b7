"""Backfill by replaying an archive through the incremental jobs in its original load order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col

from clickmart.functions.times import utc_date, utc_midnight
from clickmart.session import get_parallelism
from clickmart.sources.files import Files
from clickmart.sources.tables import Table
from clickmart.sources.topic import FolderTopic
from clickmart.workspace import SPLITTABLE_PARQUET_OPTIONS, temporary_folder

# Default UTC start dates of the second and third loads of a backfill.
DEFAULT_LOAD_STARTS = (dt.date(2024, 1, 1), dt.date(2024, 2, 1))

BACKFILL_ROWS_PER_CORE = 500_000


def filter_by_load_date(
    events: DataFrame, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Return the events loaded in the UTC date range [``start``, ``end``). None leaves that side unbounded."""
    if start:
        events = events.filter(col("loaded_at") >= utc_midnight(start))
    return events.filter(col("loaded_at") < utc_midnight(end)) if end else events


def split_loads(events: DataFrame, load_starts: Sequence[dt.date]) -> list[DataFrame]:
    """Split ``events`` by ``loaded_at`` into one load before the first start date and one load per start date."""
    return [
        filter_by_load_date(events, start, end)
        for start, end in pairwise([None, *load_starts, None])
    ]


def compute_balanced_load_starts(events: DataFrame) -> list[dt.date]:
    """Return start dates that split ``events`` roughly in half, or into more loads if half exceeds cluster capacity."""
    rows_per_date = sorted(events.groupBy(utc_date("loaded_at")).count().collect())
    target_rows = min(
        sum(row_count for _, row_count in rows_per_date) / 2,
        _max_backfill_rows(events.sparkSession),
    )
    load_starts, rows_in_load = [], 0
    for date, row_count in rows_per_date:
        if rows_in_load >= target_rows:
            load_starts.append(date)
            rows_in_load = 0
        rows_in_load += row_count
    return load_starts


@contextmanager
def replayed(
    events: DataFrame, load_starts: Sequence[dt.date]
) -> Iterator[tuple[Table, Iterator[int]]]:
    """Yield an empty temporary table and an iterator that publishes each load to it and yields its 1-based number.

    The loads match those of ``split_loads``, but are partitioned in a single pass over ``events``.
    """
    files = Files(events.sparkSession)
    preceding_starts = F.filter(
        array(*map(utc_midnight, load_starts)), lambda start: start <= col("loaded_at")
    )
    with temporary_folder(events.sparkSession, "replay") as folder:
        staging_dir = f"{folder}/waiting"
        feed = Table(f"{folder}/feed", events.schema)
        numbered = events.withColumn("load_no", array_size(preceding_starts) + 1)
        numbered.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(
            staging_dir, partitionBy="load_no"
        )
        files.make_folder(feed.path)

        def publish_load(load_no: int) -> int:
            if files.exists(f"{staging_dir}/load_no={load_no}"):
                files.move(
                    f"{staging_dir}/load_no={load_no}", f"{feed.path}/load-{load_no}"
                )
            else:
                # An empty load still needs a batch so that later batches stay aligned with their loads.
                feed.append_once(events.limit(0), f"load-{load_no}")
            return load_no

        yield feed, map(publish_load, range(1, len(load_starts) + 2))


@contextmanager
def restored_topic(records: DataFrame) -> Iterator[FolderTopic]:
    """Yield a temporary topic containing the archived ``records`` at their original partitions and offsets."""
    with temporary_folder(records.sparkSession, "topic") as folder:
        topic = FolderTopic(folder)
        topic.table.append(records)
        yield topic


def _max_backfill_rows(spark: SparkSession) -> int:
    return BACKFILL_ROWS_PER_CORE * get_parallelism(spark)
