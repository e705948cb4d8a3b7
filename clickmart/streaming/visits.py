"""Sessionize each user's events into visits by inactivity gap, ignoring session tokens.

Spark's session windows require a watermark, which drops late events, and sort all of a user's events in one
task. Instead, visits are stored as time intervals that later batches can extend or merge.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, exists, lit
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.events import count_event_type, has_time, sum_sales
from clickmart.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    add_seconds,
    time_bucket,
    utc_date,
)
from clickmart.schemas import PURCHASE_EVENT
from clickmart.sources.merge import finish_interrupted_merge, merge_into
from clickmart.sources.streams import Batch, start_foreach_batch
from clickmart.sources.tables import Lakehouse, Table, collect_partition_values
from clickmart.workspace import cached

MAX_GAP_SECONDS = 30 * 60


def visits_table(lake: Lakehouse) -> Table:
    """Return the table of visits, including open ones, partitioned by the date of their last event."""
    schema = "user_id string, started_at timestamp, ended_at timestamp, events bigint, purchases bigint, gmv double"
    return lake.table("user_visits", f"{schema}, end_date date", "end_date")


def build_visit_fragments(
    events: DataFrame, max_pause_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each user's events into time buckets of ``max_pause_seconds``, so no bucket spans two visits.

    This bounds the number of rows per user per day, regardless of event volume.
    """
    return (
        events.filter(has_time())
        .groupBy("user_id", time_bucket("event_time", max_pause_seconds).alias("slot"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("events"),
            count_event_type(PURCHASE_EVENT).alias("purchases"),
            sum_sales().alias("gmv"),
        )
        .drop("slot")
        .withColumn("end_date", utc_date("ended_at"))
    )


def merge_intervals(
    intervals: DataFrame, max_pause_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge each user's fragments and visits that overlap or are at most ``max_pause_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    gap_seconds = seconds_between(
        F.max("ended_at").over(user_window.rowsBetween(Window.unboundedPreceding, -1)),
        "started_at",
    )
    return (
        intervals.withColumn("after_break", gap_seconds > max_pause_seconds)
        .withColumn("visit", count_if("after_break").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in ("events", "purchases", "gmv")),
            F.max("end_date").alias("end_date"),
        )
        .drop("visit")
    )


def merge_visits(
    events: DataFrame,
    batch: Batch,
    lake: Lakehouse,
    max_pause_seconds: int = MAX_GAP_SECONDS,
) -> None:
    """Merge a batch of events into the visits table, skipping batches that were already merged."""
    spark = events.sparkSession
    table = visits_table(lake)
    finish_interrupted_merge(spark, table)
    with cached(build_visit_fragments(events, max_pause_seconds)) as fragments:
        dates = _find_affected_dates(fragments, table, max_pause_seconds)
        users = fragments.select("user_id")
        merge_into(
            spark,
            table,
            lambda existing_df: merge_intervals(
                existing_df.unionByName(fragments), max_pause_seconds
            ),
            dates,
            batch,
            users,
        )


def start_user_visits(
    events: DataFrame,
    lake: Lakehouse,
    max_pause_seconds: int = MAX_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each batch of events into the visits table."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_visits(batch_df, batch, lake, max_pause_seconds)

    projected_df = events.select("user_id", "event_time", "event_type", "price")
    return start_foreach_batch(
        projected_df, write_batch, lake.checkpoint("user_visits"), every
    )


def _find_affected_dates(
    fragments: DataFrame, table: Table, max_pause_seconds: int
) -> list[str]:
    """Return the partition dates of ``fragments`` and of existing visits within ``max_pause_seconds`` of those dates.

    A late event must not trigger a rewrite of every later partition, but its visit may end on any later date.
    """
    spark = fragments.sparkSession
    batch_dates = collect_partition_values(fragments, "end_date")
    existing_dates = table.stored_partitions(spark)
    if not batch_dates or not existing_dates:
        return batch_dates
    min_date = dt.date.fromisoformat(min(batch_dates)) - dt.timedelta(
        days=math.ceil(max_pause_seconds / SECONDS_PER_DAY)
    )
    lower_bound = utc_date(add_seconds("started_at", -max_pause_seconds))
    upper_bound = utc_date(add_seconds("ended_at", max_pause_seconds))
    overlaps_batch = exists(
        lit(batch_dates).cast("array<date>"),
        lambda date: date.between(lower_bound, upper_bound),
    )
    candidate_visits = table.read_partitions(
        spark, {date for date in existing_dates if date >= min_date.isoformat()}
    )
    return sorted(
        {
            *batch_dates,
            *collect_partition_values(
                candidate_visits.filter(overlaps_batch), "end_date"
            ),
        }
    )
