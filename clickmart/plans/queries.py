"""Queries that run the scheduled pipelines against an archive directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from clickmart.config import IngestLimits, RetryPolicy
from clickmart.functions.times import parse_event_time, utc_date
from clickmart.gold.star import build_star
from clickmart.ingest.jobs import bronze_table, load_inbox
from clickmart.plans.catalog import CatalogLayout, load_catalog, table_totals
from clickmart.plans.ingest_cycle import run_ingest_cycle
from clickmart.plans.platform import rebuild_layers, run_platform
from clickmart.plans.retention import RETENTION_DAYS, erase_inactive_users
from clickmart.silver.jobs import rebuild_silver
from clickmart.sources import archive
from clickmart.sources.exports import write_exports
from clickmart.sources.inbox import decode_lines, inbox_table
from clickmart.sources.replay import restored_topic
from clickmart.sources.tables import Lakehouse
from clickmart.sources.topic import FolderTopic
from clickmart.workspace import temporary_folder

# Disable the timeout for full-archive backfills; the default is sized for a few minutes of live traffic.
BACKFILL_RETRY = RetryPolicy(timeout_seconds=None)


def scheduled_ingest_cycle(
    spark: SparkSession, data_dir: str, limits: IngestLimits = IngestLimits()
) -> DataFrame:
    """Run ingest cycles until there is no new data; return inbox event and user counts by date and event type."""
    lines = archive.export_lines(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    inbox = lake.folder("inbox")
    with temporary_folder(spark, "cycle") as temp_dir:
        exports = f"{temp_dir}/exports"
        topic = FolderTopic(f"{temp_dir}/topic")
        write_exports(lines, exports)
        has_new_data = True
        while has_new_data:
            has_new_data = run_ingest_cycle(
                spark, exports, topic, inbox, lake, limits, BACKFILL_RETRY
            )
    return (
        decode_lines(inbox_table(inbox).read(spark))
        .select("event.*")
        .groupBy(
            utc_date(parse_event_time(col("event_time"))).alias("event_date"),
            "event_type",
        )
        .agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
    )


def topic_to_gold(
    spark: SparkSession, data_dir: str, limits: IngestLimits = IngestLimits()
) -> DataFrame:
    """Load topic messages through Bronze and Silver into the star schema; return the customer segments."""
    records = archive.topic_records(spark, data_dir)
    with restored_topic(records) as topic:
        return run_platform(spark, topic, Lakehouse.fresh(spark), limits)[
            "fact_rfm_segmentation"
        ]


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver, the reconciliation and the star schema from the raw events; return the daily sales fact."""
    return rebuild_layers(
        archive.bronze_events(spark, data_dir), Lakehouse.fresh(spark)
    )["fact_daily_performance"]


def exports_to_gold(
    spark: SparkSession, data_dir: str, limits: IngestLimits = IngestLimits()
) -> DataFrame:
    """Load CSV exports through the topic, inbox, Bronze and Silver into the star schema; return the funnel fact."""
    lines = archive.export_lines(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    with temporary_folder(spark, "cycle") as temp_dir:
        exports = f"{temp_dir}/exports"
        topic = FolderTopic(f"{temp_dir}/topic")
        inbox = f"{temp_dir}/inbox"
        write_exports(lines, exports)
        run_ingest_cycle(spark, exports, topic, inbox, lake, limits, BACKFILL_RETRY)
        load_inbox(spark, inbox, lake, limits)
    return rebuild_layers(bronze_table(lake).read(spark), lake)["fact_user_funnel"]


def inbox_to_catalog(
    spark: SparkSession,
    data_dir: str,
    table_format: str = "parquet",
    limits: IngestLimits = IngestLimits(),
) -> DataFrame:
    """Load the inbox into Bronze, Silver and Gold catalog tables twice; return their row counts and control totals.

    Each layer gets a new namespace. The second load finds no new files and must leave the totals unchanged.
    """
    lake = Lakehouse.fresh(spark)
    suffix = uuid.uuid4().hex
    namespaces = (f"{layer}_{suffix}" for layer in ("bronze", "silver", "gold"))
    layout = CatalogLayout(
        lake.folder("checkpoints"), *namespaces, table_format, lake.root
    )
    with temporary_folder(spark, "inbox") as inbox:
        inbox_table(inbox).append(
            archive.inbox_lines(spark, data_dir).select("line_text")
        )
        for _ in range(2):
            load_catalog(spark, inbox, layout, limits)
    return table_totals(spark, layout)


def inactive_user_erasure(
    spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Build all layers from a copy of the raw events, erase expired users, and return the erasure log."""
    lake = Lakehouse.fresh(spark)
    bronze = bronze_table(lake).overwrite(archive.bronze_events(spark, data_dir))
    build_star(rebuild_silver(bronze, lake), lake)
    return erase_inactive_users(spark, lake, retention_days)
