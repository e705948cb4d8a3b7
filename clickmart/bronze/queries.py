"""Reports and maintenance jobs for the raw events in an archive directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickmart.bronze import abuse, compaction, quality
from clickmart.config import BlacklistRules
from clickmart.sources.archive import bronze_events
from clickmart.sources.tables import Lakehouse


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and parse failures of each raw column before cleaning."""
    return quality.profile_columns(bronze_events(spark, data_dir))


def recoverable_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing category codes that could be imputed from other events with the same category ID."""
    return quality.find_missing_category_codes(bronze_events(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once. Their time spread indicates the required deduplication window."""
    return quality.find_duplicate_events(bronze_events(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per event date, which indicates when daily metrics can be considered final."""
    return quality.compute_ingestion_lag(bronze_events(spark, data_dir))


def load_volume_alerts(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Compare daily load volume with its weekday baseline to detect a stalled feed or a spike in duplicates.

    The report runs through ``as_of``, which defaults to yesterday in UTC, the last complete day.
    """
    yesterday = dt.datetime.now(dt.UTC).date() - dt.timedelta(days=1)
    return quality.compute_load_volumes(
        bronze_events(spark, data_dir), as_of or yesterday
    )


def burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with more than 100 events in one second, which a per-user average can hide."""
    return abuse.detect_session_bursts(bronze_events(spark, data_dir))


def linked_accounts(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Find groups of accounts that share sessions and flag the known bots among them."""
    return abuse.detect_account_rings(bronze_events(spark, data_dir), rules)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze into a few files per event date and return a summary of each partition."""
    lake = Lakehouse.fresh(spark)
    compaction.compact(bronze_events(spark, data_dir), lake)
    return compaction.summarize_compacted_partitions(spark, lake)
