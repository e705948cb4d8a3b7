"""End-to-end pipeline from the topic to the star schema.

Bronze ingests each message exactly once and every other layer is derived from it, so a failure at any stage can be
recovered by rerunning the same entry point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import BlacklistRules, IngestLimits, SegmentRules
from clickmart.gold.star import StarSchema, build_star, start_star_refresh, read_star
from clickmart.ingest.jobs import bronze_table, drain_topic_to_bronze
from clickmart.silver.jobs import read_silver_stream, rebuild_silver, stream_silver
from clickmart.silver.reports import reconcile
from clickmart.sources.streams import drain
from clickmart.sources.tables import Lakehouse
from clickmart.sources.topic import Topic
from clickmart.streaming.blacklists import update_blacklists


def run_platform(
    spark: SparkSession,
    topic: Topic,
    lake: Lakehouse,
    limits: IngestLimits = IngestLimits(),
    blacklist_rules: BlacklistRules = BlacklistRules(),
    segment_rules: SegmentRules = SegmentRules(),
    incremental: bool = False,
) -> StarSchema:
    """Append new messages to Bronze, rebuild or refresh the downstream layers, and return the Gold tables by name."""
    drain_topic_to_bronze(spark, topic, lake, limits)
    if incremental:
        return refresh_layers(spark, lake, blacklist_rules, segment_rules)
    return rebuild_layers(
        bronze_table(lake).read(spark), lake, blacklist_rules, segment_rules
    )


def refresh_layers(
    spark: SparkSession,
    lake: Lakehouse,
    blacklist_rules: BlacklistRules = BlacklistRules(),
    segment_rules: SegmentRules = SegmentRules(),
) -> StarSchema:
    """Incrementally update the blacklists, Silver and the star schema from new Bronze rows.

    Unlike a full rebuild, this does not re-evaluate earlier events against the updated blacklists.
    """
    bronze = bronze_table(lake)
    blacklist_entries = update_blacklists(bronze.stream(spark), lake, blacklist_rules)
    stream_silver(bronze.stream(spark), blacklist_entries, bronze.read(spark), lake)
    drain(start_star_refresh(read_silver_stream(spark, lake), lake, segment_rules))
    return read_star(spark, lake)


def rebuild_layers(
    bronze: DataFrame,
    lake: Lakehouse,
    blacklist_rules: BlacklistRules = BlacklistRules(),
    segment_rules: SegmentRules = SegmentRules(),
) -> StarSchema:
    """Rebuild Silver, the monthly reconciliation and the star schema from ``bronze``."""
    silver = rebuild_silver(bronze, lake, blacklist_rules)
    lake.table("monthly_reconciliation").overwrite(reconcile(bronze, silver))
    return build_star(silver, lake, segment_rules)
