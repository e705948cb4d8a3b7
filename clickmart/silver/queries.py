"""Entry points that run the Silver jobs and reports on the raw events in an archive folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import BlacklistRules
from clickmart.schemas import EVENT_KEY, SILVER_COLUMNS
from clickmart.silver import blacklists, incremental, jobs, reports
from clickmart.silver.cleaning import clean_events
from clickmart.sources import archive
from clickmart.sources.replay import (
    DEFAULT_LOAD_STARTS,
    filter_by_load_date,
    replayed,
    split_loads,
)
from clickmart.sources.streams import process_all_available
from clickmart.sources.tables import Lakehouse
from clickmart.workspace import materialize, temporary_folder


def bot_users(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """List the users whose events per session exceed the bot threshold."""
    return blacklists.detect_bots(
        blacklists.to_activity_counts(archive.bronze_events(spark, data_dir)), rules
    )


def spam_sessions(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """List the sessions that exceed the cart threshold with no views or purchases."""
    return blacklists.spam(
        blacklists.to_activity_counts(archive.bronze_events(spark, data_dir)), rules
    )


def blacklist_impact(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Report how much traffic and value the blacklists remove for each event type."""
    bronze = archive.bronze_events(spark, data_dir)
    return reports.compute_blacklist_impact(
        bronze, jobs.refresh_blacklists(bronze, Lakehouse.fresh(spark), rules)
    )


def blacklist_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what stricter and looser bot and spam thresholds would remove."""
    return reports.sweep_blacklist_thresholds(archive.bronze_events(spark, data_dir))


def blacklist_changes(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Report when each user and session was blacklisted or cleared, which indicates how often Silver needs repair."""
    return reports.compute_blacklist_changes(
        archive.bronze_events(spark, data_dir), rules
    )


def silver_rebuild(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Rebuild Silver from all raw events, making it independent of arrival order."""
    return jobs.rebuild_silver(
        archive.bronze_events(spark, data_dir), Lakehouse.fresh(spark), rules
    )


def silver_stream(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Build the blacklists from all raw events, stream the cleaned events into Silver and return the table."""
    bronze = archive.bronze_events(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    blacklist = jobs.refresh_blacklists(bronze, lake, rules)
    jobs.stream_silver(
        archive.bronze_events(spark, data_dir, streaming=True), blacklist, bronze, lake
    )
    return jobs.silver_table(lake).read(spark)


def silver_incremental_runs(
    spark: SparkSession,
    data_dir: str,
    rules: BlacklistRules = BlacklistRules(),
    load_starts: Sequence[dt.date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Load Silver incrementally after each Bronze load and return its events with their ``run_no``."""
    lake = Lakehouse.fresh(spark)
    with replayed(archive.bronze_events(spark, data_dir), load_starts) as (
        bronze,
        load_numbers,
    ):
        for run_no in load_numbers:
            incremental.load_silver(spark, bronze, lake, run_no, rules)
    return (
        incremental.partitioned_silver_table(lake)
        .read(spark)
        .select(*SILVER_COLUMNS, "run_no")
    )


def silver_continuous_load(
    spark: SparkSession,
    data_dir: str,
    rules: BlacklistRules = BlacklistRules(),
    load_starts: Sequence[dt.date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Load Silver continuously while replaying Bronze loads, and return its events with their micro-batch number."""
    lake = Lakehouse.fresh(spark)
    with replayed(archive.bronze_events(spark, data_dir), load_starts) as (
        bronze,
        load_numbers,
    ):
        load_query, blacklist_query = incremental.start_continuous_load(
            bronze.stream(spark), lake, rules, every="100 milliseconds"
        )
        try:
            for _ in load_numbers:
                process_all_available(load_query)
        finally:
            load_query.stop()
            blacklist_query.stop()
    return (
        incremental.partitioned_silver_table(lake)
        .read(spark)
        .select(*SILVER_COLUMNS, "run_no")
    )


def silver_blacklist_repair(
    spark: SparkSession,
    data_dir: str,
    rules: BlacklistRules = BlacklistRules(),
    load_starts: Sequence[dt.date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Load Silver incrementally, repair it using the final blacklists and return the deleted and restored events."""
    bronze = archive.bronze_events(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    loads = split_loads(bronze, load_starts)
    for run_no, (new_rows, end_date) in enumerate(zip(loads, [*load_starts, None]), 1):
        incremental.append_run(
            new_rows, filter_by_load_date(bronze, None, end_date), lake, run_no, rules
        )
    return incremental.repair_silver(bronze, lake, len(loads) + 1, rules).select(
        *EVENT_KEY, "change_kind"
    )


def monthly_reconciliation(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Reconcile Bronze and Silver row counts by month."""
    bronze = archive.bronze_events(spark, data_dir)
    blacklist = jobs.refresh_blacklists(bronze, Lakehouse.fresh(spark), rules)
    return reports.reconcile(bronze, clean_events(bronze, blacklist))


def silver_drop_reasons(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Quarantine the raw rows rejected during cleaning, and count all rows by month and outcome."""
    bronze = archive.bronze_events(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    with temporary_folder(spark, "judged") as folder:
        classified_rows = materialize(
            reports.classify_raw_rows(
                bronze, jobs.refresh_blacklists(bronze, lake, rules)
            ),
            folder,
        )
        rejected_rows = lake.table("removed_events").overwrite(
            reports.find_rejected_rows(classified_rows)
        )
        return materialize(reports.count_outcomes(classified_rows, rejected_rows))
