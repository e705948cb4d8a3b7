"""Run the streaming jobs to completion over an archive directory. Each function returns its job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import BlacklistRules
from clickmart.gold.upserts import funnel_table
from clickmart.sources import archive
from clickmart.sources.replay import compute_balanced_load_starts, replayed
from clickmart.sources.streams import drain
from clickmart.sources.tables import Lakehouse
from clickmart.streaming import blacklists, dedup, funnel, sales, visits


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw events that arrived within a day of their event time.

    The job depends on load order, which the archive files may not preserve, so the loads are replayed in order.
    """
    events = archive.bronze_events(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    with replayed(events, compute_balanced_load_starts(events)) as (source, loads):
        for _ in loads:
            drain(*dedup.start_bounded_dedup(source.stream(spark), lake))
    return dedup.deduplicated_events_table(lake).read(spark)


def stream_blacklist_watch(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Return the bot and spam blacklists, maintained incrementally from running counts."""
    bronze_df = archive.bronze_events(spark, data_dir, streaming=True)
    return blacklists.update_blacklists(bronze_df, Lakehouse.fresh(spark), rules)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts, sales and order counts per hour and main category."""
    lake = Lakehouse.fresh(spark)
    drain(
        sales.start_hourly_sales(
            archive.typed_events(spark, data_dir, streaming=True), lake
        )
    )
    return sales.hourly_sales_table(lake).read(spark).drop("month")


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by cart count for each 24-hour window, sliding every six hours."""
    lake = Lakehouse.fresh(spark)
    drain(
        sales.start_trending_products(
            archive.typed_events(spark, data_dir, streaming=True), lake
        )
    )
    return sales.trending_table(lake).read(spark).drop("month")


def stream_funnel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel fact table, built incrementally by replaying the archive in several loads."""
    events = archive.typed_events(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    projected_df = events.select(
        "loaded_at", "event_time", "event_type", "user_id", "product_id"
    )
    with replayed(projected_df, compute_balanced_load_starts(events)) as (
        source,
        loads,
    ):
        for _ in loads:
            drain(funnel.start_funnel_upsert(source.stream(spark), lake))
    return funnel_table(lake).read(spark)


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart event with the purchase that followed within 24 hours, if any."""
    lake = Lakehouse.fresh(spark)
    drain(
        funnel.start_cart_conversion(
            archive.typed_events(spark, data_dir, streaming=True), lake
        )
    )
    return funnel.conversions_table(lake).read(spark).drop("cart_date")


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visits, split on inactivity gaps longer than 30 minutes."""
    lake = Lakehouse.fresh(spark)
    drain(
        visits.start_user_visits(
            archive.typed_events(spark, data_dir, streaming=True), lake
        )
    )
    return visits.visits_table(lake).read(spark).drop("end_date")
