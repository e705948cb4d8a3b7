"""Approximate queries over an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import BlacklistRules
from clickmart.sketches import distinct, distributions
from clickmart.sources.archive import bronze_events, typed_events
from clickmart.sources.tables import Lakehouse


def approx_bot_users(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Detect bots using bounded memory per user; results near the threshold may differ from the exact query."""
    return distinct.detect_likely_bots(bronze_events(spark, data_dir), rules)


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per date and brand, then merge them to estimate users and orders at every rollup level."""
    daily_sketches = distinct.daily_reach(typed_events(spark, data_dir))
    return distinct.compute_reach_rollup(
        Lakehouse.fresh(spark).table("daily_reach").overwrite(daily_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly order value percentiles, since a few wholesale orders can skew the average."""
    return distributions.estimate_order_value_quantiles(typed_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users, sessions and products that each account for at least 0.5% of raw traffic."""
    return distributions.find_heavy_hitters(bronze_events(spark, data_dir))
