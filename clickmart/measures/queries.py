"""Dashboard metric queries over the typed events in an archive directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import SegmentRules
from clickmart.gold import dimensions, facts
from clickmart.measures import funnel, order_value, segments
from clickmart.session import run_concurrently
from clickmart.sources.archive import typed_events
from clickmart.workspace import materialize


def aov_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's average order value (AOV) per brand from the daily sales fact table."""
    return order_value.compute_dashboard_aov(
        facts.build_daily_performance(typed_events(spark, data_dir)), ["brand"]
    )


def aov_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, order count and AOV by time, category and brand, including the grand total."""
    return order_value.compute_dashboard_drilldown(
        facts.build_daily_performance(typed_events(spark, data_dir))
    )


def aov_exact_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AOV from distinct order counts over a cube of month, category and brand."""
    return order_value.compute_exact_aov(typed_events(spark, data_dir))


def free_shipping_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that qualify, or nearly qualify, for each candidate free-shipping threshold."""
    return order_value.evaluate_shipping_thresholds(typed_events(spark, data_dir))


def checkout_by_cart_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checkout rates by cart value to test whether shipping costs drive cart abandonment."""
    return order_value.compute_checkout_rates(typed_events(spark, data_dir))


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view, cart and purchase counts and conversion rates, by month and overall."""
    return funnel.compute_monthly_rates(
        facts.to_funnel_steps(typed_events(spark, data_dir))
    )


def funnel_by_weekday_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the funnel by weekday, current brand and buyer status using all three dimension tables."""
    events = typed_events(spark, data_dir)
    builders = {
        "dim_product": dimensions.products,
        "dim_user": dimensions.users,
        "dim_date": dimensions.dates,
    }
    dim_tables = run_concurrently(
        spark, [partial(materialize, build(events)) for build in builders.values()]
    )
    return funnel.aggregate_by_weekday_and_brand(
        facts.to_funnel_steps(events), dict(zip(builders, dim_tables))
    )


def segment_conversion(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Compare each customer segment's conversion rate with the overall rate."""
    events = typed_events(spark, data_dir)
    return segments.conversion(
        facts.to_funnel_steps(events), facts.build_rfm_segmentation(events, rules)
    )


def segment_brand_mix(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Compute brand affinity per segment to guide the choice of a wholesale assortment."""
    return segments.compute_brand_mix(typed_events(spark, data_dir), rules)


def wholesale_leads(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Return sales leads: VIP buyers ranked by spend, with basket size and top brand."""
    return segments.rank_vips(typed_events(spark, data_dir), rules)


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Count buyers' segment transitions between consecutive month-end snapshots."""
    return segments.count_segment_transitions(typed_events(spark, data_dir), rules)
