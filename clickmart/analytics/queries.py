"""Query entry points that run each analysis on the typed events in an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.analytics import (
    baskets,
    customers,
    lookalikes,
    paths,
    products,
    sessions,
)
from clickmart.config import SegmentRules
from clickmart.sources.archive import typed_events
from clickmart.sources.tables import Lakehouse


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers 1 to 5 on recency, frequency and spend, using quintiles instead of manual thresholds."""
    return customers.compute_rfm_scores(typed_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend over time for each weekly cohort of first-time buyers."""
    return customers.compute_weekly_cohorts(typed_events(spark, data_dir))


def buyer_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-repeat-purchase curve. The point where it flattens indicates the churn threshold."""
    return customers.compute_repeat_purchase_curve(typed_events(spark, data_dir))


def new_vs_returning_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily sales between first-time and returning buyers."""
    return customers.compute_sales_by_buyer_type(typed_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each date."""
    return customers.count_active_users(typed_events(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat buyer count and days between purchases for each product."""
    return products.compute_repurchase_intervals(typed_events(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by GMV for each month and main category."""
    return products.rank_monthly_bestsellers(typed_events(spark, data_dir))


def brand_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily sales per brand, with 7-day and month-to-date totals and the week-over-week ratio."""
    return products.compute_brand_trend(typed_events(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: the first 80% (A), the next 15% (B) and the rest (C)."""
    return products.compute_abc_classes(typed_events(spark, data_dir))


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product conversion before and after each price change to evaluate discounts."""
    return products.compute_price_change_impact(typed_events(spark, data_dir))


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each brand's month-over-month sales change to volume, price, new products and lost products."""
    return products.compute_sales_drivers(typed_events(spark, data_dir))


def wholesale_lookalikes(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Find sales prospects by matching non-VIP users to the VIP with the most similar product set."""
    return lookalikes.find_nearest_vips(typed_events(spark, data_dir), rules)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the session fact table, whose grain is not available from the daily funnel."""
    return (
        Lakehouse.fresh(spark)
        .table("fact_session")
        .overwrite(sessions.summarize_sessions(typed_events(spark, data_dir)))
    )


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel in which a product must be viewed, carted and purchased in order within one session."""
    return sessions.compute_strict_funnel(typed_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart abandonment rate and abandoned value for each product."""
    return sessions.compute_cart_outcomes(typed_events(spark, data_dir))


def cart_purchase_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from add-to-cart to purchase, to distinguish lost sales from delayed ones."""
    return customers.compute_cart_to_purchase_curve(typed_events(spark, data_dir))


def purchase_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the buyer's views of that product in the preceding week, across sessions."""
    return sessions.count_views_before_purchase(typed_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between event types, including session start and end."""
    return paths.compute_event_transitions(typed_events(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the browsing graph."""
    return paths.compute_product_pagerank(typed_events(spark, data_dir))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that viewing, carting or removing a product leads to a purchase within ten events."""
    return paths.compute_purchase_probability(typed_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, as bundle candidates to raise order value."""
    return baskets.find_co_purchased_products(typed_events(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in orders, as candidates for wholesale kits."""
    return baskets.find_frequent_itemsets(typed_events(spark, data_dir))
