"""Sales, funnel and RFM fact tables built from Silver events. A purchase is one item; its session is the order key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    when,
)

from clickmart.config import SegmentRules
from clickmart.functions.events import is_event_type
from clickmart.functions.money import cents
from clickmart.functions.times import utc_date
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT, VIEW_EVENT

DAILY_KEY = ("date_key", "brand", "main_category")
FUNNEL_KEY = ("date_key", "product_id", "user_id")
# Maps each count column in the funnel fact table to its event type.
FUNNEL_COUNTS = {
    "total_views": VIEW_EVENT,
    "total_add_to_carts": CART_EVENT,
    "total_purchases": PURCHASE_EVENT,
}

VIP = "VIP"
NEWBIE = "Newbie"
CHURNING = "Churning"
REGULAR = "Regular"


def purchases(events: DataFrame) -> DataFrame:
    """Filter to purchase events and add their UTC date as ``date_key``."""
    return events.filter(col("event_type") == PURCHASE_EVENT).withColumn(
        "date_key", utc_date("event_time")
    )


def latest_date(events: DataFrame) -> Column:
    """Return the UTC date of the latest event as a scalar subquery."""
    return events.agg(utc_date(F.max("event_time"))).scalar()


def build_daily_performance(events: DataFrame) -> DataFrame:
    """Aggregate GMV and orders by date, brand and main category. An order spanning several groups counts in each."""
    return purchases(events).groupBy(*DAILY_KEY).agg(*daily_sales_aggregates("price"))


def daily_sales_aggregates(amount_column: str) -> list[Column]:
    """Return the GMV and order count aggregates for the daily sales fact table."""
    return [
        F.sum(amount_column).alias("total_gmv"),
        count_distinct("user_session").alias("total_orders"),
    ]


def to_funnel_steps(events: DataFrame) -> DataFrame:
    """Project each event to the funnel fact schema. Measures that sum the fact table also accept these rows."""
    return events.select(
        utc_date("event_time").alias("date_key"),
        "product_id",
        "user_id",
        *(
            is_event_type(event_type).cast("bigint").alias(name)
            for name, event_type in FUNNEL_COUNTS.items()
        ),
    )


def aggregate_funnel(steps: DataFrame) -> DataFrame:
    """Sum rows in the funnel fact schema to one row per ``FUNNEL_KEY``."""
    return steps.groupBy(*FUNNEL_KEY).agg(
        *(F.sum(name).alias(name) for name in FUNNEL_COUNTS)
    )


def user_funnel(events: DataFrame) -> DataFrame:
    """Count views, cart additions and purchases by date, product and user. Keys with only other events get zeros."""
    return aggregate_funnel(to_funnel_steps(events))


def buyer_orders(events: DataFrame) -> DataFrame:
    """Return one row per buyer and session with the last purchase date, total spend and item count."""
    return (
        purchases(events)
        .groupBy("user_id", "user_session")
        .agg(
            F.max("date_key").alias("date_key"),
            F.sum("price").alias("monetary"),
            F.sum(cents(col("price"))).alias("monetary_cents"),
            count("*").alias("items"),
        )
    )


def buyer_totals(orders: DataFrame, as_of: Column) -> DataFrame:
    """Compute each buyer's recency (days from last purchase to ``as_of``), frequency (orders), spend and item count.

    ``orders`` is the output of ``buyer_orders``.
    """
    totals = orders.groupBy("user_id").agg(
        F.max("date_key").alias("last_purchase_date"),
        count("user_session").alias("frequency"),
        *(F.sum(name).alias(name) for name in ("monetary", "monetary_cents", "items")),
    )
    return with_recency(totals, as_of)


def with_recency(totals: DataFrame, as_of: Column) -> DataFrame:
    """Add ``calc_date`` (set to ``as_of``) and ``recency`` (days from ``last_purchase_date`` to ``calc_date``)."""
    return totals.withColumn("calc_date", as_of).withColumn(
        "recency", datediff("calc_date", "last_purchase_date")
    )


def compute_current_buyer_totals(events: DataFrame) -> DataFrame:
    """Compute ``buyer_totals`` as of the latest event of any type."""
    return buyer_totals(buyer_orders(events), latest_date(events))


def customer_segment(rules: SegmentRules = SegmentRules()) -> Column:
    """Assign a segment from the recency, frequency and monetary columns, using the first matching rule."""
    recency = col("recency")
    frequency = col("frequency")
    is_recent = recency <= rules.recent_days
    conditions = {
        VIP: is_recent
        & (frequency >= rules.vip_min_orders)
        & (col("monetary") > rules.vip_spend_above),
        NEWBIE: is_recent & (frequency == 1),
        CHURNING: recency > rules.churn_after_days,
    }
    return coalesce(
        *(when(condition, segment) for segment, condition in conditions.items()),
        lit(REGULAR),
    )


def segment_buyers(
    totals: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Build the RFM segmentation fact table from the output of ``buyer_totals``."""
    segment = customer_segment(rules).alias("customer_segment")
    return totals.select(
        "user_id", "recency", "frequency", "monetary", "calc_date", segment
    )


def build_rfm_segmentation(
    events: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Compute each buyer's RFM metrics and segment as of the latest event of any type."""
    return segment_buyers(compute_current_buyer_totals(events), rules)
