"""Average order value (AOV) and free-shipping threshold analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    grouping_id,
    inline,
    lit,
    month,
    quarter,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from clickmart.functions.events import (
    count_event_type,
    has_session,
    is_event_type,
    when_event_type,
    sum_or_zero,
)
from clickmart.functions.money import cents
from clickmart.functions.times import month_label
from clickmart.gold.facts import purchases
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT, REMOVE_FROM_CART_EVENT

DRILLDOWN_LEVELS = ("year", "quarter", "month", "main_category", "brand")
SHIPPING_THRESHOLDS_CENTS = (1000, 1500, 2000, 2500, 3000, 4000, 5000)


def with_aov(totals_df: DataFrame) -> DataFrame:
    """Add ``aov`` as ``gmv`` divided by ``order_count``, or null when there are no orders."""
    return totals_df.withColumn("aov", try_divide("gmv", "order_count"))


def compute_dashboard_aov(
    daily_sales_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute AOV from the daily sales fact table, grouped by any of its keys or ``DRILLDOWN_LEVELS``.

    AOV is total GMV divided by total orders. An order spanning several fact rows is counted in each, so this
    understates ``compute_exact_aov``. In exchange, GMV and order counts are additive across groups.
    """
    return with_aov(
        _with_calendar_columns(daily_sales_df)
        .groupBy(*group_cols)
        .agg(*_daily_total_exprs())
    )


def compute_dashboard_drilldown(daily_sales_df: DataFrame) -> DataFrame:
    """Roll up ``compute_dashboard_aov`` over ``DRILLDOWN_LEVELS``; ``depth`` is each row's number of grouping levels."""
    depth = len(DRILLDOWN_LEVELS) - bit_count(grouping_id())
    totals_df = (
        _with_calendar_columns(daily_sales_df)
        .rollup(*DRILLDOWN_LEVELS)
        .agg(depth.alias("depth"), *_daily_total_exprs())
    )
    return with_aov(totals_df.select("depth", *DRILLDOWN_LEVELS, "gmv", "order_count"))


def compute_exact_aov(events_df: DataFrame) -> DataFrame:
    """Compute AOV and buyers over a cube of month, category and brand, counting each order once. Null means "all"."""
    # Pre-aggregate the items, because the cube replicates every row for each grouping set and each distinct count.
    preaggregated_df = (
        purchases(events_df)
        .groupBy(
            trunc("date_key", "month").alias("month"),
            "main_category",
            "brand",
            "user_session",
            "user_id",
        )
        .agg(F.sum("price").alias("gmv"))
        .withColumn("month_year", coalesce(month_label("month"), lit("unknown")))
    )
    return with_aov(
        preaggregated_df.cube("month_year", "main_category", "brand").agg(
            F.sum("gmv").alias("gmv"),
            count_distinct("user_session").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
        )
    )


def orders(events_df: DataFrame) -> DataFrame:
    """Return one row per session with a purchase, with its order value in cents and earliest purchase date."""
    return (
        purchases(events_df)
        .filter(has_session())
        .groupBy("user_session")
        .agg(
            F.sum(cents(col("price"))).alias("value_cents"),
            F.min("date_key").alias("date_key"),
        )
    )


def evaluate_shipping_thresholds(
    events_df: DataFrame,
    thresholds_cents: Sequence[int] = SHIPPING_THRESHOLDS_CENTS,
    near_percent: int = 80,
) -> DataFrame:
    """For each threshold, count qualifying and near-qualifying orders, and sum the shortfall of the latter.

    A near-qualifying order is below the threshold but reaches at least ``near_percent`` percent of it.
    """
    order_value = col("value_cents")

    def build_threshold_metrics(threshold: int) -> Column:
        qualifying_count = count_if(order_value >= threshold)
        is_near = (order_value >= threshold * near_percent / 100) & (
            order_value < threshold
        )
        return struct(
            lit(threshold).alias("threshold_cents"),
            qualifying_count.alias("qualifying_orders"),
            try_divide(qualifying_count, count("*")).alias("qualifying_share"),
            count_if(is_near).alias("near_orders"),
            sum_or_zero(when(is_near, threshold - order_value)).alias("top_up_cents"),
        )

    return (
        orders(events_df)
        .agg(array(*map(build_threshold_metrics, thresholds_cents)).alias("rows"))
        .select(inline("rows"))
    )


def compute_checkout_rates(
    events_df: DataFrame, thresholds_cents: Sequence[int] = SHIPPING_THRESHOLDS_CENTS
) -> DataFrame:
    """Compute checkout rates for sessions with a cart, bucketed by the highest threshold the cart value reaches.

    Cart value covers items that were added and not removed, each at its product's mean add-to-cart price. Emptied
    carts are excluded. If shipping costs cause small carts to be abandoned, the lowest buckets will convert worst.
    ``unbought_cents`` is the total cart value of sessions with no purchase.
    """
    cart_value = col("cart_cents")
    has_purchase = col("bought")
    added_count = count_event_type(CART_EVENT)
    bucket = greatest(
        lit(0),
        *(when(cart_value >= threshold, threshold) for threshold in thresholds_cents),
    )
    net_count = added_count - count_event_type(REMOVE_FROM_CART_EVENT)
    net_cents = when(
        net_count > 0,
        floor(
            F.sum(cents(when_event_type(CART_EVENT, "price"))) * net_count / added_count
        ),
    )
    return (
        events_df.filter(
            has_session()
            & col("event_type").isin(CART_EVENT, REMOVE_FROM_CART_EVENT, PURCHASE_EVENT)
        )
        .groupBy("user_session", "product_id")
        .agg(
            net_cents.alias("cart_cents"),
            bool_or(is_event_type(PURCHASE_EVENT)).alias("bought"),
        )
        .groupBy("user_session")
        .agg(
            F.sum(cart_value).alias("cart_cents"), bool_or(has_purchase).alias("bought")
        )
        .filter(cart_value.isNotNull())
        .groupBy(bucket.alias("from_cents"))
        .agg(
            count("*").alias("cart_sessions"),
            count_if(has_purchase).alias("buying_sessions"),
            (count_if(has_purchase) / count("*")).alias("checkout_rate"),
            sum_or_zero(when(~has_purchase, cart_value)).alias("unbought_cents"),
        )
    )


def _with_calendar_columns(daily_sales_df: DataFrame) -> DataFrame:
    date = col("date_key")
    return daily_sales_df.withColumns(
        {"year": year(date), "quarter": quarter(date), "month": month(date)}
    )


def _daily_total_exprs() -> list[Column]:
    return [F.sum("total_gmv").alias("gmv"), F.sum("total_orders").alias("order_count")]
