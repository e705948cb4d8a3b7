"""Customer analytics: RFM scores, retention and active users. Events without a timestamp are excluded.

Per-user windows run on one row per day or week, so the date range bounds their size even for very active users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from clickmart.functions.events import (
    has_time,
    is_event_type,
    when_event_type,
    sum_or_zero,
)
from clickmart.functions.times import utc_date
from clickmart.gold.facts import compute_current_buyer_totals, latest_date, purchases
from clickmart.measures.order_value import with_aov
from clickmart.operators.joins import lookup_join
from clickmart.operators.ranking import exact_quantiles, top_k
from clickmart.operators.survival import compute_time_to_event_curve
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT
from clickmart.workspace import materialize

QUINTILE_BOUNDARIES = (20, 40, 60, 80)
WEEK_DAYS, MONTH_DAYS = 7, 30


def compute_rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer 1 to 5 on recency, frequency and spend, based on the share of buyers who rank strictly lower.

    A score is 1 plus the number of quintile boundaries exceeded, so twelve exact boundaries replace three global sorts.
    """
    totals = compute_current_buyer_totals(events.filter(has_time()))
    buyers = materialize(
        totals.select("user_id", "recency", "frequency", "monetary_cents")
    )
    metrics = {
        "r_score": -col("recency"),
        "f_score": col("frequency"),
        "m_score": col("monetary_cents"),
    }
    values = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "value")
    boundaries = exact_quantiles(
        values.groupBy("score", "value").count(), ["score"], QUINTILE_BOUNDARIES
    ).collect()

    def quintile_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > row.value).cast("int")
                for row in boundaries
                if row.score == name
            ),
            lit(1),
        )

    return buyers.withColumns({name: quintile_score(name) for name in metrics})


def compute_weekly_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention and GMV for buyer cohorts grouped by first purchase week. Weeks start on Monday."""
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_week"))
    return (
        purchases(events.filter(has_time()))
        .groupBy("user_id", trunc("date_key", "week").alias("week"))
        .agg(F.sum("price").alias("gmv"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / WEEK_DAYS)
            .cast("int")
            .alias("weeks_since"),
        )
        .agg(count("*").alias("buyers"), F.sum("gmv").alias("gmv"))
        .withColumns(
            {"cohort_size": cohort_size, "retention": col("buyers") / cohort_size}
        )
        .select(
            "cohort_week", "weeks_since", "cohort_size", "buyers", "retention", "gmv"
        )
    )


def compute_repeat_purchase_curve(events: DataFrame) -> DataFrame:
    """Compute the cumulative share of buyers who purchase again on a later date, by days since first purchase."""
    purchase_dates = (
        purchases(events.filter(has_time())).select("user_id", "date_key").distinct()
    )
    intervals = (
        top_k(purchase_dates, ["user_id"], ["date_key"], 2)
        .groupBy("user_id")
        .agg(
            F.min("date_key").alias("start"),
            F.max(when(col("rank") == 2, col("date_key"))).alias("end"),
        )
    )
    return compute_time_to_event_curve(intervals, latest_date(events), "returned")


def compute_cart_to_purchase_curve(events: DataFrame) -> DataFrame:
    """Compute cumulative conversion of (user, product) pairs across sessions, by days since first add-to-cart."""
    key_cols = ["user_id", "product_id"]
    first_cart = F.min(when_event_type(CART_EVENT, "event_time"))
    purchase_date = when(col("last_purchase") >= col("first_cart"), col("day"))
    intervals = (
        events.filter(has_time() & col("event_type").isin(CART_EVENT, PURCHASE_EVENT))
        .groupBy(*key_cols, utc_date("event_time").alias("day"))
        .agg(
            first_cart.alias("first_cart"),
            F.max(when_event_type(PURCHASE_EVENT, "event_time")).alias("last_purchase"),
        )
        .withColumn(
            "first_cart", F.min("first_cart").over(Window.partitionBy(*key_cols))
        )
        .dropna(subset=["first_cart"])
        .groupBy(*key_cols, utc_date("first_cart").alias("start"))
        .agg(F.min(purchase_date).alias("end"))
    )
    return compute_time_to_event_curve(intervals, latest_date(events), "bought")


def compute_sales_by_buyer_type(events: DataFrame) -> DataFrame:
    """Aggregate daily sales by buyer type: "new" on a buyer's first purchase date and "returning" afterwards."""
    items = purchases(events.filter(has_time()))
    first_purchase_dates = materialize(
        items.groupBy("user_id").agg(F.min("date_key").alias("first_date"))
    )
    buyer_type = when(col("date_key") == col("first_date"), "new").otherwise(
        "returning"
    )
    return with_aov(
        lookup_join(items, first_purchase_dates, "user_id")
        .groupBy("date_key", buyer_type.alias("buyer_kind"))
        .agg(
            count_distinct("user_id").alias("buyers"),
            count_distinct("user_session").alias("order_count"),
            F.sum("price").alias("gmv"),
        )
    )


def count_active_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active users and 30-day buyers for each date with events.

    Each active day covers the dates up to the user's next one, so plain sums count each user only once.
    User-days with the same date and spans are pre-aggregated before being exploded into the dates they cover.
    """
    later_days_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def days_until_next(day: Column) -> Column:
        return least(
            datediff(F.min(day).over(later_days_window), "day"), lit(MONTH_DAYS)
        )

    has_purchase = col("bought")
    spans = (
        events.filter(has_time())
        .groupBy("user_id", utc_date("event_time").alias("day"))
        .agg(bool_or(is_event_type(PURCHASE_EVENT)).alias("bought"))
        .withColumn("user_span", days_until_next(col("day")))
        .withColumn(
            "buyer_span",
            when(
                has_purchase, days_until_next(when(has_purchase, col("day")))
            ).otherwise(0),
        )
        .groupBy("day", "user_span", "buyer_span")
        .count()
    )
    age = col("age")

    def count_active(span_col: str, window_days: int) -> Column:
        return sum_or_zero(
            when((age < col(span_col)) & (age < window_days), col("count"))
        )

    return (
        spans.withColumn(
            "age", explode(sequence(lit(0), greatest("user_span", "buyer_span") - 1))
        )
        .groupBy(date_add("day", age).alias("date_key"))
        .agg(
            count_active("user_span", 1).alias("users_1d"),
            count_active("user_span", WEEK_DAYS).alias("users_7d"),
            count_active("user_span", MONTH_DAYS).alias("users_30d"),
            count_active("buyer_span", MONTH_DAYS).alias("buyers_30d"),
        )
        .filter(col("users_1d") > 0)
        .withColumn("stickiness", try_divide("users_1d", "users_30d"))
    )
