"""Session analytics: summaries, funnels, cart outcomes and view attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_size,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
)

from clickmart.functions.events import (
    count_event_type,
    has_session,
    has_time,
    is_event_type,
    when_event_type,
    sum_sales,
    sum_or_zero,
)
from clickmart.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    add_seconds,
    time_bucket,
    utc_date,
    whole_seconds_between,
)
from clickmart.schemas import (
    CART_EVENT,
    PURCHASE_EVENT,
    REMOVE_FROM_CART_EVENT,
    VIEW_EVENT,
)


def filter_session_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have both a timestamp and a session id."""
    return events.filter(
        has_time() & has_session() & col("event_type").isin(*event_types)
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its timing, distinct user and product counts, event counts and GMV."""
    started_at = F.min("event_time")
    ended_at = F.max("event_time")
    session_events = events.filter(has_session())
    count_cols = {
        "views": VIEW_EVENT,
        "carts": CART_EVENT,
        "removals": REMOVE_FROM_CART_EVENT,
        "purchases": PURCHASE_EVENT,
    }
    totals = session_events.groupBy("user_session").agg(
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        whole_seconds_between(started_at, ended_at).alias("duration_seconds"),
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        *(
            count_event_type(event_type).alias(name)
            for name, event_type in count_cols.items()
        ),
        sum_sales().alias("gmv"),
    )
    return totals.join(
        count_products_per_session(session_events), "user_session"
    ).select(
        "user_session",
        "started_at",
        "ended_at",
        "duration_seconds",
        "events",
        "users",
        "products",
        *count_cols,
        "gmv",
    )


def count_products_per_session(events: DataFrame) -> DataFrame:
    """Count the distinct ``products`` in each session.

    Combining this with another distinct count would make Spark expand every event into three rows. Computed
    separately, the two aggregates are co-partitioned and join without an extra shuffle.
    """
    return events.groupBy("user_session").agg(
        count_distinct("product_id").alias("products")
    )


def compute_strict_funnel(events: DataFrame) -> DataFrame:
    """Count (session, product) pairs that were viewed, then carted, then purchased, by date of first view.

    Each pair is first pre-aggregated by hour to the few timestamps that could be a funnel step, regardless of
    the stage reached before that hour. This avoids collecting a pair's full event history.
    """
    key_cols = ["user_session", "product_id"]
    viewed_at = col("viewed_at")
    cart_times = col("carts")
    purchase_times = col("sales")
    hourly_candidates = (
        filter_session_events(events, VIEW_EVENT, CART_EVENT, PURCHASE_EVENT)
        .groupBy(*key_cols, time_bucket("event_time", SECONDS_PER_HOUR))
        .agg(
            F.min(when_event_type(VIEW_EVENT, "event_time")).alias("viewed_at"),
            collect_set(when_event_type(CART_EVENT, "event_time")).alias("carts"),
            collect_set(when_event_type(PURCHASE_EVENT, "event_time")).alias("sales"),
        )
        .withColumn("carts", _candidate_step_times(cart_times, array(viewed_at)))
        .withColumn("sales", _candidate_step_times(purchase_times, cart_times))
    )
    return (
        hourly_candidates.groupBy(*key_cols)
        .agg(
            F.min(viewed_at).alias("viewed_at"),
            flatten(collect_list(cart_times)).alias("carts"),
            flatten(collect_list(purchase_times)).alias("sales"),
        )
        .filter(viewed_at.isNotNull())
        .withColumn("carted_at", _first_at_or_after(cart_times, viewed_at))
        .withColumn(
            "purchased_at", _first_at_or_after(purchase_times, col("carted_at"))
        )
        .groupBy(utc_date(viewed_at).alias("date_key"))
        .agg(
            count("*").alias("viewed"),
            count("carted_at").alias("carted"),
            count("purchased_at").alias("purchased"),
            avg(seconds_between("viewed_at", "carted_at")).alias(
                "mean_seconds_to_cart"
            ),
            avg(seconds_between("carted_at", "purchased_at")).alias(
                "mean_seconds_to_purchase"
            ),
        )
    )


def compute_cart_outcomes(events: DataFrame) -> DataFrame:
    """Count the sessions that carted each product by outcome: purchased, removed or abandoned."""
    outcome = (
        when(
            F.max(when_event_type(PURCHASE_EVENT, "event_time"))
            >= F.min(when_event_type(CART_EVENT, "event_time")),
            "purchased",
        )
        .when(
            F.max(when_event_type(REMOVE_FROM_CART_EVENT, "event_time"))
            >= F.max(when_event_type(CART_EVENT, "event_time")),
            "removed",
        )
        .otherwise("abandoned")
    )
    outcome_conditions = {
        name: col("outcome") == name for name in ("purchased", "removed", "abandoned")
    }
    return (
        filter_session_events(
            events, CART_EVENT, REMOVE_FROM_CART_EVENT, PURCHASE_EVENT
        )
        .groupBy("user_session", "product_id")
        .agg(
            outcome.alias("outcome"),
            F.max(when_event_type(CART_EVENT, "price")).alias("price"),
            count_event_type(CART_EVENT).alias("carts"),
        )
        .filter(col("carts") > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("carted"),
            *(
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ),
            (count_if(outcome_conditions["abandoned"]) / count("*")).alias(
                "abandonment_rate"
            ),
            sum_or_zero(when(outcome_conditions["abandoned"], col("price"))).alias(
                "abandoned_value"
            ),
        )
    )


def count_views_before_purchase(
    events: DataFrame, lookback_hours: int = 168
) -> DataFrame:
    """Return the count and recency of the buyer's views of the product in each purchase's lookback window.

    Time is bucketed by the lookback length, so each window covers the start of the purchase's bucket and the end
    of the previous one. A marker row in each bucket gets its partial count from a running total. This avoids
    joining views to purchases, and a bucket holds at most a few rows per distinct timestamp.
    """
    lookback_seconds = lookback_hours * SECONDS_PER_HOUR
    key_cols = ["user_id", "product_id"]
    event_time = col("event_time")
    start_kind, view_kind, end_kind = (
        0,
        1,
        2,
    )  # This tie-break order makes both lookback bounds inclusive.

    def make_marker(timestamp: Column, kind: int) -> Column:
        return struct(timestamp.alias("at"), lit(kind).alias("kind"))

    markers = when(
        is_event_type(VIEW_EVENT), array(make_marker(event_time, view_kind))
    ).otherwise(
        array(
            make_marker(add_seconds(event_time, -lookback_seconds), start_kind),
            make_marker(event_time, end_kind),
        )
    )
    bucket_window = Window.partitionBy(*key_cols, "slot").orderBy("at", "kind")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    view_count = F.sum(when(is_event_type(VIEW_EVENT), col("count")).otherwise(0))
    is_end_marker = col("kind") == end_kind

    def select_by_marker(end_value: Column, start_value: Column) -> Column:
        return when(is_end_marker, end_value).otherwise(start_value)

    last_view = F.max(when_event_type(VIEW_EVENT, "event_time"))
    last_viewed_at = F.max(when(col("views") > 0, col("last_view")))
    return (
        events.filter(has_time() & col("event_type").isin(VIEW_EVENT, PURCHASE_EVENT))
        .groupBy(*key_cols, "event_time", "event_type")
        .count()
        .select("*", inline(markers))
        .withColumn("slot", time_bucket("at", lookback_seconds))
        .withColumns(
            {
                "views": select_by_marker(
                    view_count.over(running_window),
                    view_count.over(full_window) - view_count.over(running_window),
                ),
                "last_view": select_by_marker(
                    last_view.over(running_window), last_view.over(full_window)
                ),
            }
        )
        .filter(is_event_type(PURCHASE_EVENT))
        .withColumnRenamed("event_time", "purchased_at")
        .groupBy(*key_cols, "purchased_at")
        .agg(
            last_viewed_at.alias("last_viewed_at"),
            whole_seconds_between(last_viewed_at, "purchased_at").alias(
                "seconds_since_view"
            ),
            F.sum("views").alias("view_count"),
        )
    )


def _first_at_or_after(timestamps: Column, start: Column) -> Column:
    return array_min(F.filter(timestamps, lambda ts: ts >= start))


def _candidate_step_times(timestamps: Column, previous_step_times: Column) -> Column:
    """Reduce an hour's ``timestamps`` to the earliest one plus the first at or after each of ``previous_step_times``."""
    next_step_times = transform(
        previous_step_times, lambda start: _first_at_or_after(timestamps, start)
    )
    return when(
        array_size(timestamps) > 1, array_append(next_step_times, array_min(timestamps))
    ).otherwise(timestamps)
