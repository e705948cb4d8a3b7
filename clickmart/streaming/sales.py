"""Streaming sales metrics. No watermark is used, so late events always count toward their event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    timestamp_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.events import (
    count_event_type,
    has_time,
    is_event_type,
    when_event_type,
    sum_sales,
)
from clickmart.functions.times import SECONDS_PER_HOUR, time_bucket, utc_month
from clickmart.operators.ranking import top_k
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT, VIEW_EVENT
from clickmart.sources.merge import merge_into
from clickmart.sources.streams import (
    Batch,
    compute_running_aggregates,
    start_update_stream,
)
from clickmart.sources.tables import Lakehouse, Table, collect_partition_values

_HOUR_KEY = ["hour_start", "main_category"]


def hourly_sales_table(lake: Lakehouse) -> Table:
    """Return the table of funnel counts, sales and order counts per hour and main category, partitioned by month."""
    metrics_ddl = (
        "views bigint, carts bigint, purchases bigint, gmv double, order_count bigint"
    )
    return lake.table(
        "hourly_sales",
        f"hour_start timestamp, main_category string, {metrics_ddl}, month date",
        "month",
    )


def trending_table(lake: Lakehouse) -> Table:
    """Return the table of top products by cart count per window, partitioned by month."""
    schema = "period_start timestamp, trend_rank int, product_id string, carts bigint, month date"
    return lake.table("trending_products", schema, "month")


def start_hourly_sales(
    events: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the hourly metrics changed by each batch.

    A single streaming aggregation keeps one row of running totals per hour and category, plus one row per order in that
    group. Each order is counted in the batch where it first appears. Partial aggregation in each task prevents skew
    from large sessions.
    """
    metrics = {
        "views": count_event_type(VIEW_EVENT),
        "carts": count_event_type(CART_EVENT),
        "purchases": count_event_type(PURCHASE_EVENT),
        "gmv": sum_sales(),
    }

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_total = isnull("order")
        updates_df = batch_df.withColumns(
            {
                "is_total": is_total,
                "order_count": (~is_total & col("is_new")).cast("long"),
            }
        )

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            latest_metrics = (
                coalesce(F.max(when(col("is_total"), col(name))), F.max(name))
                for name in metrics
            )
            return (
                existing_df.unionByName(updates_df, allowMissingColumns=True)
                .groupBy(*_HOUR_KEY, "month")
                .agg(*latest_metrics, F.sum("order_count"))
                .toDF(*_HOUR_KEY, "month", *metrics, "order_count")
            )

        months = collect_partition_values(batch_df, "month")
        merge_into(
            batch_df.sparkSession,
            hourly_sales_table(lake),
            merge_updates,
            months,
            batch,
            batch_df.select(*_HOUR_KEY),
        )

    hour_start = timestamp_seconds(
        time_bucket("event_time", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    null_order_key = lit(None).cast("string")
    order_keys = array_distinct(
        array(null_order_key, when_event_type(PURCHASE_EVENT, "user_session"))
    )
    hourly_events = (
        events.filter(has_time())
        .withColumn("hour_start", hour_start)
        .withColumn("order", explode(order_keys))
    )
    running_totals = compute_running_aggregates(
        hourly_events,
        [*_HOUR_KEY, "order"],
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    totals_with_month = running_totals.withColumn("month", utc_month("hour_start"))
    return start_update_stream(
        totals_with_month, write_batch, lake.checkpoint("hourly_sales"), every
    )


def start_trending_products(
    events: DataFrame,
    lake: Lakehouse,
    places: int = 10,
    period: str = "24 hours",
    refresh: str = "6 hours",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that ranks the top ``places`` products by cart count per ``period`` window, sliding by ``refresh``.

    Counts only increase, so a product can enter a ranking only in a batch that changes its count. The new
    ranking can therefore be computed from just the existing ranking and the updated counts.
    """
    key_columns = ["period_start", "month", "product_id"]

    def write_batch(updates_df: DataFrame, batch: Batch) -> None:
        def merge_updates(existing_df: DataFrame) -> DataFrame:
            latest_counts = (
                existing_df.drop("trend_rank")
                .unionByName(updates_df)
                .groupBy(*key_columns)
                .agg(F.max("carts").alias("carts"))
            )
            return top_k(
                latest_counts,
                ["period_start"],
                [desc("carts"), "product_id"],
                places,
                "trend_rank",
            )

        merge_into(
            updates_df.sparkSession,
            trending_table(lake),
            merge_updates,
            collect_partition_values(updates_df, "month"),
        )

    cart_counts = (
        events.filter(has_time() & is_event_type(CART_EVENT))
        .groupBy(
            window("event_time", period, refresh)["start"].alias("period_start"),
            "product_id",
        )
        .agg(count("*").alias("carts"))
        .withColumn("month", utc_month("period_start"))
    )
    return start_update_stream(
        cart_counts, write_batch, lake.checkpoint("trending_products"), every
    )
