"""Maintain the funnel fact table and cart-to-purchase conversions from the event stream.

Both outputs scale with event volume, so they are stored in date-partitioned tables rather than in streaming
state. Each batch rewrites only the affected partitions, however old, and shuffles only the rows matching its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, desc, explode, when
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.events import has_time, is_event_type, when_event_type
from clickmart.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from clickmart.gold.facts import to_funnel_steps
from clickmart.gold.upserts import merge_funnel
from clickmart.operators.joins import split_by_composite_bloom_filter
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT
from clickmart.sources.merge import merge_into
from clickmart.sources.streams import Batch, start_foreach_batch
from clickmart.sources.tables import Lakehouse, Table, collect_partition_values

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def conversions_table(lake: Lakehouse) -> Table:
    """Return the table of cart events and their matching purchases, by date. Unconverted carts are due a reminder."""
    schema = "user_id string, product_id string, carted_at timestamp, purchased_at timestamp, converted boolean"
    return lake.table("cart_conversions", f"{schema}, cart_date date", "cart_date")


def cart_days_table(lake: Lakehouse) -> Table:
    """Return the table of accumulated ``cart_days`` rows. Matching deduplicates them, so replaying a batch is safe."""
    schema = "user_id string, product_id string, event_time timestamp, event_type string, cart_date date"
    return lake.table("cart_days", schema, "cart_date")


def start_funnel_upsert(
    events: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each batch into the funnel fact, inserting new groups and incrementing existing ones.

    Intended for a lakehouse without the rest of the star schema, whose jobs maintain the same table.
    """
    lake.claim(events.sparkSession, "gold", "funnel only")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_funnel(batch_df, batch, lake)

    return start_foreach_batch(
        to_funnel_steps(events), write_batch, lake.checkpoint("funnel_upsert"), every
    )


def cart_days(events: DataFrame) -> DataFrame:
    """Assign a ``cart_date`` to cart and purchase events.

    Carts use their own date. Purchases are exploded to their own date and the previous one, as they can convert
    carts from either day.
    """
    event_date = utc_date("event_time")
    cart_dates = when(is_event_type(CART_EVENT), array(event_date)).otherwise(
        array(event_date, date_sub(event_date, 1))
    )
    carts_and_purchases = events.filter(
        has_time() & col("event_type").isin(CART_EVENT, PURCHASE_EVENT)
    )
    return carts_and_purchases.select(
        *_USER_PRODUCT_KEY,
        "event_time",
        "event_type",
        explode(cart_dates).alias("cart_date"),
    )


def match_carts(cart_days_df: DataFrame) -> DataFrame:
    """Match each cart from ``cart_days`` to the first purchase for the same user and product in the next 24 hours."""
    # Sort by descending time. On ties, a purchase sorts before the cart it converts.
    latest_first_window = Window.partitionBy(*_USER_PRODUCT_KEY, "cart_date").orderBy(
        desc("event_time"), is_event_type(CART_EVENT)
    )
    next_purchase = F.min(when_event_type(PURCHASE_EVENT, "event_time")).over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    purchased_at = when(
        seconds_between("event_time", "next_purchase") <= SECONDS_PER_DAY,
        col("next_purchase"),
    )
    return (
        cart_days_df.distinct()
        .withColumn("next_purchase", next_purchase)
        .filter(is_event_type(CART_EVENT))
        .select(
            *_USER_PRODUCT_KEY,
            col("event_time").alias("carted_at"),
            purchased_at.alias("purchased_at"),
            purchased_at.isNotNull().alias("converted"),
            "cart_date",
        )
    )


def start_cart_conversion(
    events: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that recomputes conversions for each batch's keys, since a cart may arrive after its purchase."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        cart_days_table(lake).append(batch_df)
        spark = batch_df.sparkSession
        dates = collect_partition_values(batch_df, "cart_date")
        keys = batch_df.select(*_USER_PRODUCT_KEY, "cart_date")
        # Both tables use the same Bloom filter, so the recomputed matches replace exactly the existing rows it selects.
        affected_df, _ = split_by_composite_bloom_filter(
            cart_days_table(lake).read_partitions(spark, dates), keys
        )
        merge_into(
            spark,
            conversions_table(lake),
            lambda _: match_carts(affected_df),
            dates,
            keys=keys,
        )

    return start_foreach_batch(
        cart_days(events), write_batch, lake.checkpoint("cart_conversion"), every
    )
