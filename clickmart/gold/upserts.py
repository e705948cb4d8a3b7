"""Incrementally update Gold tables, one load of Silver events at a time, without rereading earlier loads.

Load numbers increase monotonically. Merges are idempotent, so a load can be replayed or retried after an interruption.
Existing rows are shuffled only if their keys occur in the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from clickmart.config import SegmentRules
from clickmart.gold import dimensions, facts
from clickmart.operators.joins import split_by_composite_bloom_filter
from clickmart.schemas import PRODUCT_ATTRIBUTES
from clickmart.sources.merge import merge_into
from clickmart.sources.streams import Batch
from clickmart.sources.tables import Lakehouse, Table, collect_partition_values
from clickmart.workspace import cached

_DAILY_KEY_SCHEMA = "date_key date, brand string, main_category string"


def product_table(lake: Lakehouse) -> Table:
    """Return the product dimension table, which tracks each product's latest event time and first load."""
    return lake.table(
        "dim_product",
        "product_id string, main_category string, sub_category string, brand string, "
        "last_event_time timestamp, first_load int",
    )


def user_table(lake: Lakehouse) -> Table:
    """Return the user dimension table, which tracks the loads that inserted and last updated each user."""
    return lake.table(
        "dim_user",
        "user_id string, first_purchase_date date, first_load int, changed_load int",
    )


def date_table(lake: Lakehouse) -> Table:
    """Return the date dimension table."""
    schema = "date_key date, year int, month int, day int, quarter int, day_of_week int, is_weekend boolean"
    return lake.table("dim_date", schema)


def funnel_table(lake: Lakehouse) -> Table:
    """Return the funnel fact table, partitioned by date."""
    counts_ddl = ", ".join(f"{name} bigint" for name in facts.FUNNEL_COUNTS)
    return lake.table(
        "fact_user_funnel",
        f"date_key date, product_id string, user_id string, {counts_ddl}",
        "date_key",
    )


def segment_table(lake: Lakehouse) -> Table:
    """Return the RFM segmentation fact table."""
    schema = "user_id string, recency int, frequency bigint, monetary double, calc_date date, customer_segment string"
    return lake.table("fact_rfm_segmentation", schema)


def buyer_orders_table(lake: Lakehouse) -> Table:
    """Return the table of each load's order keys, used to avoid double-counting orders in later loads."""
    return lake.table("buyer_orders", "user_id string, user_session string")


def buyer_totals_table(lake: Lakehouse) -> Table:
    """Return the table of each buyer's last purchase date and cumulative order count and spend."""
    return lake.table(
        "buyer_totals",
        "user_id string, last_purchase_date date, frequency bigint, monetary double",
    )


def daily_table(lake: Lakehouse) -> Table:
    """Return the daily sales fact table, partitioned by date, with the last load that contributed to each row."""
    schema = (
        f"{_DAILY_KEY_SCHEMA}, total_gmv double, total_orders bigint, last_load int"
    )
    return lake.table("fact_daily_performance", schema, "date_key")


def order_parts_table(lake: Lakehouse) -> Table:
    """Return the table of partial GMV per daily fact key, order and load.

    Distinct order counts are not additive across loads, so they are recomputed from these partial aggregates.
    """
    schema = f"{_DAILY_KEY_SCHEMA}, user_session string, gmv double, load_no int"
    return lake.table("order_parts", schema, "date_key", "load_no")


def upsert_products(load: DataFrame, load_no: int, lake: Lakehouse) -> None:
    """Upsert products with their latest attributes. A late-arriving event never overwrites a newer one."""
    updates = (
        dimensions.get_product_variants(load)
        .select(
            "product_id", *PRODUCT_ATTRIBUTES, col("last_seen").alias("last_event_time")
        )
        .withColumn("first_load", lit(load_no))
    )

    def merge(existing: DataFrame) -> DataFrame:
        latest = F.max(struct("last_event_time", *PRODUCT_ATTRIBUTES))
        return (
            existing.unionByName(updates)
            .groupBy("product_id")
            .agg(latest.alias("latest"), F.min("first_load").alias("first_load"))
            .select("product_id", "latest.*", "first_load")
        )

    merge_into(
        load.sparkSession, product_table(lake), merge, keys=load.select("product_id")
    )


def upsert_users(load: DataFrame, load_no: int, lake: Lakehouse) -> None:
    """Insert new users, and update the first purchase date when an earlier purchase arrives late."""
    updates = dimensions.users(load).withColumns(
        {"first_load": lit(load_no), "changed_load": lit(load_no)}
    )

    def merge(existing: DataFrame) -> DataFrame:
        # If several loads report the earliest date, attribute the change to the first of them.
        earliest = F.min(
            when(
                isnotnull("first_purchase_date"),
                struct("first_purchase_date", "changed_load"),
            )
        )
        return (
            existing.unionByName(updates)
            .groupBy("user_id")
            .agg(
                earliest["first_purchase_date"].alias("first_purchase_date"),
                F.min("first_load").alias("first_load"),
                coalesce(earliest["changed_load"], F.min("first_load")).alias(
                    "changed_load"
                ),
            )
        )

    merge_into(load.sparkSession, user_table(lake), merge, keys=load.select("user_id"))


def upsert_dates(load: DataFrame, lake: Lakehouse) -> None:
    """Insert any dates missing from the date dimension."""
    merge_into(
        load.sparkSession,
        date_table(lake),
        lambda existing: existing.union(dimensions.dates(load)).distinct(),
    )


def merge_funnel(steps: DataFrame, batch: Batch, lake: Lakehouse) -> None:
    """Merge ``to_funnel_steps`` output into the affected date partitions, unless the batch was already applied."""

    def merge(existing: DataFrame) -> DataFrame:
        return facts.aggregate_funnel(existing.unionByName(steps))

    affected_dates = collect_partition_values(steps, "date_key")
    keys = steps.select(*facts.FUNNEL_KEY)
    merge_into(
        steps.sparkSession, funnel_table(lake), merge, affected_dates, batch, keys
    )


def restate_daily_performance(load: DataFrame, load_no: int, lake: Lakehouse) -> None:
    """Recompute only the date partitions in which ``load`` has purchases, including the null date partition."""
    order_parts = (
        facts.purchases(load)
        .groupBy(*facts.DAILY_KEY, "user_session")
        .agg(F.sum("price").alias("gmv"))
    )
    with cached(order_parts.withColumn("load_no", lit(load_no))) as order_parts:
        order_parts_table(lake).replace_partitions(order_parts)
        affected_dates = collect_partition_values(order_parts, "date_key")
    daily_table(lake).replace_partitions(
        order_parts_table(lake)
        .read_partitions(load.sparkSession, affected_dates)
        .groupBy(*facts.DAILY_KEY)
        .agg(*facts.daily_sales_aggregates("gmv"), F.max("load_no").alias("last_load"))
    )


def resegment_buyers(
    load: DataFrame, load_no: int, lake: Lakehouse, rules: SegmentRules = SegmentRules()
) -> None:
    """Merge the load's dates and orders, then recompute all buyer segments as of the latest date.

    Totals are merged only for buyers in the load. A new latest date changes every buyer's recency, so the whole fact
    table is overwritten, but it is only a projection of the totals.
    """
    spark = load.sparkSession
    totals_table = buyer_totals_table(lake)
    order_key = ["user_id", "user_session"]
    upsert_dates(load, lake)
    orders = facts.buyer_orders(load)

    def merge(existing: DataFrame) -> DataFrame:
        prior_orders, _ = split_by_composite_bloom_filter(
            buyer_orders_table(lake).read(spark),
            facts.purchases(load).select(*order_key),
        )
        is_new_order = isnotnull("user_session") & isnull("is_counted")
        flagged_orders = orders.join(
            prior_orders.distinct().withColumn("is_counted", lit(True)),
            order_key,
            "left",
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("frequency", "monetary"))
        return (
            existing.union(
                flagged_orders.select(
                    "user_id", "date_key", is_new_order.cast("bigint"), "monetary"
                )
            )
            .groupBy("user_id")
            .agg(F.max("last_purchase_date").alias("last_purchase_date"), *sum_exprs)
        )

    merge_into(
        spark,
        totals_table,
        merge,
        batch=Batch("star", load_no),
        keys=facts.purchases(load).select("user_id"),
    )
    buyer_orders_table(lake).append_once(orders.select(*order_key), f"load-{load_no}")
    latest_date = date_table(lake).read(spark).agg(F.max("date_key")).scalar()
    segment_table(lake).overwrite(
        facts.segment_buyers(
            facts.with_recency(totals_table.read(spark), latest_date), rules
        )
    )
