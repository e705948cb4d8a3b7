"""Product, user and date dimensions built from Silver events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    dayofweek,
    lag,
    lead,
    month,
    quarter,
    row_number,
    struct,
    when,
    year,
)

from clickmart.functions.events import has_time, when_event_type
from clickmart.functions.times import utc_date
from clickmart.schemas import PRODUCT_ATTRIBUTES, PURCHASE_EVENT

SUNDAY, SATURDAY = 1, 7


def get_product_variants(events: DataFrame) -> DataFrame:
    """Return each product's category and brand combinations, with event counts and first and last seen times."""
    return events.groupBy("product_id", *PRODUCT_ATTRIBUTES).agg(
        count("*").alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def products(events: DataFrame) -> DataFrame:
    """Return one row per product with its latest event's attributes, breaking ties by the greatest attribute values."""
    return (
        get_product_variants(events)
        .groupBy("product_id")
        .agg(F.max(struct("last_seen", *PRODUCT_ATTRIBUTES)).alias("latest"))
        .select("product_id", "latest.*")
        .drop("last_seen")
    )


def users(events: DataFrame) -> DataFrame:
    """Return one row per user with their first purchase date, if any."""
    first_purchase_date = utc_date(F.min(when_event_type(PURCHASE_EVENT, "event_time")))
    return events.groupBy("user_id").agg(
        first_purchase_date.alias("first_purchase_date")
    )


def build_users_from_funnel(funnel: DataFrame) -> DataFrame:
    """Build the same dimension as ``users`` from the funnel fact table."""
    purchase_date = when(col("total_purchases") > 0, col("date_key"))
    return funnel.groupBy("user_id").agg(
        F.min(purchase_date).alias("first_purchase_date")
    )


def dates(events: DataFrame) -> DataFrame:
    """Build the date dimension from event dates. Events without a timestamp map to a single null-date row."""
    return build_date_dimension(events.select(utc_date("event_time").alias("date_key")))


def build_date_dimension(fact_df: DataFrame) -> DataFrame:
    """Derive calendar attributes for each distinct ``date_key`` in a fact table."""
    day_of_week = dayofweek("date_key")
    return (
        fact_df.select("date_key")
        .distinct()
        .select(
            "date_key",
            year("date_key").alias("year"),
            month("date_key").alias("month"),
            dayofmonth("date_key").alias("day"),
            quarter("date_key").alias("quarter"),
            day_of_week.alias("day_of_week"),
            (day_of_week.eqNullSafe(SATURDAY) | day_of_week.eqNullSafe(SUNDAY)).alias(
                "is_weekend"
            ),
        )
    )


def find_conflicting_variants(events: DataFrame) -> DataFrame:
    """Return the variants of products with conflicting attributes, with each one's share of the product's events."""
    share = col("events") / col("product_events")
    return (
        get_product_variants(events)
        .withColumn(
            "product_events", F.sum("events").over(Window.partitionBy("product_id"))
        )
        .filter(col("events") < col("product_events"))
        .select(
            "product_id",
            *PRODUCT_ATTRIBUTES,
            "events",
            share.alias("share"),
            "first_seen",
            "last_seen",
        )
    )


def build_product_versions(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product dimension, adding a version whenever the end-of-day attributes or price change.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. The current version has a null ``valid_to``.
    """
    tracked_columns = (*PRODUCT_ATTRIBUTES, "price")
    daily_snapshots = (
        events.filter(has_time())
        .groupBy(
            "product_id", utc_date("event_time").alias("valid_from"), *tracked_columns
        )
        .agg(F.max("event_time").alias("last_seen"))
        .groupBy("product_id", "valid_from")
        .agg(
            F.max(struct("last_seen", struct(*tracked_columns).alias("state")))[
                "state"
            ].alias("state")
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        daily_snapshots.withColumn(
            "unchanged", lag("state").over(product_window).eqNullSafe(col("state"))
        )
        .filter(~col("unchanged"))
        .select(
            "product_id",
            row_number().over(product_window).alias("version_no"),
            "state.*",
            "valid_from",
            lead("valid_from").over(product_window).alias("valid_to"),
        )
    )
