"""Totals and conversion rates for the view, cart and purchase funnel, computed from the funnel fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, try_divide

from clickmart.functions.events import sum_or_zero
from clickmart.functions.times import month_label
from clickmart.gold.facts import FUNNEL_COUNTS
from clickmart.gold.star import DIMENSION_KEYS, StarSchema, join_dimensions

FUNNEL_TOTAL_COLUMNS = ("views", "carts", "purchases")


def funnel_total_exprs() -> list[Column]:
    """Return aggregate expressions that sum the funnel fact counts into views, carts and purchases."""
    return [
        F.sum(count_col).alias(name)
        for count_col, name in zip(FUNNEL_COUNTS, FUNNEL_TOTAL_COLUMNS)
    ]


def conversion_rate_exprs() -> dict[str, Column]:
    """Return conversion rates between views, carts and purchases. Event order is ignored, so rates may exceed 1."""
    return {
        "view_to_cart": try_divide("carts", "views"),
        "cart_to_order": try_divide("purchases", "carts"),
        "view_to_order": try_divide("purchases", "views"),
    }


def compute_monthly_rates(funnel_df: DataFrame) -> DataFrame:
    """Compute totals and rates per month, for events without a timestamp ("unknown"), and overall ("all")."""
    monthly_df = funnel_df.groupBy(trunc("date_key", "month").alias("month")).agg(
        *funnel_total_exprs()
    )
    overall_df = monthly_df.agg(
        lit("all").alias("month_year"),
        *(sum_or_zero(name).alias(name) for name in FUNNEL_TOTAL_COLUMNS),
    )
    labelled_df = monthly_df.select(
        coalesce(month_label("month"), lit("unknown")).alias("month_year"),
        *FUNNEL_TOTAL_COLUMNS,
    )
    return labelled_df.union(overall_df).withColumns(conversion_rate_exprs())


def compute_rates_by_dimensions(
    funnel_df: DataFrame, star: StarSchema, group_cols: Sequence[str]
) -> DataFrame:
    """Compute totals and rates grouped by any dimension columns, joining only the required dimension tables."""
    attributes = set(group_cols) - set(funnel_df.columns)
    dimensions = {
        name: star[name]
        for name in DIMENSION_KEYS
        if attributes.intersection(star[name].columns)
    }
    return (
        join_dimensions(funnel_df, dimensions)
        .groupBy(*group_cols)
        .agg(*funnel_total_exprs())
        .withColumns(conversion_rate_exprs())
    )


def aggregate_by_weekday_and_brand(funnel_df: DataFrame, star: StarSchema) -> DataFrame:
    """Compute totals by weekday, the product's current brand, and whether the user has ever made a purchase."""
    # Most users never buy, and pruning the dimensions keeps them broadcastable at larger data volumes.
    dimensions = {
        "dim_product": star["dim_product"].select("product_id", "brand"),
        "dim_user": star["dim_user"].select("user_id", "first_purchase_date").dropna(),
        "dim_date": star["dim_date"],
    }
    is_buyer = col("first_purchase_date").isNotNull().alias("is_buyer")
    return (
        join_dimensions(funnel_df, dimensions)
        .groupBy("day_of_week", "brand", is_buyer)
        .agg(*funnel_total_exprs())
    )
