"""Star schema jobs that run on the typed events in an archive directory. Each returns the data it wrote."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import SegmentRules
from clickmart.gold import dimensions, facts, star, upserts
from clickmart.sources.archive import typed_events
from clickmart.sources.replay import DEFAULT_LOAD_STARTS, split_loads
from clickmart.sources.tables import Lakehouse


def gold_star_build(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Build, write and validate all six tables, and return a row count and a control total for each."""
    return star.compute_control_totals(
        star.build_star(typed_events(spark, data_dir), Lakehouse.fresh(spark), rules)
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with each product's current categories and brand."""
    return _write_table(
        "dim_product", dimensions.products(typed_events(spark, data_dir))
    )


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension with each user's first purchase date."""
    return _write_table("dim_user", dimensions.users(typed_events(spark, data_dir)))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with calendar attributes for each event date."""
    return _write_table("dim_date", dimensions.dates(typed_events(spark, data_dir)))


def fact_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GMV and orders by day, brand and main category."""
    return _write_table(
        "fact_daily_performance",
        facts.build_daily_performance(typed_events(spark, data_dir)),
    )


def fact_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions and purchases by day, product and user."""
    return _write_table(
        "fact_user_funnel", facts.user_funnel(typed_events(spark, data_dir))
    )


def fact_rfm_segmentation(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    return _write_table(
        "fact_rfm_segmentation",
        facts.build_rfm_segmentation(typed_events(spark, data_dir), rules),
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's categories, brand and price, with validity dates."""
    return _write_table(
        "dim_product_history",
        dimensions.build_product_versions(typed_events(spark, data_dir)),
    )


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attribute conflicts resolved by the product dimension. This report is not written to a table."""
    return dimensions.find_conflicting_variants(typed_events(spark, data_dir))


def dim_product_upsert(
    spark: SparkSession,
    data_dir: str,
    load_starts: Sequence[dt.date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Build the product dimension by upserting each load in order."""
    return upserts.product_table(
        _merge_loads(spark, data_dir, load_starts, upserts.upsert_products)
    ).read(spark)


def dim_user_upsert(
    spark: SparkSession,
    data_dir: str,
    load_starts: Sequence[dt.date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Build the user dimension by upserting each load in order."""
    return upserts.user_table(
        _merge_loads(spark, data_dir, load_starts, upserts.upsert_users)
    ).read(spark)


def daily_performance_late_merge(
    spark: SparkSession,
    data_dir: str,
    load_starts: Sequence[dt.date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Build the daily sales fact table incrementally, restating the dates affected by each load's purchases."""
    lake = _merge_loads(spark, data_dir, load_starts, upserts.restate_daily_performance)
    return upserts.daily_table(lake).read(spark)


def rfm_segmentation_upsert(
    spark: SparkSession,
    data_dir: str,
    load_starts: Sequence[dt.date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Update RFM segments incrementally from each load's orders, without rescanning earlier events."""
    return upserts.segment_table(
        _merge_loads(spark, data_dir, load_starts, upserts.resegment_buyers)
    ).read(spark)


def gold_star_refresh(
    spark: SparkSession,
    data_dir: str,
    load_starts: Sequence[dt.date] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Merge each load in order into all six tables, validate their keys, and return the control totals."""
    tables = star.read_star(
        spark, _merge_loads(spark, data_dir, load_starts, star.refresh_star)
    )
    star.validate_dimension_keys(tables)
    return star.compute_control_totals(tables)


def _write_table(name: str, df: DataFrame) -> DataFrame:
    return Lakehouse.fresh(df.sparkSession).table(name).overwrite(df)


def _merge_loads(
    spark: SparkSession,
    data_dir: str,
    load_starts: Sequence[dt.date],
    merge_fn: Callable[[DataFrame, int, Lakehouse], None],
) -> Lakehouse:
    lake = Lakehouse.fresh(spark)
    for load_no, load_df in enumerate(
        split_loads(typed_events(spark, data_dir), load_starts), 1
    ):
        merge_fn(load_df, load_no, lake)
    return lake
