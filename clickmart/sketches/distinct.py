"""Approximate distinct counts using HyperLogLog sketches, which are mergeable and exact at very low cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    when,
    xxhash64,
)

from clickmart.config import BlacklistRules
from clickmart.functions.events import has_time, when_event_type
from clickmart.functions.times import month_label, utc_date
from clickmart.schemas import PURCHASE_EVENT
from clickmart.silver.blacklists import is_bot

# A sketch has at most 2^precision one-byte registers and a standard error of 1.04 / sqrt(2^precision).
SESSION_PRECISION = 12
REACH_PRECISION = 14


def detect_likely_bots(
    bronze: DataFrame, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Apply the bot rule using per-user session counts estimated to within a few percent."""
    sessions_estimate = hll_sketch_estimate(
        _hll_sketch(col("user_session"), SESSION_PRECISION)
    )
    return (
        bronze.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(
            count("event_time").alias("events"),
            sessions_estimate.alias("sessions_estimate"),
        )
        .withColumn("clicks_per_session", try_divide("events", "sessions_estimate"))
        .filter(is_bot(col("clicks_per_session"), rules))
    )


def daily_reach(events: DataFrame) -> DataFrame:
    """Return the event count and HLL sketches of users and orders for each date and brand."""
    return (
        events.filter(has_time())
        .groupBy(utc_date("event_time").alias("date_key"), "brand")
        .agg(
            count("*").alias("events"),
            _hll_sketch(col("user_id"), REACH_PRECISION).alias("users"),
            _hll_sketch(
                when_event_type(PURCHASE_EVENT, "user_session"), REACH_PRECISION
            ).alias("orders"),
        )
    )


def compute_reach_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Merge ``daily_reach`` sketches into a brand and month cube of user and order estimates; null means "all"."""
    return (
        daily_sketches.groupBy("brand", month_label("date_key").alias("month_year"))
        .agg(*_sketch_union_exprs())
        .cube("brand", "month_year")
        .agg(*_sketch_union_exprs())
        .select(
            "brand",
            "month_year",
            "events",
            hll_sketch_estimate("users").alias("users_estimate"),
            hll_sketch_estimate("orders").alias("orders_estimate"),
        )
    )


def _sketch_union_exprs() -> list[Column]:
    return [
        F.sum("events").alias("events"),
        *(hll_union_agg(name).alias(name) for name in ("users", "orders")),
    ]


def _hll_sketch(column: Column, precision: int) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), precision)
