"""Customer segment metrics: conversion rates, brand mix and segment transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    trunc,
    try_divide,
    when,
)

from clickmart.config import SegmentRules
from clickmart.functions.events import has_time
from clickmart.functions.times import utc_date, utc_month
from clickmart.gold.facts import (
    VIP,
    compute_current_buyer_totals,
    customer_segment,
    purchases,
    build_rfm_segmentation,
)
from clickmart.measures.funnel import (
    FUNNEL_TOTAL_COLUMNS,
    funnel_total_exprs,
    conversion_rate_exprs,
)
from clickmart.operators.ranking import with_global_rank, top_k
from clickmart.workspace import materialize

VISITOR = "Visitor"
NO_SEGMENT = "None"


def conversion(funnel: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute funnel totals and conversion rates per segment, labelling users without a segment "Visitor".

    ``lift`` is the segment's cart-to-order rate divided by the overall rate.
    """
    rates = conversion_rate_exprs()
    all_segments_window = Window.partitionBy()
    overall_rate = try_divide(
        F.sum("purchases").over(all_segments_window),
        F.sum("carts").over(all_segments_window),
    )
    return (
        funnel.groupBy("user_id")
        .agg(*funnel_total_exprs())
        .join(segments, "user_id", "left")
        .groupBy(coalesce("customer_segment", lit(VISITOR)).alias("customer_segment"))
        .agg(
            count("*").alias("users"),
            *(F.sum(name).alias(name) for name in FUNNEL_TOTAL_COLUMNS),
        )
        .withColumns({name: rates[name] for name in ("view_to_order", "cart_to_order")})
        .withColumn("lift", try_divide("cart_to_order", overall_rate))
    )


def compute_brand_mix(
    events: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Compute each brand's share of spend per segment; ``affinity`` divides it by the brand's overall share."""
    spend = (
        purchases(events).groupBy("user_id", "brand").agg(F.sum("price").alias("gmv"))
    )
    brand_mix = materialize(
        spend.join(build_rfm_segmentation(events, rules), "user_id")
        .groupBy("customer_segment", "brand")
        .agg(count("*").alias("buyers"), F.sum("gmv").alias("gmv"))
    )
    # Safe to broadcast: there are only four segments.
    segment_totals = broadcast(
        brand_mix.groupBy("customer_segment").agg(F.sum("gmv").alias("segment_gmv"))
    )
    brand_share = try_divide(
        F.sum("gmv").over(Window.partitionBy("brand")),
        brand_mix.agg(F.sum("gmv")).scalar(),
    )
    return (
        brand_mix.join(segment_totals, "customer_segment")
        .select(
            *brand_mix.columns, try_divide("gmv", "segment_gmv").alias("segment_share")
        )
        .withColumn("affinity", try_divide("segment_share", brand_share))
    )


def rank_vips(events: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Rank VIP buyers by spend, including their items per order and top brand by item count."""
    vips = compute_current_buyer_totals(events).filter(customer_segment(rules) == VIP)
    brand_counts = (
        purchases(events).groupBy("user_id", col("brand").alias("top_brand")).count()
    )
    top_brands = top_k(brand_counts, ["user_id"], [desc("count"), "top_brand"], 1)
    leads = vips.join(top_brands, "user_id").select(
        "user_id",
        "last_purchase_date",
        col("frequency").alias("order_count"),
        "monetary",
        try_divide("items", "frequency").alias("items_per_order"),
        "top_brand",
    )
    ranked = with_global_rank(
        leads, [F.round("monetary", 2).desc(), "user_id"], "lead_rank"
    )
    return ranked.select("user_id", "lead_rank", *leads.columns[1:])


def count_segment_transitions(
    events: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Count buyers per segment transition as of the last event date of each month.

    Purchases are aggregated to one row per buyer and month, with each order counted in the month it
    started. Running totals over those rows produce all snapshots in one pass.
    """
    timestamped_events = events.filter(has_time())
    month_ends = timestamped_events.groupBy(utc_month("event_time")).agg(
        utc_date(F.max("event_time")).alias("calc_date")
    )
    order_months = (
        purchases(timestamped_events)
        .groupBy("user_id", "user_session", trunc("date_key", "month").alias("month"))
        .agg(F.max("date_key").alias("last_date"), F.sum("price").alias("spend"))
        .withColumn(
            "first_month",
            F.min("month").over(Window.partitionBy("user_id", "user_session")),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    running_totals = (
        order_months.groupBy("user_id", "month")
        .agg(
            F.max("last_date").alias("last_date"),
            count(when(col("month") == col("first_month"), col("user_session"))).alias(
                "new_orders"
            ),
            F.sum("spend").alias("spend"),
        )
        .withColumns(
            {
                "frequency": F.sum("new_orders").over(user_window),
                "monetary": F.sum("spend").over(user_window),
                "next_month": lead("month").over(user_window),
            }
        )
    )
    calc_date = col("calc_date")
    previous_segment = lag("to_segment", 1, NO_SEGMENT).over(
        Window.partitionBy("user_id").orderBy(calc_date)
    )
    return (
        running_totals.withColumn(
            "calc_dates", month_ends.agg(collect_list("calc_date")).scalar()
        )
        .withColumn("calc_date", explode("calc_dates"))
        .filter(
            (calc_date >= col("month"))
            & (col("next_month").isNull() | (calc_date < col("next_month")))
        )
        .withColumn("recency", datediff(calc_date, "last_date"))
        .withColumn("to_segment", customer_segment(rules))
        .withColumn("from_segment", previous_segment)
        .groupBy("calc_date", "from_segment", "to_segment")
        .agg(count("*").alias("users"))
    )
