"""Product analytics: sales rankings, trends, price changes and repurchase intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from clickmart.functions.events import count_event_type, has_time, sum_or_zero
from clickmart.functions.money import cents
from clickmart.functions.times import month_label
from clickmart.gold.facts import latest_date, purchases
from clickmart.operators.ranking import with_running_totals, top_k
from clickmart.operators.sequences import (
    collapse_consecutive_runs,
    time_chunk,
    with_next_row,
)
from clickmart.schemas import PURCHASE_EVENT, VIEW_EVENT
from clickmart.workspace import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def rank_monthly_bestsellers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by GMV for each month and main category. Ties go to the smaller product id."""
    sales = (
        purchases(events.filter(has_time()))
        .groupBy(
            trunc("date_key", "month").alias("month"), "main_category", "product_id"
        )
        .agg(
            _sum_gmv_cents(),
            count("*").alias("units"),
            count_distinct("user_id").alias("buyers"),
        )
    )
    top_products = top_k(
        sales,
        ["month", "main_category"],
        [desc("gmv_cents"), "product_id"],
        top_n,
        "sales_rank",
    )
    return top_products.withColumn("month_year", month_label("month")).select(
        "month_year",
        "main_category",
        "sales_rank",
        "product_id",
        "gmv_cents",
        "units",
        "buyers",
    )


def compute_abc_classes(events: DataFrame) -> DataFrame:
    """Rank sold products by descending GMV and assign ABC classes based on cumulative revenue share."""
    sales = purchases(events).groupBy("product_id").agg(_sum_gmv_cents())
    running_total_exprs = {"sales_rank": lit(1), "cumulative": col("gmv_cents")}
    ranked = with_running_totals(
        sales, [desc("gmv_cents"), "product_id"], running_total_exprs
    )
    preceding_gmv = (col("cumulative") - col("gmv_cents")).cast("decimal(20)")
    total_gmv = col("total").cast("decimal(20)")
    classes = (
        when(preceding_gmv * 100 < total_gmv * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    )
    return ranked.withColumn(
        "total", purchases(events).agg(_sum_gmv_cents()).scalar()
    ).select(
        "product_id",
        "gmv_cents",
        "sales_rank",
        try_divide("cumulative", "total").alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def compute_brand_trend(events: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date GMV per brand.

    Missing dates are zero-filled from the brand's first sale to the latest sale in the dataset.
    """
    items = purchases(events.filter(has_time()))
    daily_sales = items.groupBy("brand", col("date_key").alias("sold_on")).agg(
        _sum_gmv_cents()
    )
    next_sale = lead("sold_on").over(Window.partitionBy("brand").orderBy("sold_on"))
    gap_filled_sales = (
        daily_sales.withColumn("next_sale", next_sale)
        .withColumn(
            "quiet_until", coalesce(date_sub("next_sale", 1), latest_date(items))
        )
        .withColumn(
            "days_on", explode(sequence(lit(0), datediff("quiet_until", "sold_on")))
        )
        .select(
            "brand",
            date_add("sold_on", col("days_on")).alias("date_key"),
            when(col("days_on") == 0, col("gmv_cents")).otherwise(0).alias("gmv_cents"),
        )
    )
    brand_window = Window.partitionBy("brand").orderBy("date_key")
    month_window = Window.partitionBy("brand", trunc("date_key", "month")).orderBy(
        "date_key"
    )
    week_gmv, previous_week_gmv = (
        F.sum("gmv_cents").over(brand_window.rowsBetween(end - 6, end))
        for end in (0, -7)
    )
    return gap_filled_sales.withColumns(
        {
            "week_cents": week_gmv,
            "month_to_date_cents": F.sum("gmv_cents").over(month_window),
            "week_ratio": try_divide(week_gmv, previous_week_gmv),
        }
    )


def compute_repurchase_intervals(events: DataFrame) -> DataFrame:
    """Compute each product's buyers, repeat buyers, and mean and median days between a buyer's purchase dates.

    The exact median comes from a histogram of gap lengths, whose size per product is bounded by the date range.
    """
    buyer_window = Window.partitionBy("product_id", "user_id").orderBy("date_key")
    gap_histogram = (
        purchases(events.filter(has_time()))
        .select("product_id", "user_id", "date_key")
        .distinct()
        .withColumn("gap", datediff("date_key", lag("date_key").over(buyer_window)))
        .withColumn("nth", row_number().over(buyer_window))
        .groupBy("product_id", "gap")
        .agg(
            count_if(col("nth") == 1).alias("buyers"),
            count_if(col("nth") == 2).alias("repeat_buyers"),
            count("gap").alias("gaps"),
        )
    )
    product_window = Window.partitionBy("product_id")
    midpoint_offset = 2 * F.sum("gaps").over(product_window.orderBy("gap")) - F.sum(
        "gaps"
    ).over(product_window)
    lower_median, upper_median = (
        F.min(when(col("past_half") >= threshold, col("gap"))) for threshold in (0, 1)
    )
    return (
        gap_histogram.withColumn("past_half", midpoint_offset)
        .groupBy("product_id")
        .agg(
            F.sum("buyers").alias("buyers"),
            F.sum("repeat_buyers").alias("repeat_buyers"),
            sum_or_zero("gaps").alias("gap_count"),
            try_divide(F.sum(col("gap") * col("gaps")), F.sum("gaps")).alias(
                "mean_gap_days"
            ),
            ((lower_median + upper_median) / 2).alias("median_gap_days"),
        )
    )


def compute_price_change_impact(events: DataFrame) -> DataFrame:
    """Return each product price change with view and purchase counts for the price periods before and after it.

    Every event counts towards its own price period, however short; timestamp ties are ordered by ascending price.
    ``conversion_change`` is the conversion rate (purchases per view) at the new price minus the rate at the old price.
    """
    metric_cols = ["price", "views", "purchases"]
    chunk = time_chunk("event_time")
    event_counts = (
        events.filter(has_time())
        .groupBy("product_id", "event_time", "price")
        .agg(
            count_event_type(VIEW_EVENT).alias("views"),
            count_event_type(PURCHASE_EVENT).alias("purchases"),
        )
    )
    price_periods = materialize(
        collapse_consecutive_runs(
            event_counts,
            ["product_id"],
            "event_time",
            chunk,
            "price",
            ["views", "purchases"],
        )
    )
    conversion_before, conversion_after = (
        try_divide(f"purchases_{suffix}", f"views_{suffix}")
        for suffix in ("before", "after")
    )
    return (
        with_next_row(
            price_periods, ["product_id"], ["event_time", *metric_cols], chunk
        )
        .filter(col("next").isNotNull())
        .select(
            "product_id",
            col("next.event_time").alias("changed_at"),
            *(col(name).alias(f"{name}_before") for name in metric_cols),
            *(col("next")[name].alias(f"{name}_after") for name in metric_cols),
        )
        .withColumn("conversion_change", conversion_after - conversion_before)
    )


def compute_sales_drivers(events: DataFrame) -> DataFrame:
    """Decompose each brand's month-over-month GMV change into new product, lost product, volume and price effects.

    The volume effect is a product's change in units at its previous mean price; the price effect is the remainder.
    All amounts are integer cents and reconcile exactly: GMV = previous + new + volume + price - lost.
    """
    monthly_sales = materialize(
        purchases(events.filter(has_time()))
        .groupBy(trunc("date_key", "month").alias("month"), "brand", "product_id")
        .agg(_sum_gmv_cents(), count("*").alias("units"))
    )
    previous_sales = monthly_sales.withColumn("month", add_months("month", 1))
    previous_sales = previous_sales.withColumnsRenamed(
        {"gmv_cents": "previous_cents", "units": "previous_units"}
    )
    gmv = col("gmv_cents")
    previous_gmv = col("previous_cents")
    previous_units = col("previous_units")
    # Use integer arithmetic throughout so that rounding half away from zero is exact.
    numerator = (col("units") - previous_units).cast("decimal(19, 0)") * previous_gmv
    rounding_offset = when(numerator < 0, -previous_units).otherwise(previous_units)
    volume_effect = call_function(
        "div", 2 * numerator + rounding_offset, 2 * previous_units
    )
    components = {
        "gmv_cents": gmv,
        "previous_cents": previous_gmv,
        "new_cents": when(previous_gmv.isNull(), gmv),
        "lost_cents": when(gmv.isNull(), previous_gmv),
        "volume_cents": volume_effect,
        "price_cents": gmv - previous_gmv - volume_effect,
    }
    first_month, last_month = (
        monthly_sales.agg(agg_func("month")).scalar() for agg_func in (F.min, F.max)
    )
    return (
        monthly_sales.join(previous_sales, ["month", "brand", "product_id"], "full")
        .filter((col("month") > first_month) & (col("month") <= last_month))
        .groupBy(month_label("month").alias("month_year"), "brand")
        .agg(*(sum_or_zero(value).alias(name) for name, value in components.items()))
    )


def _sum_gmv_cents() -> Column:
    return F.sum(cents(col("price"))).alias("gmv_cents")
