"""Daily sales forecasts per brand and category, backtested on a holdout period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from clickmart.functions.events import has_time
from clickmart.gold.facts import latest_date, purchases
from clickmart.workspace import materialize

SERIES_KEYS = ("brand", "main_category")
DAYS_PER_WEEK = 7


def backtest(
    events: DataFrame, horizon_days: int = 14, half_life_days: float = 56
) -> DataFrame:
    """Forecast the last ``horizon_days`` of sales from earlier data and return the forecasts with the actuals.

    Each forecast is the series level times a weekday factor. The level is an exponentially weighted average
    with a half-life of ``half_life_days``. Individual series are too sparse to estimate weekly seasonality,
    so all use weekday factors estimated from total sales.
    """
    sales = purchases(events.filter(has_time()))
    age = col("age")
    # The last training day has age 0, and test days have negative ages.
    daily_sales = materialize(
        sales.groupBy(*SERIES_KEYS, "date_key")
        .agg(F.sum("price").alias("gmv"))
        .withColumn("origin", date_sub(latest_date(sales), horizon_days))
        .withColumn("age", datediff("origin", "date_key"))
    )
    decay = 0.5 ** (1 / half_life_days)
    series = (
        daily_sales.groupBy(*SERIES_KEYS, "origin")
        .agg(
            F.sum(when(age >= 0, col("gmv") * F.pow(decay, age))).alias("weighted_gmv"),
            array(
                *(
                    F.sum(when(age == -day, col("gmv")))
                    for day in range(1, horizon_days + 1)
                )
            ).alias("actuals"),
        )
        .dropna(subset=["weighted_gmv"])
        .withColumn(
            "shares", _compute_weekday_shares(daily_sales.filter(age >= 0), decay)
        )
    )
    days_ahead = col("pos") + 1
    share = coalesce(
        try_element_at("shares.by_weekday", pmod(-days_ahead, lit(DAYS_PER_WEEK))),
        "shares.average",
    )
    return series.select("*", posexplode("actuals").alias("pos", "actual")).select(
        *SERIES_KEYS,
        date_add("origin", days_ahead).alias("date_key"),
        zeroifnull("actual").alias("actual_gmv"),
        (col("weighted_gmv") * share).alias("forecast_gmv"),
    )


def _compute_weekday_shares(training: DataFrame, decay: float) -> Column:
    """Return a scalar subquery with the expected share of a series' weighted sales per weekday and per average day.

    Weekdays are indexed by age modulo 7. Each is smoothed with one extra average day to stabilize short histories.
    """
    all_weekdays_window = Window.partitionBy()
    ages = training.agg(F.max("age").alias("oldest")).select(
        explode(sequence(lit(0), "oldest")).alias("age")
    )
    calendar = ages.select(
        "age", lit(1).alias("days"), F.pow(decay, "age").alias("weight")
    )
    avg_daily_gmv = F.sum("gmv").over(all_weekdays_window) / F.sum("days").over(
        all_weekdays_window
    )
    weekday_factor = (zeroifnull(try_divide("gmv", avg_daily_gmv)) + 1) / (
        col("days") + 1
    )
    shares = map_from_entries(
        collect_list(struct("weekday", col("factor") / col("exposure")))
    )
    return (
        calendar.unionByName(training.select("age", "gmv"), allowMissingColumns=True)
        .groupBy((col("age") % DAYS_PER_WEEK).alias("weekday"))
        .agg(*(F.sum(name).alias(name) for name in ("gmv", "days", "weight")))
        .withColumn("factor", weekday_factor)
        .withColumn(
            "exposure", F.sum(col("factor") * col("weight")).over(all_weekdays_window)
        )
        .agg(
            struct(shares.alias("by_weekday"), (1 / F.max("exposure")).alias("average"))
        )
        .scalar()
    )
