"""Data quality and ingestion reliability metrics for raw events before cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dayofweek,
    explode,
    get,
    last,
    length,
    lit,
    percentile,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from clickmart.functions.events import sum_or_zero
from clickmart.functions.money import parse_price
from clickmart.functions.times import (
    SECONDS_PER_DAY,
    parse_event_time,
    utc_date,
    whole_seconds_between,
)
from clickmart.operators.ranking import exact_quantiles
from clickmart.schemas import EVENT_FIELDS
from clickmart.workspace import materialize

# Parsers for the raw string columns that are converted to other types during cleaning.
PARSERS = {"event_time": parse_event_time, "price": parse_price}


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Return null, empty, distinct and unparseable counts and the max length for each of the nine string columns.

    Values are pre-aggregated, so each distinct value is measured and parsed only once.
    """
    name, value = col("column_name"), col("value")
    unpivoted = bronze.select(posexplode(array(*EVENT_FIELDS)).alias("place", "value"))
    value_counts = unpivoted.groupBy("place", "value").count()
    # Add a zero count per column so that every column appears in the profile even if the table is empty.
    zero_counts = bronze.sparkSession.range(
        0, len(EVENT_FIELDS), numPartitions=1
    ).select("id", lit(None), lit(0))

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    is_unparseable = coalesce(
        *(
            when(name == column, parse(value).isNull())
            for column, parse in PARSERS.items()
        )
    )
    return (
        value_counts.union(zero_counts)
        .withColumn(
            "column_name", get(lit(list(EVENT_FIELDS)), col("place").cast("int"))
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            when(
                name.isin(*PARSERS), count_rows_where((value != "") & is_unparseable)
            ).alias("unreadable_count"),
        )
    )


def find_missing_category_codes(bronze: DataFrame) -> DataFrame:
    """Return category IDs that appear both with and without a code, along with their most frequent code.

    Cleaning assigns the ``blank_rows`` a default category. ``agreement`` is the most frequent code's share of the
    ``coded_rows`` and indicates how safely that code could be imputed instead. Ties go to the smallest code.
    """
    row_count, code = col("count"), col("code")
    coded_rows = when(code != "", row_count)
    return (
        bronze.filter(col("category_id") != "")
        .groupBy("category_id", coalesce("category_code", lit("")).alias("code"))
        .count()
        .groupBy("category_id")
        .agg(
            F.min(when(code != "", struct((-row_count).alias("fewer"), code)))[
                "code"
            ].alias("likely_code"),
            (F.max(coded_rows) / F.sum(coded_rows)).alias("agreement"),
            F.sum(coded_rows).alias("coded_rows"),
            F.sum(when(code == "", row_count)).alias("blank_rows"),
        )
        .dropna(subset=["coded_rows", "blank_rows"])
    )


def find_duplicate_events(bronze: DataFrame) -> DataFrame:
    """Return raw events that have exact duplicates, with the time between their first and last load."""
    return (
        bronze.dropna("all", subset=list(EVENT_FIELDS))
        .groupBy(*EVENT_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            whole_seconds_between(F.min("loaded_at"), F.max("loaded_at")).alias(
                "spread_seconds"
            ),
        )
        .filter(col("copies") > 1)
    )


def compute_ingestion_lag(
    bronze: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum ingestion lag in seconds for each event date."""
    lag = col("value")
    histogram = materialize(
        bronze.withColumn("time", parse_event_time(col("event_time")))
        .groupBy(
            utc_date("time").alias("event_date"),
            whole_seconds_between("time", "loaded_at").alias("value"),
        )
        .count()
    ).dropna()
    quantiles = (
        exact_quantiles(histogram, ["event_date"], [50, 99])
        .groupBy("event_date")
        .agg(F.min(lag).alias("median_lag"), F.max(lag).alias("p99_lag"))
    )
    totals = histogram.groupBy("event_date").agg(
        F.sum("count").alias("events"),
        sum_or_zero(when(lag < 0, col("count"))).alias("early_events"),
        sum_or_zero(when(lag > late_after_seconds, col("count"))).alias("late_events"),
        F.max(lag).alias("max_lag"),
    )
    return totals.join(quantiles, "event_date").select(
        "event_date",
        "events",
        "early_events",
        "late_events",
        "median_lag",
        "p99_lag",
        "max_lag",
    )


def compute_load_volumes(
    bronze: DataFrame, as_of: dt.date, weeks: int = 4, tolerance: float = 2
) -> DataFrame:
    """Compare each day's row count, from the first load through ``as_of``, with the baseline for that weekday.

    The baseline is the median of the previous ``weeks`` matching weekdays that had a load, so outages never lower it.
    ``status`` is "stalled" for a day with no rows, "low" or "high" if the count deviates by more than a factor of
    ``tolerance``, and "new" until a baseline exists.
    """
    row_count = col("row_count")
    baseline = col("usual_rows")
    daily_counts = (
        bronze.groupBy(utc_date("loaded_at").alias("load_date"))
        .count()
        .filter(col("load_date") <= as_of)
    )
    date_spine = daily_counts.agg(
        explode(sequence(F.min("load_date"), lit(as_of))).alias("load_date")
    )
    # There is only one row per day, so the seven window partitions stay small.
    by_weekday = Window.partitionBy(dayofweek("load_date")).orderBy("load_date")
    medians = daily_counts.withColumn(
        "median", percentile("count", 0.5).over(by_weekday.rowsBetween(1 - weeks, 0))
    )
    previous_median = last("median", ignorenulls=True).over(
        by_weekday.rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        when(row_count == 0, "stalled")
        .when(baseline.isNull(), "new")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("normal")
    )
    return (
        date_spine.join(medians, "load_date", "left")
        .select(
            "load_date",
            zeroifnull("count").alias("row_count"),
            previous_median.alias("usual_rows"),
        )
        .withColumn("status", status)
    )
