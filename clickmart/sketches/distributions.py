"""Approximate quantiles and heavy hitters, without a full sort or a count of every distinct value."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    struct,
    trunc,
    when,
    xxhash64,
)

from clickmart.functions.events import has_time
from clickmart.functions.times import month_label
from clickmart.measures.order_value import orders

ORDER_VALUE_PERCENTS = (25, 50, 75, 90, 99)
TRAFFIC_KEYS = ("user_id", "user_session", "product_id")

# Count-min sketch dimensions: the number of rows, and the counters in each row per possible heavy hitter.
_SKETCH_DEPTH = 2
_COUNTERS_PER_HEAVY = 40


def estimate_order_value_quantiles(
    events: DataFrame,
    percents: Sequence[int] = ORDER_VALUE_PERCENTS,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate monthly order value percentiles with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        "value_cents", [percent / 100 for percent in percents], accuracy
    )
    return (
        orders(events.filter(has_time()))
        .groupBy(trunc("date_key", "month").alias("month"))
        .agg(
            count("*").alias("order_count"),
            map_from_arrays(lit(list(percents)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("percent", "value_cents"))
        .select(
            month_label("month").alias("month_year"),
            "percent",
            "order_count",
            "value_cents",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = TRAFFIC_KEYS, one_row_in: int = 200
) -> DataFrame:
    """Return the values found in at least ``1 / one_row_in`` of a string column's non-null rows, with their counts.

    The first pass builds a count-min sketch, in which all counters of a heavy hitter reach the threshold (Cormode and
    Muthukrishnan, 2005). The second counts only those candidates, which removes false positives and gives exact counts.
    """
    candidate_conditions = _candidate_conditions(df, columns, one_row_in)

    def build_candidate_struct(column: str, is_candidate: Column) -> Column:
        return struct(
            lit(column).alias("column_name"),
            when(is_candidate, col(column)).alias("key_value"),
            isnotnull(column).alias("filled"),
        )

    return (
        df.select(
            inline(array(*map(build_candidate_struct, columns, candidate_conditions)))
        )
        .filter("filled")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("events_estimate"))
        .withColumn(
            "total_rows",
            F.sum("events_estimate").over(Window.partitionBy("column_name")),
        )
        .filter(
            col("key_value").isNotNull()
            & (col("events_estimate") * one_row_in >= col("total_rows"))
        )
    )


def _candidate_conditions(
    df: DataFrame, columns: Sequence[str], one_row_in: int
) -> list[Column]:
    """Return one predicate per column that matches its heavy hitter candidates.

    The counters use a regular aggregation, so the scan keeps its parallelism and the merge is distributed too. At most
    ``one_row_in`` counters per sketch row reach the threshold, and only those are collected to the driver.
    """
    sketch_rows = list(product(columns, range(_SKETCH_DEPTH)))
    width = _COUNTERS_PER_HEAVY * one_row_in

    def counter_id(column: str, depth: int) -> Column:
        bucket = pmod(xxhash64(lit(depth), column), lit(width))
        return when(
            isnotnull(column), sketch_rows.index((column, depth)) * width + bucket
        )

    grouped = df.select(
        explode(array(*(counter_id(*row) for row in sketch_rows))).alias("counter")
    ).groupBy("counter")
    total = F.sum("count").over(Window.partitionBy(floor(col("counter") / width)))
    heavy_counters = (
        grouped.count()
        .dropna()
        .withColumn("total", total)
        .filter(col("count") * one_row_in >= col("total"))
    )
    heavy_ids = [row.counter for row in heavy_counters.collect()]
    return [
        reduce(
            and_,
            (
                counter_id(column, depth).isin(heavy_ids)
                for depth in range(_SKETCH_DEPTH)
            ),
        )
        for column in columns
    ]
