"""Ranks, running totals and exact quantiles that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    row_number,
    signum,
    spark_partition_id,
    sqrt,
)

from clickmart.workspace import materialize


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark pushes the limit below the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum for each expression in ``totals``. ``order_by`` must have no ties.

    Rows are range-partitioned and summed in parallel, with each partition offset by the total of the preceding
    ones. The partitioned rows are materialized because Spark resamples the range boundaries on every evaluation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    # One row per shuffle partition, which bounds both the unpartitioned window and the broadcast.
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_range",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(broadcast(offsets), "_range")
        .withColumns(
            {
                name: col(name) + F.sum(value).over(running_window)
                for name, value in totals.items()
            }
        )
        .drop("_range")
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number in ``rank_col``. ``order_by`` must have no ties."""
    return with_running_totals(df, order_by, {rank_col: lit(1)})


def exact_quantiles(
    histogram: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return, per group and percentile, the smallest ``value`` whose cumulative share reaches that percentile.

    ``histogram`` must contain non-null ``keys``, an integer ``value`` and its ``count``; it is read twice.
    Values are first counted in buckets, and only buckets that contain a quantile are sorted. Bucketing by
    square root keeps both the number and the width of buckets near the square root of the value range.
    """
    value = col("value")
    bucketed_df = histogram.withColumn(
        "band", floor(signum(value) * sqrt(F.abs(value)))
    )
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - col("size")
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("position", expr("(total * percent + 99) div 100 - below"))
        .filter(col("position").between(1, col("size")))
        .select(*keys, "band", "percent", "position")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "band", "percent").orderBy("value")
    )
    return (
        bucketed_df.join(target_buckets, [*keys, "band"])
        .withColumn("reached", cumulative_count)
        .filter(
            col("position").between(col("reached") - col("count") + 1, col("reached"))
        )
        .select(*keys, "percent", "value")
    )
