"""Ordered window operations for skewed keys that have too many rows for one task.

The caller supplies a ``chunk`` expression that is non-decreasing in the sort order, such as ``time_chunk``.
Chunks are processed independently, and only one or two rows per chunk are shuffled by key to link them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from clickmart.functions.times import time_bucket

# Short enough to spread a year of one key's data over 50,000 tasks, and long enough to fit most sessions in one chunk.
CHUNK_SECONDS = 600


def time_chunk(timestamp: Column | str) -> Column:
    """Return the chunk expression for rows ordered by ``timestamp``."""
    return time_bucket(timestamp, CHUNK_SECONDS)


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column
) -> DataFrame:
    """Add an ``is_first`` flag and a ``next`` struct with the ``order_by`` columns of the key's next row.

    ``next`` is null on each key's last row. ``order_by`` must be unique within a key.
    """
    sort_key = struct(*order_by)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    linked_df = (
        df.withColumn("_chunk", chunk)
        .withColumns(
            {
                "next": lead(sort_key).over(chunk_window),
                "is_first": lag(lit(False), 1, True).over(chunk_window),
            }
        )
        .drop("_chunk")
    )
    is_boundary = col("is_first") | col("next").isNull()
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    boundary_df = linked_df.filter(is_boundary).withColumns(
        {
            "next": coalesce("next", lead(sort_key).over(key_window)),
            "is_first": row_number().over(key_window) == 1,
        }
    )
    return linked_df.filter(~is_boundary).unionByName(boundary_df)


def collapse_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk: Column,
    value_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Collapse a key's consecutive rows with equal ``value_col``, keeping the first ``order_by`` and summing ``sum_cols``.

    (``order_by``, ``value_col``) must be unique within a key. ``value_col`` breaks ties and must not be null.
    """

    def merge_runs(
        runs: DataFrame, partition_cols: Sequence[str], can_extend_run: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(order_by, value_col)
        extends_run = can_extend_run & lag(value_col).over(window).eqNullSafe(
            col(value_col)
        )
        return (
            runs.withColumn("_opens", ~extends_run)
            .withColumn("_run", count_if("_opens").over(window))
            .groupBy(*partition_cols, "_run", value_col)
            .agg(
                F.min(order_by).alias(order_by),
                *(F.sum(name).alias(name) for name in sum_cols),
            )
        )

    chunk_runs = merge_runs(
        df.withColumn("_chunk", chunk), [*keys, "_chunk"], lit(True)
    )
    is_first = col("_run") == 1
    is_last = col("_run") == F.max("_run").over(Window.partitionBy(*keys, "_chunk"))
    flagged_runs = chunk_runs.withColumn("_on_border", is_first | is_last)
    columns = [*keys, order_by, value_col, *sum_cols]
    boundary_runs = merge_runs(flagged_runs.filter("_on_border"), keys, is_first)
    return (
        flagged_runs.filter(~col("_on_border"))
        .select(*columns)
        .union(boundary_runs.select(*columns))
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the running maximum of ``value_col`` per key, including the current row.

    The keys must not be null, and ``df`` is read twice.
    """
    chunked_df = df.withColumn("_chunk", chunk)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(F.max(value_col).alias("_peak"))
        .select(
            *keys, "_chunk", F.max("_peak").over(preceding_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked_df.join(preceding_max_df, [*keys, "_chunk"], "left")
        .withColumn(
            output_col, greatest(F.max(value_col).over(running_window), "_carried")
        )
        .drop("_chunk", "_carried")
    )
