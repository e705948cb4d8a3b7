"""Compact the small files left by Bronze appends into a few files per event date partition."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from clickmart.functions.times import parse_event_time, utc_date
from clickmart.schemas import BRONZE_EVENT_SCHEMA
from clickmart.sources.tables import Lakehouse, Table, ValidationError

ROWS_PER_FILE = 5_000_000


def compacted_table(lake: Lakehouse) -> Table:
    """Return the Bronze copy partitioned by event date. Rows without a valid timestamp go to the null partition."""
    return lake.table(
        "bronze_by_date", f"{BRONZE_EVENT_SCHEMA}, event_date date", "event_date"
    )


def compact(
    bronze: DataFrame, lake: Lakehouse, max_rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite the compacted table with all rows of ``bronze``, unchanged, and validate the row count."""
    with_event_date = bronze.withColumn(
        "event_date", utc_date(parse_event_time(col("event_time")))
    )
    compacted = replace(
        compacted_table(lake), max_rows_per_file=max_rows_per_file
    ).overwrite(with_event_date)
    expected_count = bronze.count()
    actual_count = compacted.count()
    if actual_count != expected_count:
        raise ValidationError(
            f"The compacted copy holds {actual_count} rows instead of {expected_count}"
        )


def summarize_compacted_partitions(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Return the row count, distinct users, latest load time and file count of each compacted partition."""
    compacted = compacted_table(lake).read(spark)
    # Two distinct counts in one aggregation would triple the rows. The separate file count reads no data columns.
    file_counts = compacted.groupBy("event_date").agg(
        count_distinct("_metadata.file_name").alias("file_count")
    )
    row_stats = compacted.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    stats = row_stats.unionByName(file_counts, allowMissingColumns=True)
    return stats.groupBy("event_date").agg(
        *(F.max(name).alias(name) for name in stats.drop("event_date").columns)
    )
