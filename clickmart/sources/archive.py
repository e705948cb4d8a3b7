"""Read and write archives: folders with one Parquet snapshot, ``<name>.parquet``, per pipeline stage.

A Parquet lakehouse serves as its own archive. Its Bronze and Silver tables are read in place, and
``archive_ingest`` adds snapshots of the three upstream stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmart.schemas import (
    BRONZE_EVENT_SCHEMA,
    BRONZE_TABLE,
    FILE_LINE_SCHEMA,
    SILVER_TABLE,
    TOPIC_RECORD_SCHEMA,
    TYPED_EVENT_SCHEMA,
)
from clickmart.session import get_parallelism
from clickmart.sources.exports import read_numbered_lines
from clickmart.sources.files import Files
from clickmart.sources.tables import Lakehouse, Table
from clickmart.sources.topic import Topic

# Micro-batch size limit per cluster core when streaming events. Files are never split across batches.
BATCH_BYTES_PER_CORE = 256 << 20


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the CSV exports."""
    return _read_snapshot(spark, data_dir, "export_lines", FILE_LINE_SCHEMA)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event topic's messages with their partitions and offsets."""
    return _read_snapshot(spark, data_dir, "topic_records", TOPIC_RECORD_SCHEMA)


def inbox_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the inbox files."""
    return _read_snapshot(spark, data_dir, "inbox_lines", FILE_LINE_SCHEMA)


def bronze_events(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the raw events, one row per delivery."""
    bronze = Lakehouse(data_dir).table(BRONZE_TABLE, BRONZE_EVENT_SCHEMA)
    if Files(spark).exists(bronze.path):
        return _read_table(spark, bronze, streaming)
    return _read_snapshot(
        spark, data_dir, "bronze_events", BRONZE_EVENT_SCHEMA, streaming
    )


def typed_events(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the clean events with ``loaded_at``, which for a Silver table is the file modification time."""
    silver = Lakehouse(data_dir).table(SILVER_TABLE, TYPED_EVENT_SCHEMA)
    if Files(spark).exists(silver.path):
        return _read_table(spark, silver, streaming).withColumn(
            "loaded_at", col("_metadata.file_modification_time")
        )
    return _read_snapshot(
        spark, data_dir, "typed_events", TYPED_EVENT_SCHEMA, streaming
    )


def archive_ingest(
    spark: SparkSession, exports_dir: str, topic: Topic, inbox_dir: str, data_dir: str
) -> None:
    """Overwrite the inbox, topic and export snapshots used by the audits.

    Snapshots are taken in reverse pipeline order, so an in-flight event never appears downstream without its source.
    """
    Table(f"{data_dir}/inbox_lines.parquet").overwrite(
        read_numbered_lines(spark, inbox_dir)
    )
    Table(f"{data_dir}/topic_records.parquet").overwrite(topic.read(spark))
    Table(f"{data_dir}/export_lines.parquet").overwrite(
        read_numbered_lines(spark, exports_dir)
    )


def _read_snapshot(
    spark: SparkSession, data_dir: str, name: str, schema: str, streaming: bool = False
) -> DataFrame:
    snapshot = Table(f"{data_dir}/{name}.parquet", schema).required(spark)
    if not streaming:
        return snapshot.read(spark)
    # The streaming file source only accepts a single file as a glob pattern, so wrap the name in braces.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **_batch_limit_options(spark)
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _read_table(spark: SparkSession, table: Table, streaming: bool) -> DataFrame:
    table.required(spark)
    return (
        table.stream(spark, **_batch_limit_options(spark))
        if streaming
        else table.read(spark)
    )


def _batch_limit_options(spark: SparkSession) -> dict[str, int]:
    return {"maxBytesPerTrigger": BATCH_BYTES_PER_CORE * get_parallelism(spark)}
