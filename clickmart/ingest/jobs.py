"""Incremental ingest jobs. Each reads the data that arrived since its last run, writes it, and stops.

Every job keeps its own checkpoint in the lakehouse and advances it only after its output is written, so
it can be interrupted at any point and rerun. Each returns whether it found new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from clickmart.config import IngestLimits
from clickmart.schemas import BRONZE_EVENT_SCHEMA, BRONZE_TABLE, RAW_EVENT_SCHEMA
from clickmart.sources.exports import (
    export_events,
    export_rejects,
    number_lines,
    stream_exports,
)
from clickmart.sources.files import Files
from clickmart.sources.inbox import (
    to_inbox_lines,
    decode_lines,
    inbox_table,
    stream_inbox,
)
from clickmart.sources.streams import Batch, BatchHandler, drain, start_foreach_batch
from clickmart.sources.tables import Lakehouse, Table
from clickmart.sources.topic import (
    Topic,
    dead_letters,
    decode_records,
    encode_messages,
    filter_parsed_records,
)
from clickmart.workspace import cached


def bronze_table(lake: Lakehouse) -> Table:
    """Return the append-only Bronze table of raw events."""
    return lake.table(BRONZE_TABLE, BRONZE_EVENT_SCHEMA)


def export_events_table(lake: Lakehouse) -> Table:
    """Return the table of CSV export events, with each event's source file, line number and run number."""
    return lake.table(
        "export_events",
        f"file_name string, line_no bigint, {RAW_EVENT_SCHEMA}, run_no int",
    )


def export_rejects_table(lake: Lakehouse) -> Table:
    """Return the quarantine table for malformed CSV lines."""
    return lake.table(
        "export_rejects",
        "file_name string, line_no bigint, reason string, field_count int, line_text string, run_no int",
    )


def dead_letters_table(lake: Lakehouse) -> Table:
    """Return the dead-letter table for topic records that cannot be parsed as events."""
    return lake.table(
        "dead_letters",
        "partition_no bigint, offset_no bigint, reason string, value_bytes int, "
        "produced_at timestamp, msg_key binary, msg_value binary",
    )


def load_exports(
    spark: SparkSession,
    exports: str,
    lake: Lakehouse,
    run_no: int,
    limits: IngestLimits = IngestLimits(),
) -> bool:
    """Append the events and rejected lines from new CSV files to their tables, tagged with ``run_no``."""

    def write_batch(events: DataFrame, batch: Batch) -> None:
        export_events_table(lake).append_once(
            events.withColumn("run_no", lit(run_no)), batch.name
        )

    return drain(
        _start_export_stream(
            spark, exports, write_batch, lake, "load_exports", limits, run_no
        )
    )


def publish_exports(
    spark: SparkSession,
    exports: str,
    topic: Topic,
    lake: Lakehouse,
    limits: IngestLimits = IngestLimits(),
    timeout_seconds: float | None = None,
) -> bool:
    """Publish events from new CSV files to ``topic``. Malformed lines are quarantined without failing the file."""

    def publish_batch(events: DataFrame, batch: Batch) -> None:
        topic.publish(encode_messages(events), batch)

    query = _start_export_stream(
        spark, exports, publish_batch, lake, "publish_exports", limits
    )
    return drain(query, timeout_seconds=timeout_seconds)


def drain_topic_to_inbox(
    spark: SparkSession,
    topic: Topic,
    inbox: str,
    lake: Lakehouse,
    limits: IngestLimits = IngestLimits(),
    timeout_seconds: float | None = None,
) -> bool:
    """Write new messages to small inbox files. Malformed messages are dead-lettered without blocking the stream."""

    def write_batch(records: DataFrame, batch: Batch) -> None:
        inbox_table(inbox, limits.inbox_events_per_file).append_once(
            to_inbox_lines(records), batch.name
        )

    Files(spark).make_folder(inbox)
    query = _start_topic_stream(
        spark, topic, write_batch, lake, "topic_to_inbox", limits
    )
    return drain(query, timeout_seconds=timeout_seconds)


def drain_topic_to_bronze(
    spark: SparkSession,
    topic: Topic,
    lake: Lakehouse,
    limits: IngestLimits = IngestLimits(),
) -> bool:
    """Append new messages directly to Bronze, for deployments where the inbox has no other consumers."""

    def write_batch(records: DataFrame, batch: Batch) -> None:
        _append_bronze(records, lake, batch)

    has_new_data = drain(
        _start_topic_stream(spark, topic, write_batch, lake, "topic_to_bronze", limits)
    )
    bronze_table(lake).declare(spark)
    return has_new_data


def load_inbox(
    spark: SparkSession,
    inbox: str,
    lake: Lakehouse,
    limits: IngestLimits = IngestLimits(),
) -> bool:
    """Append the lines of new inbox files to Bronze unchanged. A malformed line yields a row of null event fields."""

    def write_batch(lines: DataFrame, batch: Batch) -> None:
        _append_bronze(decode_lines(lines), lake, batch)

    lines = stream_inbox(spark, inbox, limits.inbox_files_per_batch)
    has_new_data = drain(
        start_foreach_batch(lines, write_batch, lake.checkpoint("inbox_to_bronze"))
    )
    bronze_table(lake).declare(spark)
    return has_new_data


def _append_bronze(decoded: DataFrame, lake: Lakehouse, batch: Batch) -> None:
    bronze_table(lake).append_once(
        decoded.select("event.*", current_timestamp().alias("loaded_at")), batch.name
    )


def _start_export_stream(
    spark: SparkSession,
    exports: str,
    sink: BatchHandler,
    lake: Lakehouse,
    job_name: str,
    limits: IngestLimits,
    run_no: int | None = None,
) -> StreamingQuery:
    def route_batch(raw_text: DataFrame, batch: Batch) -> None:
        with cached(number_lines(raw_text, exports)) as lines:
            rejects = export_rejects(lines).withColumn(
                "run_no", lit(run_no).cast("int")
            )
            export_rejects_table(lake).append_once(rejects, batch.name)
            sink(export_events(lines), batch)

    return start_foreach_batch(
        stream_exports(spark, exports, limits.export_events_per_batch),
        route_batch,
        lake.checkpoint(job_name),
    )


def _start_topic_stream(
    spark: SparkSession,
    topic: Topic,
    sink: BatchHandler,
    lake: Lakehouse,
    job_name: str,
    limits: IngestLimits,
) -> StreamingQuery:
    def route_batch(records: DataFrame, batch: Batch) -> None:
        with cached(decode_records(records)) as decoded:
            dead_letters_table(lake).append_once(dead_letters(decoded), batch.name)
            sink(filter_parsed_records(decoded), batch)

    return start_foreach_batch(
        topic.stream(spark, limits.topic_records_per_batch),
        route_batch,
        lake.checkpoint(job_name),
    )
