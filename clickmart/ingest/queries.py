"""Queries that run the ingest jobs and audits against an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from clickmart.config import IngestLimits
from clickmart.ingest import audits, jobs
from clickmart.schemas import EVENT_FIELDS
from clickmart.sources import archive
from clickmart.sources.exports import export_rejects, write_exports
from clickmart.sources.inbox import decode_lines, inbox_table
from clickmart.sources.replay import restored_topic
from clickmart.sources.tables import Lakehouse
from clickmart.sources.topic import FolderTopic, dead_letters, decode_records
from clickmart.workspace import temporary_folder


def csv_to_topic(
    spark: SparkSession, data_dir: str, limits: IngestLimits = IngestLimits()
) -> DataFrame:
    """Publish the CSV exports as JSON messages keyed by user, and return each message with its decoded fields."""
    lines = archive.export_lines(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    topic = FolderTopic(lake.folder("topic"))
    with temporary_folder(spark, "exports") as exports_dir:
        write_exports(lines, exports_dir)
        jobs.publish_exports(spark, exports_dir, topic, lake, limits)
    return decode_records(topic.read(spark)).select(
        col("msg_key").cast("string"), col("msg_value").cast("string"), "event.*"
    )


def csv_resumable_load(
    spark: SparkSession,
    data_dir: str,
    late_files_from: str = "2024",
    limits: IngestLimits = IngestLimits(),
) -> DataFrame:
    """Load the exports in three incremental runs, and count the events and rejects per file and run.

    Files whose names sort at or after ``late_files_from`` arrive for the second run; the third run is a no-op.
    """
    lines = archive.export_lines(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    is_late = col("file_name") >= late_files_from
    with temporary_folder(spark, "exports") as exports_dir:
        write_exports(lines.filter(~is_late), exports_dir)
        jobs.load_exports(spark, exports_dir, lake, 1, limits)
        write_exports(lines.filter(is_late), exports_dir)
        jobs.load_exports(spark, exports_dir, lake, 2, limits)
        jobs.load_exports(spark, exports_dir, lake, 3, limits)
    events = (
        jobs.export_events_table(lake)
        .read(spark)
        .select("file_name", "run_no", lit(True).alias("is_event"))
    )
    rejects = (
        jobs.export_rejects_table(lake)
        .read(spark)
        .select("file_name", "run_no", lit(False).alias("is_event"))
    )
    return (
        events.unionByName(rejects)
        .groupBy("file_name", "run_no")
        .agg(
            count_if("is_event").alias("events"),
            count_if(~col("is_event")).alias("rejects"),
        )
    )


def topic_to_inbox(
    spark: SparkSession, data_dir: str, limits: IngestLimits = IngestLimits()
) -> DataFrame:
    """Drain the topic into small JSON Lines files, and return the events read back from them."""
    records = archive.topic_records(spark, data_dir)
    lake = Lakehouse.fresh(spark)
    inbox_dir = lake.folder("inbox")
    with restored_topic(records) as topic:
        jobs.drain_topic_to_inbox(spark, topic, inbox_dir, lake, limits)
    return decode_lines(inbox_table(inbox_dir).read(spark)).select("event.*")


def inbox_to_bronze(
    spark: SparkSession, data_dir: str, limits: IngestLimits = IngestLimits()
) -> DataFrame:
    """Append every inbox file to Bronze unchanged, exactly once, and return the raw events."""
    lake = Lakehouse.fresh(spark)
    with temporary_folder(spark, "inbox") as inbox_dir:
        inbox_table(inbox_dir).append(
            archive.inbox_lines(spark, data_dir).select("line_text")
        )
        jobs.load_inbox(spark, inbox_dir, lake, limits)
    return jobs.bronze_table(lake).read(spark).select(*EVENT_FIELDS)


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines with their location and rejection reason, so they can be fixed and resubmitted."""
    rejects = export_rejects(archive.export_lines(spark, data_dir))
    return jobs.export_rejects_table(Lakehouse.fresh(spark)).overwrite(rejects)


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter undecodable messages with their raw bytes, and return their offsets and failure reasons."""
    failed_records = dead_letters(
        decode_records(archive.topic_records(spark, data_dir))
    )
    stored_records = jobs.dead_letters_table(Lakehouse.fresh(spark)).overwrite(
        failed_records
    )
    return stored_records.select("partition_no", "offset_no", "reason", "value_bytes")


def inbox_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inbox JSON schema drift from the nine declared string fields, which loading would otherwise hide."""
    return audits.detect_schema_drift(archive.inbox_lines(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that were lost or duplicated between the exports, the topic and the inbox."""
    return audits.find_delivery_gaps(
        archive.export_lines(spark, data_dir),
        archive.topic_records(spark, data_dir),
        archive.inbox_lines(spark, data_dir),
    )


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many topic partitions each user's events span and how many are out of event-time order."""
    return audits.count_out_of_order_records(archive.topic_records(spark, data_dir))


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, hot key share and missing offsets for each topic partition."""
    return audits.compute_partition_skew(archive.topic_records(spark, data_dir))
