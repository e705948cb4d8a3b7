"""Data quality audits for events moving between the exports, the topic and the inbox."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    reverse,
    unix_seconds,
    when,
)

from clickmart.functions.events import sum_or_zero
from clickmart.functions.json_text import member_kinds, utf8_text
from clickmart.functions.times import parse_event_time
from clickmart.operators.sequences import with_running_max
from clickmart.schemas import EVENT_FIELDS
from clickmart.sources.exports import export_events
from clickmart.sources.inbox import decode_lines
from clickmart.sources.topic import decode_records, filter_parsed_records
from clickmart.workspace import materialize

OFFSETS_PER_CHUNK = 100_000


def detect_schema_drift(inbox_lines: DataFrame) -> DataFrame:
    """Count lines and files per JSON field name and type, including declared fields that are missing.

    Nearly all lines in a file share a schema, so lines are aggregated by schema before the fields are exploded.
    """
    schema_counts = (
        filter_parsed_records(decode_lines(inbox_lines))
        .groupBy("file_name", member_kinds(col("line_text")).alias("members"))
        .agg(count("*").alias("lines"))
    )
    declared_fields = lit(list(EVENT_FIELDS))
    reversed_members = reverse("members")
    position = array_position(reversed_members["name"], col("member_name")).cast("int")
    return (
        schema_counts.withColumn(
            "member_name", explode(array_union(col("members.name"), declared_fields))
        )
        .groupBy(
            "member_name",
            coalesce(get(reversed_members, position - 1)["kind"], lit("missing")).alias(
                "json_kind"
            ),
        )
        .agg(
            col("member_name").isin(*EVENT_FIELDS).alias("is_declared"),
            F.sum("lines").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )


def find_delivery_gaps(
    export_lines: DataFrame, topic_records: DataFrame, inbox_lines: DataFrame
) -> DataFrame:
    """Return events whose counts differ between the exports, the topic and the inbox, with the count at each stage.

    Missing and null JSON fields are compared as "", because the CSV exports cannot distinguish them from empty strings.
    """
    stages = {
        "export_copies": export_events(export_lines).select(*EVENT_FIELDS),
        "topic_copies": filter_parsed_records(decode_records(topic_records))
        .select("event.*")
        .fillna(""),
        "inbox_copies": filter_parsed_records(decode_lines(inbox_lines))
        .select("event.*")
        .fillna(""),
    }
    tagged_events = reduce(
        DataFrame.unionByName,
        (
            events.withColumn("stop", lit(stage))
            for stage, events in enumerate(stages.values())
        ),
    )
    return (
        tagged_events.groupBy(*EVENT_FIELDS)
        .agg(
            *(
                count_if(col("stop") == stage).alias(name)
                for stage, name in enumerate(stages)
            )
        )
        .filter(least(*stages) != greatest(*stages))
    )


def count_out_of_order_records(
    topic_records: DataFrame, offsets_per_chunk: int = OFFSETS_PER_CHUNK
) -> DataFrame:
    """Return the number of out-of-order records and their maximum lateness for each message key.

    A record is out of order if an earlier offset with the same key and partition has a later event time.
    """
    timestamped_records = materialize(
        decode_records(topic_records)
        .select(
            utf8_text(col("msg_key")).alias("user_id"),
            "partition_no",
            "offset_no",
            unix_seconds(parse_event_time(col("event.event_time"))).alias("second"),
        )
        .filter((col("user_id") != "") & col("second").isNotNull())
    )
    chunk = floor(col("offset_no") / offsets_per_chunk)
    lateness_seconds = col("latest_second") - col("second")
    return (
        with_running_max(
            timestamped_records,
            ["user_id", "partition_no"],
            "offset_no",
            chunk,
            "second",
            "latest_second",
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("records"),
            count_distinct("partition_no").alias("partition_count"),
            count_if(lateness_seconds > 0).alias("out_of_order"),
            F.max(lateness_seconds).alias("max_setback_seconds"),
        )
    )


def compute_partition_skew(topic_records: DataFrame) -> DataFrame:
    """Return each partition's offset range, missing offset count, size, and its most frequent key's share of records.

    ``load_ratio`` is the partition's record count divided by the average across partitions. Null keys are ignored when
    finding the most frequent key.
    """
    record_count = col("records")
    global_window = Window.partitionBy()
    return (
        topic_records.groupBy("partition_no", "msg_key")
        .agg(
            count("*").alias("records"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            sum_or_zero(octet_length("msg_value")).alias("value_bytes"),
        )
        .groupBy("partition_no")
        .agg(
            F.sum(record_count).alias("records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (
                F.max("last_offset") - F.min("first_offset") + 1 - F.sum(record_count)
            ).alias("missing_offsets"),
            F.sum("value_bytes").alias("value_bytes"),
            (
                F.max(when(isnotnull("msg_key"), record_count).otherwise(0))
                / F.sum(record_count)
            ).alias("top_key_share"),
        )
        .withColumn("load_ratio", record_count / avg(record_count).over(global_window))
    )
