"""The event topic: messages keyed by user ID, with JSON objects as values.

Both implementations return records as (partition_no, offset_no, produced_at, msg_key, msg_value).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    when,
)

from clickmart.functions.json_text import (
    event_to_json,
    is_json_value,
    utf8_text,
    with_json_event,
)
from clickmart.schemas import TOPIC_RECORD_SCHEMA
from clickmart.sources.streams import Batch
from clickmart.sources.tables import Table

# monotonically_increasing_id stores the row number within each partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class Topic(Protocol):
    """Interface for publishing to and reading from a message topic."""

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish the (msg_key, msg_value) rows of one micro-batch."""

    def stream(self, spark: SparkSession, records_per_batch: int) -> DataFrame:
        """Stream records from the earliest offsets, in micro-batches of about ``records_per_batch``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector. Delivery is at-least-once: a replayed batch is sent again. Silver
    deduplicates events, but the blacklists count every delivery, so a resent batch can push a user over a threshold.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format(self.connector).options(
            **self._connection(), topic=self.name
        ).mode("append").save()

    def stream(self, spark: SparkSession, records_per_batch: int) -> DataFrame:
        reader = spark.readStream.format(self.connector).options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=records_per_batch,
        )
        return from_kafka_schema(reader.options(**self._connection()).load())

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_schema(
            spark.read.load(
                format=self.connector, subscribe=self.name, **self._connection()
            )
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic for environments without a broker. Publishing is idempotent per batch."""

    path: str
    records_per_file: int = 25_000

    @property
    def table(self) -> Table:
        return Table(
            self.path, TOPIC_RECORD_SCHEMA, max_rows_per_file=self.records_per_file
        )

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        offset = (
            monotonically_increasing_id() % _ROWS_PER_TASK
            + batch.number * _ROWS_PER_TASK
        )
        records = messages.select(
            spark_partition_id().cast("bigint").alias("partition_no"),
            offset.alias("offset_no"),
            current_timestamp().alias("produced_at"),
            "msg_key",
            "msg_value",
        )
        self.table.append_once(records, batch.name)

    def stream(self, spark: SparkSession, records_per_batch: int) -> DataFrame:
        return self.table.stream(
            spark, maxFilesPerTrigger=max(1, records_per_batch // self.records_per_file)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def from_kafka_schema(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("produced_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event to a message keyed by user ID, with its nine fields as a JSON object."""
    return events.select(
        col("user_id").cast("binary").alias("msg_key"),
        event_to_json().cast("binary").alias("msg_value"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add an ``event`` struct column, which is null unless the value is exactly one UTF-8 JSON object."""
    return with_json_event(records, utf8_text(col("msg_value")))


def filter_parsed_records(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records or lines that were successfully parsed into an event."""
    return decoded_df.filter(col("event").isNotNull())


def dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the records that failed to parse, with the failure reason and original bytes."""
    value = col("msg_value")
    reason = (
        when(value.isNull() | (octet_length(value) == 0), "empty")
        .when(utf8_text(value).isNull(), "not_utf8")
        .when(is_json_value(value.cast("string")), "not_object")
        .otherwise("not_json")
    )
    return decoded_df.filter(col("event").isNull()).select(
        "partition_no",
        "offset_no",
        reason.alias("reason"),
        octet_length(value).alias("value_bytes"),
        "produced_at",
        "msg_key",
        "msg_value",
    )
