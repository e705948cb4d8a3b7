"""Helpers for starting and awaiting streaming queries, shared by all incremental jobs.

A query stops after processing the available input, unless ``trigger_interval`` is set to keep it polling.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickmart.session import default_settings, is_local
from clickmart.sources.tables import Table
from clickmart.workspace import materialize, temporary_folder

log = logging.getLogger(__name__)

STREAM_SETTINGS = {
    # Keep state on disk instead of on the heap so that it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job waits for a watermark to emit output, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_POLL_SECONDS = 1


class Batch(NamedTuple):
    """Micro-batch identifier. A batch replayed after a restart has the same identifier and rows."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"batch-{self.number:08d}-{self.stream_id}"


BatchHandler = Callable[[DataFrame, Batch], None]


def start_append_stream(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append ``stream`` to ``table`` exactly once using Spark's file sink.

    The sink tracks the table's files in its own metadata log, so the stream must be the table's only writer.
    """
    table.register(stream)
    writer = stream.writeStream.format(table.format).option("path", table.path)
    return _start_query(stream.sparkSession, writer, checkpoint, trigger_interval)


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``. The batch is committed to the checkpoint only after ``handler`` returns."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        handler(
            batch_df,
            Batch(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )
        log.info(
            "Batch %d of %s took %.1f seconds",
            batch_id,
            checkpoint,
            time.monotonic() - start_time,
        )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, trigger_interval)


def start_update_stream(
    aggregate: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with the rows of a streaming ``aggregate`` that changed in each micro-batch.

    The rows are materialized first: each full pass would update the state again, and a partial pass would not update it.
    """

    def materialize_and_handle(batch_df: DataFrame, batch: Batch) -> None:
        with temporary_folder(batch_df.sparkSession, "updates") as folder:
            handler(materialize(batch_df, folder), batch)

    return start_foreach_batch(
        aggregate, materialize_and_handle, checkpoint, trigger_interval, "update"
    )


def first_seen(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, emitting each key in its first micro-batch with ``aggregates`` of its rows in that batch.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas an aggregation combines them before
    the shuffle. A watermark on one of the keys bounds the state. Write the result with ``start_first_seen_stream``.
    """
    return (
        compute_running_aggregates(stream, keys, *aggregates)
        .filter("is_new")
        .drop("is_new")
    )


def compute_running_aggregates(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running ``aggregates`` per key, with ``is_new`` flagging keys not seen in an earlier micro-batch."""
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    return timestamped.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)


def start_first_seen_stream(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the output of ``first_seen`` to ``table`` exactly once."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not table.append_once(batch_df, batch.name):
            # This replayed batch is already in the table, but must still be evaluated to update the state store.
            batch_df.write.save(format="noop", mode="append")

    return start_foreach_batch(
        stream, append_batch, checkpoint, trigger_interval, "update"
    )


def drain(*queries: StreamingQuery, timeout_seconds: float | None = None) -> bool:
    """Wait for the queries to terminate and return whether any processed new input. A failure stops them all."""
    start_time = time.monotonic()
    try:
        # Poll each query in turn so that a failure is detected even while another query is still running.
        while active_ids := [
            query.id for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]:
            if timeout_seconds and time.monotonic() - start_time > timeout_seconds:
                raise TimeoutError(
                    f"Stream {active_ids[0]} was not done after {timeout_seconds} seconds"
                )
        return any(
            progress.numInputRows
            for query in queries
            for progress in query.recentProgress
        )
    finally:
        for query in queries:
            query.stop()


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call may return after a source poll that started before the input arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    settings = STREAM_SETTINGS | (
        _single_machine_settings(spark) if is_local(spark) else {}
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()


def _single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings that avoid 200 state stores and distributed listing of a few hundred files."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }
