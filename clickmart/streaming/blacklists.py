"""Incrementally maintain the bot and spam blacklists without rescanning Bronze.

The job runs as two queries. The first pre-aggregates each raw batch by user and session, so even a skewed session with
a third of all traffic reduces to one row. The second streams those aggregates and maintains the running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from clickmart.config import BlacklistRules
from clickmart.silver.blacklists import (
    ACTIVITY_SCHEMA,
    BOT,
    BLACKLIST_ENTRY_KEY,
    BLACKLIST_ENTRY_SCHEMA,
    aggregate_session_activity,
    explode_blacklist_keys,
    evaluate_blacklist_rules,
)
from clickmart.sources.merge import merge_into
from clickmart.sources.streams import (
    Batch,
    drain,
    start_foreach_batch,
    start_update_stream,
)
from clickmart.sources.tables import Lakehouse, Table


def activity_totals_table(lake: Lakehouse) -> Table:
    """Return the intermediate table of activity aggregates, written by the first query and read by the second."""
    return lake.table("watched_activity", ACTIVITY_SCHEMA)


def streaming_blacklist_table(lake: Lakehouse) -> Table:
    """Return the table of current bot and spam entries. If thresholds change, a key is re-evaluated on its next event."""
    return lake.table("watched_blacklist", BLACKLIST_ENTRY_SCHEMA)


def start_activity_aggregation(
    bronze_df: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each raw batch's counts per user and session, as input for the blacklist query."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        activity_totals_table(lake).append_once(
            aggregate_session_activity(batch_df), batch.name
        )

    projected_df = bronze_df.select(
        "user_id", "user_session", "event_time", "event_type"
    )
    return start_foreach_batch(
        projected_df, write_batch, lake.checkpoint("activity_sums"), every
    )


def evaluate_streaming_blacklist_rules(
    activity: DataFrame, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Apply ``evaluate_blacklist_rules`` to all users and sessions in a stream of activity aggregates.

    Streaming does not support distinct counts, so each user's sessions are deduplicated and counted on first
    occurrence. State holds one small row per user, session and user-session pair, regardless of event volume.
    """
    new_sessions = (
        activity.select("user_id", "user_session")
        .dropna()
        .dropDuplicates()
        .select(
            lit(BOT).alias("list_name"),
            col("user_id").alias("listed_key"),
            lit(1).alias("sessions"),
        )
    )
    return evaluate_blacklist_rules(
        explode_blacklist_keys(activity).unionByName(
            new_sessions, allowMissingColumns=True
        ),
        rules,
    )


def start_blacklist_updates(
    spark: SparkSession,
    lake: Lakehouse,
    rules: BlacklistRules = BlacklistRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts flagged keys and deletes cleared keys after each batch of activity aggregates."""

    def write_batch(updates_df: DataFrame, batch: Batch) -> None:
        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, BLACKLIST_ENTRY_KEY, "left_anti"
            ).unionByName(updates_df.dropna(subset=["measure"]))

        merge_into(
            updates_df.sparkSession, streaming_blacklist_table(lake), merge_updates
        )

    activity = activity_totals_table(lake).stream(spark)
    return start_update_stream(
        evaluate_streaming_blacklist_rules(activity, rules),
        write_batch,
        lake.checkpoint("blacklist_watch"),
        every,
    )


def update_blacklists(
    bronze_df: DataFrame, lake: Lakehouse, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Run both queries over new data in the ``bronze_df`` stream and return the stored blacklist entries."""
    drain(start_activity_aggregation(bronze_df, lake))
    drain(start_blacklist_updates(bronze_df.sparkSession, lake, rules))
    return streaming_blacklist_table(lake).read(bronze_df.sparkSession)
