"""Detect automated traffic that the two blacklist rules miss: session bursts and account rings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from clickmart.config import BlacklistRules
from clickmart.functions.events import has_session
from clickmart.functions.times import parse_event_time
from clickmart.operators.graphs import connected_components
from clickmart.operators.joins import lookup_join, sparse_join
from clickmart.silver.blacklists import to_activity_counts, detect_bots
from clickmart.workspace import materialize


def detect_session_bursts(
    bronze: DataFrame, max_events_per_second: int = 100
) -> DataFrame:
    """Return sessions that exceed the rate limit in any clock second, with their peak second (earliest on ties)."""
    event_count = col("count")
    is_burst = event_count > max_events_per_second
    peak = F.min(when(is_burst, struct((-event_count).alias("fewer"), "second")))
    return (
        bronze.dropna(subset=["user_session"])
        .groupBy("user_session", parse_event_time(col("event_time")).alias("second"))
        .count()
        .dropna(subset=["second"])
        .groupBy("user_session")
        .agg(
            peak["second"].alias("peak_time"),
            F.max(event_count).alias("peak_events"),
            count_if(is_burst).alias("burst_seconds"),
            F.sum(event_count).alias("events"),
        )
        .filter(col("burst_seconds") > 0)
    )


def detect_account_rings(
    bronze: DataFrame, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Return users linked by shared sessions, with the size and bot count of their connected component.

    Each user in a shared session gets an edge to its minimum user ID, which connects them without generating all pairs.
    """
    session_users = bronze.filter(has_session() & (col("user_id") != "")).select(
        "user_session", "user_id"
    )
    shared_sessions = materialize(
        session_users.distinct()
        .groupBy("user_session")
        .agg(F.min("user_id").alias("b"), count("*").alias("users"))
        .filter(col("users") > 1)
        .drop("users")
    )
    edges = sparse_join(session_users, {"user_session": shared_sessions}).select(
        col("user_id").alias("a"), "b"
    )
    bot_flags = detect_bots(to_activity_counts(bronze), rules).select(
        "user_id", lit(True).alias("is_bot")
    )
    members = materialize(
        connected_components(edges)
        .withColumnRenamed("node", "user_id")
        .join(bot_flags, "user_id", "left")
        .fillna({"is_bot": False})
    )
    groups = materialize(
        members.groupBy("component").agg(
            F.min("user_id").alias("group_id"),
            count("*").alias("group_size"),
            count_if("is_bot").alias("group_bots"),
        )
    )
    return lookup_join(members, groups, "component").select(
        "user_id", "group_id", "group_size", "is_bot", "group_bots"
    )
