"""Blacklists for automated traffic: bot users and spam sessions.

Both are computed from raw rows, including duplicates. Null keys are never blacklisted, and "" is a regular key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, lit, try_divide, when

from clickmart.config import BlacklistRules
from clickmart.functions.events import has_time, is_event_type
from clickmart.operators.joins import fits_broadcast, sparse_join
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT, VIEW_EVENT

BOT = "bot"
SPAM = "spam"
# The event column used as the join key for each blacklist.
KEY_COLUMN_BY_BLACKLIST = {BOT: "user_id", SPAM: "user_session"}
BLACKLIST_ENTRY_SCHEMA = "list_name string, listed_key string, measure double"
BLACKLIST_ENTRY_KEY = ["list_name", "listed_key"]

ACTIVITY_COUNT_COLUMNS = ("events", "count_carts", "count_views", "count_purchases")
RULE_INPUT_COLUMNS = (*ACTIVITY_COUNT_COLUMNS, "sessions")
ACTIVITY_SCHEMA = ", ".join(
    [
        "user_id string",
        "user_session string",
        *(f"{name} bigint" for name in ACTIVITY_COUNT_COLUMNS),
    ]
)


def to_activity_counts(bronze: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each raw row to its contribution to the activity counts, passing through ``extra_columns``."""
    flags = (
        has_time(),
        is_event_type(CART_EVENT),
        is_event_type(VIEW_EVENT),
        is_event_type(PURCHASE_EVENT),
    )
    counts = (
        flag.cast("bigint").alias(name)
        for name, flag in zip(ACTIVITY_COUNT_COLUMNS, flags)
    )
    return bronze.select("user_id", "user_session", *extra_columns, *counts)


def aggregate_session_activity(bronze: DataFrame, *group_columns: str) -> DataFrame:
    """Pre-aggregate activity by user, session and ``group_columns``: far fewer rows, same blacklist results."""
    sums = (F.sum(name).alias(name) for name in ACTIVITY_COUNT_COLUMNS)
    return (
        to_activity_counts(bronze, *group_columns)
        .groupBy("user_id", "user_session", *group_columns)
        .agg(*sums)
    )


def is_bot(clicks_per_session: Column, rules: BlacklistRules) -> Column:
    """Return a predicate for users whose events per session exceed the bot threshold."""
    return clicks_per_session > rules.max_clicks_per_session


def is_spam(rules: BlacklistRules) -> Column:
    """Return a predicate for sessions that exceed the cart threshold with no views or purchases."""
    has_no_views_or_purchases = col("count_views") + col("count_purchases") == 0
    return has_no_views_or_purchases & (col("count_carts") > rules.max_blind_carts)


def detect_bots(
    activity_counts: DataFrame, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Return (user_id, events, sessions, clicks_per_session) for each bot. Users with no sessions are never bots."""
    return (
        activity_counts.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            count_distinct("user_session").alias("sessions"),
        )
        .withColumn("clicks_per_session", try_divide("events", "sessions"))
        .filter(is_bot(col("clicks_per_session"), rules))
    )


def spam(
    activity_counts: DataFrame, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Return (user_session, count_carts, count_views, count_purchases) for each spam session."""
    return (
        activity_counts.filter(col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("count_carts", "count_views", "count_purchases")
            )
        )
        .filter(is_spam(rules))
    )


def build_blacklist_entries(
    bronze: DataFrame, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Build both blacklists as (list_name, listed_key, measure) in one scan. Materialize the result before use."""
    session_activity = aggregate_session_activity(bronze).withColumn(
        "sessions", isnotnull("user_session").cast("bigint")
    )
    return evaluate_blacklist_rules(
        explode_blacklist_keys(session_activity), rules
    ).dropna(subset=["measure"])


def explode_blacklist_keys(activity_counts: DataFrame) -> DataFrame:
    """Unpivot each row into one per blacklist, keyed by user (bot) and by session (spam). Null keys are dropped."""
    non_key_columns = [
        name
        for name in activity_counts.columns
        if name not in KEY_COLUMN_BY_BLACKLIST.values()
    ]
    key_columns = [
        col(column).alias(name) for name, column in KEY_COLUMN_BY_BLACKLIST.items()
    ]
    return activity_counts.unpivot(
        non_key_columns, key_columns, *BLACKLIST_ENTRY_KEY
    ).dropna(subset=["listed_key"])


def evaluate_blacklist_rules(
    keyed_counts: DataFrame, rules: BlacklistRules
) -> DataFrame:
    """Return (list_name, listed_key, measure) for every key; the measure is null unless the key is blacklisted.

    ``keyed_counts`` comes from ``explode_blacklist_keys``. Its ``sessions`` column must count each user session once.
    """
    totals = keyed_counts.groupBy(*BLACKLIST_ENTRY_KEY).agg(
        *(F.sum(name).alias(name) for name in RULE_INPUT_COLUMNS)
    )
    return totals.select(
        *BLACKLIST_ENTRY_KEY, violation_measure(rules).alias("measure")
    )


def violation_measure(rules: BlacklistRules) -> Column:
    """Compute the measure from ``RULE_INPUT_COLUMNS``: events per session for bots, cart count for spam, else null."""
    clicks_per_session = try_divide("events", "sessions")
    bot_measure = when(is_bot(clicks_per_session, rules), clicks_per_session)
    spam_measure = when(is_spam(rules), col("count_carts"))
    return when(col("list_name") == BOT, bot_measure).otherwise(spam_measure)


def exclude_blacklisted(
    events: DataFrame, blacklist: DataFrame, skew_profile: DataFrame | None = None
) -> DataFrame:
    """Filter out events whose user or session is blacklisted.

    ``events`` may be a stream if ``skew_profile`` provides a batch of similar traffic for hot key detection.
    """
    return _join_blacklists(events, blacklist, "left_anti", skew_profile).select(
        *events.columns
    )


def flag_blacklisted(events: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add non-null ``is_bot`` and ``is_spam`` flags."""
    return _join_blacklists(events, blacklist, "left").fillna(
        False, ["is_bot", "is_spam"]
    )


def select_blacklisted(events: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the events whose user or session is blacklisted."""
    return (
        flag_blacklisted(events, blacklist)
        .filter(col("is_bot") | col("is_spam"))
        .select(*events.columns)
    )


def _join_blacklists(
    events: DataFrame,
    blacklist: DataFrame,
    how: str,
    skew_profile: DataFrame | None = None,
) -> DataFrame:
    lookups = {
        column: blacklist.filter(col("list_name") == name).select(
            col("listed_key").alias(column), lit(True).alias(f"is_{name}")
        )
        for name, column in KEY_COLUMN_BY_BLACKLIST.items()
    }
    return sparse_join(events, lookups, how, skew_profile, fits_broadcast(blacklist))
