"""Anomaly detection on raw sessions, to find automated traffic below the fixed blacklist thresholds.

The model is the empirical upper-tail distribution of each feature over non-blacklisted sessions. A feature's
surprisal is the negative log of the fraction of those sessions with a value at least as high. A session's score
is the sum of its surprisals (based on Li et al., "ECOD: Unsupervised outlier detection using empirical cumulative
distribution functions", 2022).
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    struct,
    zeroifnull,
)

from clickmart.analytics.sessions import count_products_per_session
from clickmart.config import BlacklistRules
from clickmart.functions.events import count_event_type
from clickmart.functions.times import parse_event_time, seconds_between
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT, VIEW_EVENT
from clickmart.silver.blacklists import flag_blacklisted, build_blacklist_entries
from clickmart.workspace import materialize

ANOMALY_FEATURES = (
    "events",
    "events_per_minute",
    "products",
    "users",
    "blind_carts",
    "idle_views",
)
# Features are binned on a log scale, so even a count of 2^63 needs only about 350 bins.
BINS_PER_LOG_UNIT = 8


def build_session_features(bronze: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute ``ANOMALY_FEATURES`` per non-null session and flag whether it or any of its users is in ``blacklist``.

    ``blind_carts`` counts cart additions beyond views and purchases; ``idle_views`` is views / (1 + carts + purchases).
    """
    views = count_event_type(VIEW_EVENT)
    carts = count_event_type(CART_EVENT)
    purchases = count_event_type(PURCHASE_EVENT)
    minutes = 1 + zeroifnull(seconds_between(F.min("time"), F.max("time"))) / 60
    return (
        flag_blacklisted(bronze.dropna(subset=["user_session"]), blacklist)
        .withColumn("time", parse_event_time(col("event_time")))
        .groupBy("user_session")
        .agg(
            count("*").alias("events"),
            (count("*") / minutes).alias("events_per_minute"),
            count_distinct("user_id").alias("users"),
            greatest(carts - views - purchases, lit(0)).alias("blind_carts"),
            (views / (1 + carts + purchases)).alias("idle_views"),
            bool_or(col("is_bot") | col("is_spam")).alias("is_listed"),
        )
        .join(count_products_per_session(bronze), "user_session")
        .select("user_session", *ANOMALY_FEATURES, "is_listed")
    )


def compute_anomaly_scores(
    bronze: DataFrame,
    rules: BlacklistRules = BlacklistRules(),
    contamination: float = 0.005,
) -> DataFrame:
    """Return each session's features, anomaly score and top contributing feature.

    ``is_suspect`` flags the highest-scoring ``contamination`` fraction of non-blacklisted sessions for manual review.
    """
    sessions = materialize(
        build_session_features(
            bronze, materialize(build_blacklist_entries(bronze, rules))
        )
    )
    is_normal = ~col("is_listed")
    surprisals = _fit_surprisal_exprs(sessions.filter(is_normal))
    top_feature = greatest(
        *(
            struct(s.alias("surprise"), lit(name).alias("name"))
            for name, s in surprisals.items()
        )
    )
    scored = sessions.withColumns(
        {"anomaly_score": sum(surprisals.values()), "main_signal": top_feature["name"]}
    )
    threshold = (
        scored.filter(is_normal)
        .agg(percentile_approx("anomaly_score", 1 - contamination))
        .scalar()
    )
    return scored.withColumn(
        "is_suspect", is_normal & (col("anomaly_score") > threshold)
    )


def _fit_surprisal_exprs(normal_sessions: DataFrame) -> dict[str, Column]:
    """Fit each feature's upper-tail distribution and return surprisal expressions keyed by feature name."""
    binned = normal_sessions.select(
        *(_log_bin(name).alias(name) for name in ANOMALY_FEATURES)
    ).unpivot([], list(ANOMALY_FEATURES), "signal", "bin")
    counts = {
        (row.signal, row.bin): row["count"]
        for row in binned.groupBy("signal", "bin").count().collect()
    }
    overflow_bin = 1 + max((bin_id for _, bin_id in counts), default=-1)

    def surprisal_expr(name: str) -> Column:
        tail_counts = list(
            accumulate(
                counts.get((name, bin_id), 0) for bin_id in range(overflow_bin, -1, -1)
            )
        )[::-1]
        surprisal_by_bin = [
            math.log((tail_counts[0] + 1) / (tail_count + 1))
            for tail_count in tail_counts
        ]
        return get(lit(surprisal_by_bin), least(_log_bin(name), lit(overflow_bin)))

    return {name: surprisal_expr(name) for name in ANOMALY_FEATURES}


def _log_bin(feature: str) -> Column:
    return floor(log1p(feature) * BINS_PER_LOG_UNIT).cast("int")
