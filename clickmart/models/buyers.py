"""Buyer clustering and churn prediction. Events without a timestamp are ignored."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from clickmart.config import SegmentRules
from clickmart.functions.events import has_time, is_event_type
from clickmart.functions.times import utc_date
from clickmart.gold.facts import compute_current_buyer_totals, latest_date
from clickmart.models.classifier import fit_probability
from clickmart.schemas import CART_EVENT, PURCHASE_EVENT
from clickmart.session import run_concurrently
from clickmart.workspace import materialize

RFM_FEATURES = ("recency", "frequency", "monetary")
RECENT_DAYS = 14


def clusters(events: DataFrame, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Return each buyer's recency, frequency and spend (RFM) with the k-means cluster assigned from them.

    Frequency and spend are log-transformed so that a few wholesalers do not dominate the clustering.
    """
    buyers = materialize(
        compute_current_buyer_totals(events.filter(has_time())).select(
            "user_id", *RFM_FEATURES
        )
    )
    if buyers.isEmpty():
        return buyers.withColumn("cluster_id", lit(0))
    features = array("recency", log1p("frequency"), log1p(greatest("monetary", lit(0))))
    points = buyers.withColumn("figures", array_to_vector(features))
    points = (
        StandardScaler(inputCol="figures", outputCol="features", withMean=True)
        .fit(points)
        .transform(points)
    )
    # The block solver, which Spark may select automatically, fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=50,
        tol=1e-2,
        solver="row",
        predictionCol="cluster_id",
    ).fit(points)
    return model.transform(points).select(*buyers.columns, "cluster_id")


def compute_churn_scores(
    events: DataFrame, rules: SegmentRules = SegmentRules(), num_folds: int = 3
) -> DataFrame:
    """Return each buyer's churn probability as of one churn period ago, along with the observed churn label.

    Features use no data after that cutoff. Predictions are out-of-fold: each fold of buyers is scored by a
    model trained on the other folds, so scores can be evaluated against the labels without leakage.
    """
    fold = pmod(xxhash64("user_id"), lit(num_folds))
    buyers = materialize(_build_features_at_cutoff(events, rules.churn_after_days + 1))
    log_columns = (
        *RFM_FEATURES,
        "idle_days",
        "known_days",
        "events",
        "recent_events",
        "carts",
    )
    features = [col("idle_days"), *map(log1p, log_columns)]
    fit_tasks = [
        partial(fit_probability, buyers.filter(fold != held_out), features, "churned")
        for held_out in range(num_folds)
    ]
    probabilities = array(*run_concurrently(events.sparkSession, fit_tasks))
    return buyers.select(
        "user_id",
        *RFM_FEATURES,
        "churned",
        get(probabilities, fold.cast("int")).alias("churn_probability"),
    )


def _build_features_at_cutoff(events: DataFrame, label_window_days: int) -> DataFrame:
    age = col("age")
    is_history = age >= 0
    is_past_purchase = (age >= 0) & is_event_type(PURCHASE_EVENT)

    def when_past_purchase(column: str) -> Column:
        return when(is_past_purchase, col(column))

    return (
        events.filter(has_time())
        .withColumn(
            "age",
            datediff(latest_date(events), utc_date("event_time")) - label_window_days,
        )
        .groupBy("user_id")
        .agg(
            F.min(when_past_purchase("age")).alias("recency"),
            count_distinct(when_past_purchase("user_session")).alias("frequency"),
            F.sum(when_past_purchase("price")).alias("monetary"),
            F.min(when(is_history, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            count_if(is_history).alias("events"),
            count_if(is_history & (age < RECENT_DAYS)).alias("recent_events"),
            count_if(is_history & is_event_type(CART_EVENT)).alias("carts"),
            (~bool_or(is_event_type(PURCHASE_EVENT) & ~is_history)).alias("churned"),
        )
        .dropna(subset=["recency"])
    )
