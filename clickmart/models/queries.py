"""Queries that train and apply the models on an archive directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmart.config import BlacklistRules, SegmentRules
from clickmart.functions.times import utc_midnight
from clickmart.models import (
    anomalies,
    buyers,
    forecast,
    propensity,
    recommendations,
    value,
)
from clickmart.sources.archive import bronze_events, typed_events

# By default, models train on events before this UTC date.
DEFAULT_TRAINING_END = dt.date(2024, 2, 1)


def buyer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into four clusters by recency, frequency and spend; wholesalers form a distinct cluster."""
    return buyers.clusters(typed_events(spark, data_dir))


def buyer_churn_scores(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Return each buyer's churn probability as of one churn period ago, along with the observed churn label."""
    return buyers.compute_churn_scores(typed_events(spark, data_dir), rules)


def buyer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date | None = None
) -> DataFrame:
    """Return each buyer's predicted and actual spend for the 30 days after ``cutoff``.

    The cutoff defaults to 30 days before the latest event. Pass the latest event date to forecast future spend.
    """
    return value.forecast_spend(typed_events(spark, data_dir), cutoff)


def cart_purchase_propensity(
    spark: SparkSession, data_dir: str, training_end: dt.date = DEFAULT_TRAINING_END
) -> DataFrame:
    """Predict the purchase probability of each recent cart session, for targeting checkout incentives."""
    return propensity.predict_purchase_propensity(
        typed_events(spark, data_dir), training_end
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, training_end: dt.date = DEFAULT_TRAINING_END
) -> DataFrame:
    """Recommend ten products that are new to each user, based on carts and purchases before ``training_end``."""
    history = typed_events(spark, data_dir).filter(
        col("event_time") < utc_midnight(training_end)
    )
    return recommendations.recommend(history)


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last two weeks, returning forecast and actual daily sales per brand and category."""
    return forecast.backtest(typed_events(spark, data_dir))


def session_anomaly_scores(
    spark: SparkSession, data_dir: str, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Return each raw session's anomaly score and top feature, to detect bots below the blacklist thresholds."""
    return anomalies.compute_anomaly_scores(bronze_events(spark, data_dir), rules)
