"""Next-period spend forecasts per buyer. Events without a timestamp are ignored.

The forecast is the purchase probability times the buyer's average spend per period with a purchase. The probability
model and a calibration factor for total spend are both fitted on buyer outcomes from the previous period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from clickmart.functions.events import has_time, when_event_type, sum_or_zero
from clickmart.functions.times import utc_date
from clickmart.models.classifier import fit_probability
from clickmart.schemas import PURCHASE_EVENT
from clickmart.workspace import materialize

# Shrink the calibration factor towards 1, as if this many additional buyers had spent exactly as predicted.
PRIOR_BUYERS = 50


def forecast_spend(
    events: DataFrame, cutoff: dt.date | None = None, period_days: int = 30
) -> DataFrame:
    """For each buyer as of ``cutoff``, return previous-period spend and actual and predicted next-period spend.

    The cutoff defaults to one period before the latest event. The model uses no events after the cutoff. If the
    history is too short to train on, warn and assign every buyer the same purchase probability.
    """
    daily_activity = materialize(
        events.filter(has_time())
        .groupBy("user_id", utc_date("event_time").alias("day"))
        .agg(F.sum(when_event_type(PURCHASE_EVENT, "price")).alias("spend"))
    )
    cutoff_date = lit(
        cutoff or daily_activity.agg(date_sub(F.max("day"), period_days)).first()[0]
    ).cast("date")
    training = materialize(
        _build_features_and_label(
            daily_activity, date_sub(cutoff_date, period_days), period_days
        )
    )

    periods = greatest(col("known_days") / period_days, lit(1))
    log_columns = (
        "recency",
        "idle_days",
        "recent_spend",
        "recent_buying_days",
        "recent_active_days",
    )
    features = [
        col("idle_days"),
        log1p(col("buying_days") / periods),
        *map(log1p, log_columns),
    ]
    expected_spend = (
        fit_probability(training, features, "returning")
        * col("monetary")
        / least(periods, "buying_days")
    )
    num_buyers, ratio = training.agg(
        count("*"), try_divide(F.sum("actual_spend"), F.sum(expected_spend))
    ).first()
    calibration_factor = (num_buyers * (ratio or 0) + PRIOR_BUYERS) / (
        num_buyers + PRIOR_BUYERS
    )
    predicted_spend = greatest(expected_spend * calibration_factor, lit(0.0)).alias(
        "predicted_spend"
    )
    snapshot = _build_features_and_label(daily_activity, cutoff_date, period_days)
    return snapshot.select(
        "user_id",
        cutoff_date.alias("cutoff_date"),
        "recent_spend",
        "actual_spend",
        predicted_spend,
    )


def _build_features_and_label(
    daily_activity: DataFrame, cutoff: Column, period_days: int
) -> DataFrame:
    """Build features and next-period spend labels for users with a purchase on or before ``cutoff``."""
    age = datediff(cutoff, "day")
    spend = col("spend")
    is_history = age >= 0
    is_recent = age.between(0, period_days - 1)
    is_next_period = age.between(-period_days, -1)
    has_purchase = spend.isNotNull()
    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.min(when(is_history & has_purchase, age)).alias("recency"),
            F.min(when(is_history, age)).alias("idle_days"),
            (F.max(age) + 1).alias("known_days"),
            count_if(is_history & has_purchase).alias("buying_days"),
            count_if(is_recent & has_purchase).alias("recent_buying_days"),
            count_if(is_recent).alias("recent_active_days"),
            F.sum(when(is_history, spend)).alias("monetary"),
            sum_or_zero(when(is_recent, spend)).alias("recent_spend"),
            sum_or_zero(when(is_next_period, spend)).alias("actual_spend"),
            bool_or(is_next_period & has_purchase).alias("returning"),
        )
        .dropna(subset=["recency"])
    )
