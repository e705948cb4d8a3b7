"""Purchase propensity model for sessions with at least one cart addition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, log1p, when

from clickmart.functions.events import (
    count_event_type,
    has_session,
    has_time,
    is_event_type,
    when_event_type,
    sum_or_zero,
)
from clickmart.functions.times import seconds_between, utc_midnight
from clickmart.models.classifier import fit_probability
from clickmart.schemas import (
    CART_EVENT,
    PURCHASE_EVENT,
    REMOVE_FROM_CART_EVENT,
    VIEW_EVENT,
)
from clickmart.workspace import materialize

FEATURES = (
    "carts",
    "cart_value",
    "views",
    "removals",
    "removed_value",
    "browsing_seconds",
)


def predict_purchase_propensity(events: DataFrame, training_end: dt.date) -> DataFrame:
    """Train on sessions whose first cart event precedes ``training_end``; predict purchase probability for the rest.

    To avoid leakage, purchase events supply only the label and are excluded from all features, even session duration.
    """
    browsed_at = when(~is_event_type(PURCHASE_EVENT), col("event_time"))
    sessions = materialize(
        events.filter(has_time() & has_session())
        .groupBy("user_session")
        .agg(
            count_event_type(CART_EVENT).alias("carts"),
            F.sum(when_event_type(CART_EVENT, "price")).alias("cart_value"),
            count_event_type(VIEW_EVENT).alias("views"),
            count_event_type(REMOVE_FROM_CART_EVENT).alias("removals"),
            sum_or_zero(when_event_type(REMOVE_FROM_CART_EVENT, "price")).alias(
                "removed_value"
            ),
            seconds_between(F.min(browsed_at), F.max(browsed_at)).alias(
                "browsing_seconds"
            ),
            (
                F.min(when_event_type(CART_EVENT, "event_time"))
                < utc_midnight(training_end)
            ).alias("is_example"),
            bool_or(is_event_type(PURCHASE_EVENT)).alias("purchased"),
        )
        .filter(col("carts") > 0)
    )
    probability = fit_probability(
        sessions.filter("is_example"), [log1p(name) for name in FEATURES], "purchased"
    )
    return sessions.filter(~col("is_example")).select(
        "user_session",
        "carts",
        "cart_value",
        "purchased",
        probability.alias("probability"),
    )
