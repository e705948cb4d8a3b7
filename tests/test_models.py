"""Model tests: holdout accuracy, data leakage, and edge cases."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from clickmart.functions.times import utc_midnight
from clickmart.models import (
    anomalies,
    buyers,
    forecast,
    propensity,
    queries,
    recommendations,
    sql,
    value,
)
from clickmart.sources.archive import typed_events
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.rows import (
    at,
    day,
    event,
    make_event_df,
    raw,
    make_raw_df,
    format_event_time,
)

# Maps each model to the key columns and the prediction column of its output.
MODELS = {
    queries.buyer_clusters: (["user_id"], "cluster_id"),
    queries.buyer_churn_scores: (["user_id"], "churn_probability"),
    queries.buyer_value_forecast: (["user_id"], "predicted_spend"),
    queries.cart_purchase_propensity: (["user_session"], "probability"),
    queries.product_recommendations: (["user_id", "product_id"], "score"),
    queries.daily_sales_forecast: (
        ["brand", "main_category", "date_key"],
        "forecast_gmv",
    ),
    queries.session_anomaly_scores: (["user_session"], "anomaly_score"),
}


@pytest.fixture
def sample(data_root) -> str:
    return f"{data_root}/sf0.1"


def table(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.parametrize("model", MODELS)
def test_model_handles_edge_cases_and_empty_input(spark, awkward, empty, model):
    key_cols, prediction_col = MODELS[model]
    result_df = model(spark, awkward)
    empty_df = model(spark, empty)
    pdf = table(result_df)
    assert len(pdf) and not pdf.duplicated(key_cols).any()
    assert np.isfinite(pdf[prediction_col]).all() and (pdf[prediction_col] >= 0).all()
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


@pytest.mark.parametrize(
    ("model", "statement"),
    [
        pytest.param(queries.buyer_clusters, sql.CLUSTERED_BUYERS, id="clusters"),
        pytest.param(queries.buyer_churn_scores, sql.BUYERS_AT_CUTOFF, id="churn"),
        pytest.param(queries.buyer_value_forecast, sql.SPEND_AROUND_CUTOFF, id="value"),
        pytest.param(
            queries.cart_purchase_propensity, sql.SCORED_CART_SESSIONS, id="propensity"
        ),
        pytest.param(
            queries.product_recommendations, sql.RECOMMENDED_RANKS, id="recommendations"
        ),
        pytest.param(
            queries.daily_sales_forecast, sql.SALES_ON_TEST_DAYS, id="forecast"
        ),
    ],
)
def test_non_prediction_columns_match_reference_sql(spark, awkward, model, statement):
    _, prediction_col = MODELS[model]
    assert_matches_sql(
        model(spark, awkward).drop(prediction_col, "product_id"), statement, awkward
    )


def test_clusters_are_compact_and_converged(spark, sample):
    pdf = table(queries.buyer_clusters(spark, sample))
    features = np.column_stack(
        [pdf.recency, np.log1p(pdf.frequency), np.log1p(pdf.monetary)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [features[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95
    assert (
        distances[np.arange(len(pdf)), pdf.cluster_id].sum() <= (features**2).sum() / 2
    )


@pytest.mark.parametrize("users", ["a", "abcde"])
def test_identical_buyers_share_a_cluster(spark, users):
    events = make_event_df(spark, [event("purchase", user_id=user) for user in users])
    assert_rows_equal(buyers.clusters(events), [(user, 0, 1, 2.5, 0) for user in users])


def test_one_cluster_per_buyer_when_fewer_buyers_than_clusters(spark):
    events = make_event_df(
        spark, [event("purchase", at(days=n), user_id=str(n)) for n in range(3)]
    )
    assert_rows_equal(buyers.clusters(events).select("cluster_id"), [(0,), (1,), (2,)])


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, sample):
    pdf = table(queries.buyer_churn_scores(spark, sample))
    assert area_under_roc(pdf.churned, pdf.churn_probability) >= 0.7
    assert pdf.churn_probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.05)


def test_buyer_churn_score_ignores_own_events_after_cutoff(spark):
    history = [event("purchase", at(days=-n), user_id=str(n)) for n in range(40)]
    history += [event("purchase", at(days=61), user_id=str(n)) for n in range(0, 30, 2)]
    post_cutoff = [
        event(kind, at(days=1), user_id="7", user_session="later")
        for kind in ("view", "cart", "purchase")
    ]
    churned, retained = (
        buyers.compute_churn_scores(make_event_df(spark, events))
        .where("user_id = '7'")
        .first()
        for events in (history, history + post_cutoff)
    )
    assert (
        churned.recency,
        churned.frequency,
        churned.monetary,
        churned.churned,
        retained.churned,
    ) == (7, 1, 2.5, True, False)
    assert retained.churn_probability == pytest.approx(churned.churn_probability)


def test_purchase_propensity_meets_auc_and_calibration_thresholds(spark, sample):
    pdf = table(queries.cart_purchase_propensity(spark, sample))
    assert area_under_roc(pdf.purchased, pdf.probability) >= 0.65
    assert pdf.probability.mean() == pytest.approx(pdf.purchased.mean(), abs=0.05)


def test_scored_session_labels_do_not_leak_into_propensity(spark):
    training = [
        event("cart", at(days=-1), user_session=str(n), price=n + 1.0)
        for n in range(20)
    ]
    training += [
        event("purchase", at(days=-1), user_session=str(n)) for n in range(10, 20)
    ]
    holdout = [
        event("cart", user_session=session) for session in ("buys", "leaves", "", None)
    ]
    events = make_event_df(
        spark,
        [*training, *holdout, event("purchase", at(hours=5), user_session="buys")],
    )
    converted, abandoned = sorted(
        propensity.predict_purchase_propensity(events, day(0)).collect()
    )
    assert (converted.purchased, abandoned.purchased) == (True, False)
    assert converted.probability == abandoned.probability


def test_recommendations_are_unseen_and_meet_bestseller_hit_rate(spark, sample):
    is_training = col("event_time") < utc_midnight(queries.DEFAULT_TRAINING_END)
    interactions = typed_events(spark, sample).where(
        "event_type IN ('cart', 'purchase') AND event_time IS NOT NULL"
    )
    training = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for user, product, in_training in collect_rows(
        interactions.select("user_id", "product_id", is_training)
    ):
        (training if in_training else holdout)[user].add(product)
    for user, _, product, _ in collect_rows(
        queries.product_recommendations(spark, sample)
    ):
        recommended[user].add(product)
    assert recommended.keys() == training.keys()
    assert all(
        len(recommended[user] - training[user]) == len(recommended[user]) == 10
        for user in training
    )
    user_counts = Counter(
        product for products in training.values() for product in products
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    bestsellers = {
        user: set(islice((p for p in popular if p not in seen), 10))
        for user, seen in training.items()
    }
    hits, baseline_hits = (
        sum(bool(recs[user] & holdout[user]) for user in training)
        for recs in (recommended, bestsellers)
    )
    assert hits >= baseline_hits


def test_recommendations_follow_category_affinity_until_catalog_is_exhausted(spark):
    baskets = (
        [["gel", "lamp"]] * 20 + [["soap"]] * 21 + [["gel"], ["gel", "lamp", "soap"]]
    )
    categories = {"gel": "nails", "lamp": "nails", "soap": "bath"}
    carts = [
        event("cart", user_id=str(n), product_id=item, category_id=categories[item])
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    result_df = recommendations.recommend(make_event_df(spark, carts)).where(
        col("user_id").isin("41", "42")
    )
    assert_rows_equal(result_df.drop("score"), [("41", 1, "lamp"), ("41", 2, "soap")])


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    interactions = {
        (str(rng.randrange(30) // rng.choice([1, 30])), int(rng.expovariate(0.05)))
        for _ in range(400)
    }
    user_counts = Counter(product for _, product in interactions)
    category_counts = Counter(product % 5 for _, product in interactions)
    user_category_counts = Counter(
        (user, product % 5) for user, product in interactions
    )

    def score(user: str, product: int) -> float:
        affinity = (
            user_category_counts[user, product % 5] / category_counts[product % 5]
        )
        return user_counts[product] * (
            affinity + recommendations.POPULARITY_WEIGHT / len(interactions)
        )

    expected = []
    for user in {user for user, _ in interactions}:
        ranked = sorted(
            (-score(user, product), str(product))
            for product in user_counts
            if (user, product) not in interactions
        )
        expected += [
            (user, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(ranked[:3], 1)
        ]
    carts = [
        event(
            "cart", user_id=user, product_id=str(product), category_id=str(product % 5)
        )
        for user, product in interactions
    ]
    assert_rows_equal(
        recommendations.recommend(make_event_df(spark, carts), 3), expected
    )


def test_partition_count_scales_with_candidates_without_changing_results(
    spark, monkeypatch, capsys
):
    carts = [event("cart", user_id=str(n), product_id=str(n % 20)) for n in range(60)]
    expected = collect_rows(recommendations.recommend(make_event_df(spark, carts)))
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 100)
    result_df = recommendations.recommend(make_event_df(spark, carts))
    result_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(user_id#\d+, product_id#\d+, (\d+)\)",
        capsys.readouterr().out,
    )
    # Each of the 60 users has two lists of 11 candidates.
    assert set(partition_counts) == {"14"}
    assert_rows_equal(result_df, expected)


def test_spend_forecast_meets_calibration_and_auc_thresholds_and_beats_naive_baseline(
    spark, sample
):
    pdf = table(queries.buyer_value_forecast(spark, sample))
    assert 0.65 <= pdf.predicted_spend.sum() / pdf.actual_spend.sum() <= 1.35
    error, naive_error = (
        (prediction - pdf.actual_spend).abs().sum()
        for prediction in (pdf.predicted_spend, pdf.recent_spend)
    )
    assert error <= 0.9 * naive_error
    assert area_under_roc(pdf.actual_spend > 0, pdf.predicted_spend) >= 0.75


def test_events_after_cutoff_do_not_leak_into_spend_forecast(spark):
    history = [
        event("purchase", at(days=-days), user_id=str(n))
        for n in range(30)
        for days in range(3 * n, 90, 20)
    ]
    post_cutoff = [
        event("purchase", at(days=days), user_id="7", price=99.0)
        for days in (1, 30, 31)
    ]
    baseline_df, result_df = (
        value.forecast_spend(make_event_df(spark, events), day(0))
        for events in (history, history + post_cutoff)
    )
    assert_rows_equal(
        result_df.drop("actual_spend"), collect_rows(baseline_df.drop("actual_spend"))
    )
    assert_rows_equal(
        result_df.where("actual_spend > 0").drop("predicted_spend"),
        [("7", day(0), 2.5, 198.0)],
    )


def test_models_warn_on_empty_training_set(spark):
    events = make_event_df(
        spark, [event("cart"), event("purchase"), event(event_time=at(days=30))]
    )
    with pytest.warns(UserWarning, match="Nothing to train on"):
        assert_rows_equal(value.forecast_spend(events), [("u", day(0), 2.5, 0.0, 1.25)])
    with pytest.warns(UserWarning, match="Nothing to train on"):
        propensity.predict_purchase_propensity(events, day(0))


def test_forecast_is_no_worse_than_the_training_mean(spark, sample):
    pdf = table(queries.daily_sales_forecast(spark, sample))
    sales = table(
        typed_events(spark, sample).where(
            "event_type = 'purchase' AND event_time IS NOT NULL"
        )
    )
    dates = sales.event_time.dt.tz_convert("UTC").dt.date
    first_test_day = pdf.date_key.min()
    totals = (
        sales[dates < first_test_day].groupby(list(forecast.SERIES_KEYS)).price.sum()
    )
    means = (
        pdf.join(totals, on=list(forecast.SERIES_KEYS)).price
        / (first_test_day - dates.min()).days
    )
    assert len(pdf) == 14 * len(totals) and pdf.date_key.max() == dates.max()
    assert ((pdf.forecast_gmv - pdf.actual_gmv) ** 2).sum() <= 1.1 * (
        (means - pdf.actual_gmv) ** 2
    ).sum()


def test_forecast_learns_weekly_seasonality_without_test_set_leakage(spark):
    training = [
        event("purchase", at(days=n), price=50.0 if n % 7 == 5 else 10.0)
        for n in range(-70, 0)
    ]
    baseline_pdf, spike_pdf = (
        table(
            forecast.backtest(
                make_event_df(
                    spark, [*training, event("purchase", at(days=13), price=price)]
                )
            )
        )
        .set_index("date_key")
        .sort_index()
        for price in (1.0, 999.0)
    )
    assert list(spike_pdf.actual_gmv) == [0] * 13 + [999]
    assert list(spike_pdf.forecast_gmv) == pytest.approx(
        list(baseline_pdf.forecast_gmv)
    )
    assert list(spike_pdf.forecast_gmv) == pytest.approx(
        [50 if n % 7 == 5 else 10 for n in range(14)], rel=0.1
    )


def test_bots_below_both_blacklist_thresholds_rank_among_top_anomalies(spark):
    rng = random.Random(1)

    def make_session_events(
        name: str, event_types: list[str], gap_seconds: int
    ) -> list[dict]:
        id_fields = {"user_id": name, "user_session": name}
        times = (
            format_event_time(at(seconds=n * gap_seconds))
            for n in range(len(event_types))
        )
        return [
            raw(kind, event_time=time, product_id=time, **id_fields)
            for kind, time in zip(event_types, times)
        ]

    rows = [
        *make_session_events("crawler", ["view"] * 95, 1),
        *make_session_events("cart filler", ["cart"] * 48, 1),
    ]
    rows += [
        *make_session_events("known bot", ["view"] * 150, 1),
        raw(user_session=None),
    ]
    for n in range(600):
        event_types = rng.choices(
            ["view", "cart", "purchase"], [6, 2, 1], k=math.ceil(rng.expovariate(0.3))
        )
        rows += make_session_events(f"person {n}", event_types, rng.randrange(20, 200))
    top_anomalies = (
        anomalies.compute_anomaly_scores(make_raw_df(spark, rows))
        .orderBy(desc("anomaly_score"))
        .limit(3)
    )
    assert_rows_equal(
        top_anomalies.select("user_session", "is_listed", "is_suspect"),
        [
            ("known bot", True, False),
            ("crawler", False, True),
            ("cart filler", False, True),
        ],
    )
