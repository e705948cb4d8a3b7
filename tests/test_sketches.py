"""Tests that compare sketch estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import explode, hll_sketch_estimate, length, lit, sequence

from clickmart.sketches import distinct, distributions, queries, sql
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.rows import event, make_event_df


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, data_root) -> str:
    return (
        f"{data_root}/sf0.1"
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_approx_bot_detection_misclassifies_only_near_threshold(spark, folder):
    exact = {
        user: (events, sessions)
        for user, events, sessions in run_sql(sql.EXACT_SESSIONS, folder)[1]
    }
    approx_rows = collect_rows(queries.approx_bot_users(spark, folder))
    for user, events, sessions, ratio in approx_rows:
        assert (events, sessions) == (
            exact[user][0],
            pytest.approx(exact[user][1], rel=0.1),
        )
        assert ratio == events / sessions > 100
    assert {
        user for user, (events, sessions) in exact.items() if events > 110 * sessions
    } <= {row[0] for row in approx_rows}


def test_reach_is_within_five_percent_at_every_rollup_level(spark, folder):
    exact = {row[:2]: row[2:] for row in run_sql(sql.EXACT_REACH, folder)[1]}
    approx_rows = collect_rows(queries.approx_reach_rollup(spark, folder))
    assert len(approx_rows) == len(exact)
    for brand, month, events, *estimates in approx_rows:
        assert events == exact[brand, month][0]
        assert estimates == pytest.approx(
            list(exact[brand, month][1:]), rel=0.05, abs=2
        )


def test_daily_hll_sketch_size_is_bounded_at_high_cardinality(spark):
    user_ids = explode(sequence(lit(1), lit(200_000)).cast("array<string>"))
    daily_df = distinct.daily_reach(
        make_event_df(spark, [event()]).withColumn("user_id", user_ids)
    )
    ((sketch_size, estimate),) = collect_rows(
        daily_df.select(length("users"), hll_sketch_estimate("users"))
    )
    assert sketch_size < 2 * 2**distinct.REACH_PRECISION
    assert estimate == pytest.approx(200_000, rel=0.03)


def test_quantiles_are_observed_order_values_within_rank_tolerance(spark, folder):
    exact = dict(run_sql(sql.SORTED_ORDER_VALUES, folder)[1])
    approx_rows = collect_rows(queries.approx_order_value_quantiles(spark, folder))
    assert len(approx_rows) == 5 * len(exact)
    for month, percentile, order_count, value in approx_rows:
        min_rank = bisect_left(exact[month], value) + 1
        max_rank = bisect_right(exact[month], value)
        tolerance = order_count / 200 + 1
        assert order_count == len(exact[month])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters_are_exact(spark, folder):
    assert_matches_sql(
        queries.approx_heavy_hitters(spark, folder), sql.HEAVY_HITTERS, folder
    )


@pytest.mark.parametrize("counters", [1, 40])
def test_heavy_hitter_threshold_is_inclusive_regardless_of_sketch_size(
    spark, monkeypatch, counters
):
    monkeypatch.setattr(distributions, "_COUNTERS_PER_HEAVY", counters)
    key_expr = "CASE WHEN id < 100 THEN '' WHEN id < 199 THEN 'one short' WHEN id < 1000 THEN string(id) END AS key"
    df = spark.range(1500, numPartitions=20).selectExpr(
        key_expr, "string(NULL) AS unfilled"
    )
    assert_rows_equal(
        distributions.find_heavy_hitters(df, ["key", "unfilled"], one_row_in=10),
        [("key", "", 100, 1000)],
    )
