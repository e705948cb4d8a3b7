"""Test the physical plans and non-broadcast join fallbacks that keep jobs fast at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from clickmart.analytics import queries as analytics
from clickmart.analytics import sessions
from clickmart.bronze import queries as bronze
from clickmart.gold import dimensions, facts
from clickmart.measures import queries as measures
from clickmart.models import anomalies
from clickmart.silver import blacklists, cleaning, jobs, reports
from clickmart.silver import queries as silver
from clickmart.sources import archive
from clickmart.sources.tables import Table
from clickmart.sources.topic import decode_records, filter_parsed_records
from tests.compare import assert_matches_sql
from tests.test_queries_against_sql import STATEMENTS


@pytest.fixture
def plan_of(capsys):
    """Return a helper that captures a physical plan and rejects Python UDFs and Cartesian or nested loop joins."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoop", plan)
        return plan

    return explain


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_both_blacklists_share_one_column_pruned_scan(spark, awkward, plan_of):
    plan = plan_of(
        blacklists.build_blacklist_entries(archive.bronze_events(spark, awkward))
    )
    assert get_scanned_columns(plan) == [
        {"event_time", "event_type", "user_id", "user_session"}
    ]
    assert count_operators(plan, "Exchange") == 2


def test_cleaning_shuffles_once_with_map_side_deduplication(
    spark, awkward, lake, plan_of
):
    events = archive.bronze_events(spark, awkward)
    plan = plan_of(cleaning.clean_events(events, jobs.refresh_blacklists(events, lake)))
    assert (
        count_operators(plan, "Exchange"),
        count_operators(plan, "BroadcastHashJoin"),
    ) == (1, 2)
    assert "partial_min" in plan


def test_rebuild_deduplicates_without_sorting(
    spark, awkward, lake, plan_of, monkeypatch
):
    original_overwrite, plans = Table.overwrite, {}

    def capture_plan_and_overwrite(table: Table, df: DataFrame) -> DataFrame:
        plans[table.path] = plan_of(df)
        return original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", capture_plan_and_overwrite)
    jobs.rebuild_silver(archive.bronze_events(spark, awkward), lake)
    plan = plans[jobs.silver_table(lake).path]
    assert (
        count_operators(plan, "Exchange"),
        count_operators(plan, "Sort"),
        count_operators(plan, "HashAggregate"),
    ) == (1, 0, 2)


@pytest.mark.parametrize(
    ("build", "columns"),
    [
        (facts.user_funnel, {"event_time", "event_type", "product_id", "user_id"}),
        (dimensions.users, {"event_time", "event_type", "user_id"}),
        (dimensions.dates, {"event_time"}),
    ],
)
def test_mart_uses_one_column_pruned_scan_and_one_shuffle(
    spark, awkward, plan_of, build, columns
):
    plan = plan_of(build(archive.typed_events(spark, awkward)))
    assert (get_scanned_columns(plan), count_operators(plan, "Exchange")) == (
        [columns],
        1,
    )


def test_drop_reasons_scan_bronze_once_excluding_blacklist_scans(
    spark, awkward, lake, plan_of
):
    events = archive.bronze_events(spark, awkward)
    plan = plan_of(
        reports.classify_raw_rows(events, jobs.refresh_blacklists(events, lake))
    )
    assert (
        sum("price" in columns for columns in get_scanned_columns(plan)),
        count_operators(plan, "Exchange"),
    ) == (1, 0)


def test_session_distinct_counts_avoid_expand_operator(spark, awkward, lake, plan_of):
    raw_df = archive.bronze_events(spark, awkward)
    assert (
        count_operators(
            plan_of(sessions.summarize_sessions(archive.typed_events(spark, awkward))),
            "Expand",
        )
        == 0
    )
    assert (
        count_operators(
            plan_of(
                anomalies.build_session_features(
                    raw_df, jobs.refresh_blacklists(raw_df, lake)
                )
            ),
            "Expand",
        )
        == 0
    )


def test_purchase_filter_is_pushed_down(spark, awkward, plan_of):
    assert "EqualTo(event_type,purchase)" in plan_of(
        facts.build_daily_performance(archive.typed_events(spark, awkward))
    )


def test_top_k_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    assert (
        count_operators(
            plan_of(analytics.top_products_by_category(spark, awkward)),
            "WindowGroupLimit",
        )
        == 2
    )


def test_each_message_is_parsed_once(spark, awkward, plan_of):
    plan = plan_of(
        filter_parsed_records(
            decode_records(archive.topic_records(spark, awkward))
        ).select("event.*")
    )
    assert (plan.count("from_json("), count_operators(plan, "Exchange")) == (1, 0)


@pytest.mark.parametrize(
    "query",
    [
        silver.silver_rebuild,
        silver.silver_drop_reasons,
        silver.blacklist_impact,
        silver.blacklist_limit_sweep,
        bronze.linked_accounts,
        measures.funnel_by_weekday_brand,
        analytics.new_vs_returning_sales,
        analytics.purchase_reach_probability,
        analytics.bought_together,
        analytics.frequent_baskets,
    ],
)
def test_query_matches_reference_sql_without_broadcast(
    spark, awkward, without_broadcast, query
):
    assert_matches_sql(query(spark, awkward), STATEMENTS[query], awkward)
