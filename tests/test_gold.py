"""Tests for the star schema: rule boundaries, dimension key validation, and replayed or interrupted upserts."""

from __future__ import annotations

import pytest

from clickmart.config import SegmentRules
from clickmart.gold import dimensions, facts, star, upserts
from clickmart.silver.jobs import silver_table
from clickmart.sources.archive import typed_events
from clickmart.sources.replay import split_loads
from clickmart.sources.tables import (
    Lakehouse,
    MissingTableError,
    Table,
    ValidationError,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.failures import (
    INJECTED_FAILURE_MESSAGE,
    changed_folders,
    with_failing_task,
    stopped,
)
from tests.rows import at, day, event, make_event_df


def orders(user_id: str, days_ago: int | None, *prices: float) -> list[dict]:
    """Build one single-item order per price, each in its own session."""
    event_time = None if days_ago is None else at(days=-days_ago)
    return [
        event("purchase", event_time, user_id=user_id, user_session=str(n), price=price)
        for n, price in enumerate(prices)
    ]


def test_rfm_segment_boundaries(spark):
    events = [
        event("view", user_id="sets the date and never buys"),
        *orders("just a vip", 30, 20, 20, 10.25),
        *orders("spent exactly 50", 30, 20, 20, 10),
        *orders("two orders", 30, 99, 99),
        *orders("a day too old", 31, 99, 99, 99),
        *orders("one order", 30, 1),
        *orders("not yet churning", 60, 1),
        *orders("churning", 61, 99, 99, 99),
        *orders("no date", None, 99, 99, 99),
        event("purchase", at(days=-1), user_id="no session", user_session=None),
    ]
    segments_df = facts.build_rfm_segmentation(make_event_df(spark, events))
    assert_rows_equal(
        segments_df.select("user_id", "recency", "frequency", "customer_segment"),
        [
            ("just a vip", 30, 3, "VIP"),
            ("spent exactly 50", 30, 3, "Regular"),
            ("two orders", 30, 2, "Regular"),
            ("a day too old", 31, 3, "Regular"),
            ("one order", 30, 1, "Newbie"),
            ("not yet churning", 60, 1, "Regular"),
            ("churning", 61, 3, "Churning"),
            ("no date", None, 3, "Regular"),
            ("no session", 1, 0, "Regular"),
        ],
    )


def test_segment_thresholds_are_configurable(spark):
    events_df = make_event_df(
        spark, [*orders("a", 0, 3, 3), *orders("b", 2, 1), *orders("c", 3, 1)]
    )
    rules = SegmentRules(
        recent_days=1, vip_min_orders=2, vip_spend_above=5, churn_after_days=2
    )
    segments_df = facts.build_rfm_segmentation(events_df, rules).select(
        "user_id", "customer_segment"
    )
    assert_rows_equal(segments_df, [("a", "VIP"), ("b", "Regular"), ("c", "Churning")])


def test_dim_date_week_starts_on_sunday_and_null_date_is_not_weekend(spark):
    events_df = make_event_df(
        spark, [event(event_time=ts) for ts in (at(seconds=-1), at(), at(days=5), None)]
    )
    assert_rows_equal(
        dimensions.dates(events_df),
        [
            (day(-1), 2023, 12, 31, 4, 1, True),
            (day(0), 2024, 1, 1, 1, 2, False),
            (day(5), 2024, 1, 6, 1, 7, True),
            (None, None, None, None, None, None, False),
        ],
    )


def test_rerun_overwrites_star_and_non_funnel_events_yield_zero_counts(spark, lake):
    star.build_star(make_event_df(spark, orders("gone", 9, 1, 2)), lake)
    tables = star.build_star(
        make_event_df(spark, [event("wishlist", None), event("purchase")]), lake
    )
    assert_rows_equal(tables["dim_user"], [("u", day(0))])
    joined_df = star.join_dimensions(tables["fact_user_funnel"], tables)
    assert_rows_equal(
        joined_df.select(
            "date_key",
            "total_views",
            "total_add_to_carts",
            "total_purchases",
            "brand",
            "is_weekend",
        ),
        [(None, 0, 0, 0, "acme", False), (day(0), 0, 0, 1, "acme", False)],
    )


def test_users_dates_and_latest_date_are_derived_from_stored_funnel(
    spark, lake, awkward
):
    events_df = typed_events(spark, awkward)
    input_files = {}

    def write_table(name, df):
        input_files[name] = set(df.inputFiles())
        return lake.table(name).overwrite(df)

    tables = star.write_star(events_df, write_table)
    assert (
        input_files["dim_user"]
        == input_files["dim_date"]
        == set(tables["fact_user_funnel"].inputFiles())
    )
    assert_rows_equal(tables["dim_user"], collect_rows(dimensions.users(events_df)))
    assert_rows_equal(tables["dim_date"], collect_rows(dimensions.dates(events_df)))
    assert_rows_equal(
        tables["fact_rfm_segmentation"],
        collect_rows(facts.build_rfm_segmentation(events_df)),
    )


def test_rebuild_rejects_incomplete_silver_and_preserves_existing_star(spark, lake):
    events_df = make_event_df(spark, [event("purchase")])
    with pytest.raises(MissingTableError):
        star.read_star(spark, lake)
    star.build_star(events_df, lake)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        silver_table(lake).overwrite(with_failing_task(events_df))
    with pytest.raises(MissingTableError):
        star.rebuild_star(spark, silver_table(lake), lake)
    assert_rows_equal(
        star.compute_control_totals(star.read_star(spark, lake)).select("row_count"),
        [(1,)] * 6,
    )


def test_order_spanning_loads_is_counted_once_after_retry(spark, lake):
    first_df = make_event_df(
        spark, [event("purchase"), event("purchase", user_id="idle")]
    )
    second_df = make_event_df(
        spark,
        [
            event("purchase", at(days=2), user_session=session)
            for session in ("s", "t", None)
        ],
    )
    upserts.resegment_buyers(first_df, 1, lake)
    with stopped(Table, "append_once"):
        upserts.resegment_buyers(second_df, 2, lake)
    upserts.resegment_buyers(second_df, 2, lake)
    stored_df = (
        upserts.segment_table(lake)
        .read(spark)
        .select("user_id", "recency", "frequency", "monetary")
    )
    assert_rows_equal(stored_df, [("u", 0, 2, 10.0), ("idle", 2, 1, 2.5)])


def test_key_validation_reports_missing_and_duplicate_keys(spark, lake):
    tables = star.build_star(
        make_event_df(spark, [event(), event(event_time=None)]), lake
    )
    invalid_dims = {
        "dim_user": tables["dim_user"].union(tables["dim_user"]),
        "dim_date": tables["dim_date"].dropna(),
    }
    expected_message = (
        "dim_date lacks 1 keys and repeats 0; dim_user lacks 0 keys and repeats 1"
    )
    with pytest.raises(ValidationError, match=expected_message):
        star.validate_dimension_keys({**tables, **invalid_dims})


def test_late_event_does_not_overwrite_newer_product_attributes(spark, lake):
    first_df = make_event_df(spark, [event(event_time=at(days=5), brand="new")])
    second_df = make_event_df(
        spark, [event(brand="old"), event(event_time=None, product_id="q")]
    )
    for load_no, load_df in [(1, first_df), (2, second_df), (2, second_df)]:
        upserts.upsert_products(load_df, load_no, lake)
    stored_df = (
        upserts.product_table(lake)
        .read(spark)
        .select("product_id", "brand", "last_event_time", "first_load")
    )
    assert_rows_equal(stored_df, [("p", "new", at(days=5), 1), ("q", "acme", None, 2)])


def test_user_upsert_updates_only_on_earlier_purchase_even_after_retry(spark, lake):
    first_df = make_event_df(
        spark,
        [*orders("moved", 1, 1), *orders("stays", 1, 1), event(user_id="browses")],
    )
    second_df = make_event_df(
        spark,
        [*orders("moved", 2, 1), *orders("stays", 1, 1), *orders("browses", None, 1)],
    )
    upserts.upsert_users(first_df, 1, lake)
    with stopped(Table, "replace_partitions", after=True):
        upserts.upsert_users(second_df, 2, lake)
    upserts.upsert_users(second_df, 2, lake)
    expected = [
        ("moved", day(-2), 1, 2),
        ("stays", day(-1), 1, 1),
        ("browses", None, 1, 1),
    ]
    assert_rows_equal(upserts.user_table(lake).read(spark), expected)


def test_late_purchases_restate_only_affected_partitions_and_count_orders_once(
    spark, lake
):
    table = upserts.daily_table(lake)
    first_df = make_event_df(
        spark, [event("purchase", ts) for ts in (at(), at(days=1), None)]
    )
    late_df = make_event_df(
        spark,
        [event("purchase", at(hours=1)), event("purchase", None, user_session="other")],
    )
    upserts.restate_daily_performance(first_df, 1, lake)
    with changed_folders(table.path) as changed_partitions:
        with stopped(Table, "replace_partitions", after=True):
            upserts.restate_daily_performance(late_df, 2, lake)
        for _ in range(2):
            upserts.restate_daily_performance(late_df, 2, lake)
    stored_df = table.read(spark).select(
        "date_key", "total_gmv", "total_orders", "last_load"
    )
    assert_rows_equal(
        stored_df, [(day(0), 5.0, 1, 2), (day(1), 2.5, 1, 1), (None, 5.0, 2, 2)]
    )
    assert "date_key=2024-01-02" not in changed_partitions


def test_incremental_refresh_matches_full_rebuild(spark, lake, awkward, tmp_path):
    events_df = typed_events(spark, awkward)
    first_df, second_df = split_loads(events_df, [day(0)])
    star.refresh_star(first_df, 1, lake)
    with stopped(upserts, "upsert_users"):
        star.refresh_star(second_df, 2, lake)
    star.refresh_star(second_df, 2, lake)
    refreshed_tables = star.read_star(spark, lake)
    for name, rebuilt_df in star.build_star(
        events_df, Lakehouse(str(tmp_path / "rebuilt"))
    ).items():
        assert_rows_equal(
            refreshed_tables[name].select(*rebuilt_df.columns), collect_rows(rebuilt_df)
        )
