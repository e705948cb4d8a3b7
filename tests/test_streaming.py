"""Tests for the streaming tables: out-of-order micro-batches, failure recovery and boundary cases."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from clickmart.gold.sql import USER_FUNNEL
from clickmart.gold.upserts import funnel_table
from clickmart.schemas import BRONZE_EVENT_SCHEMA, TYPED_EVENT_SCHEMA
from clickmart.sources.archive import bronze_events
from clickmart.sources.replay import replayed
from clickmart.sources.streams import drain
from clickmart.sources.tables import Table
from clickmart.streaming import blacklists, dedup, funnel, sales, sql, visits
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.failures import changed_folders, list_data_files, stopped
from tests.rows import at, day, event, make_df, raw, format_event_time


@pytest.fixture
def feed(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that appends rows to a source table and returns that table as a stream."""

    def append(*rows: dict, schema: str = TYPED_EVENT_SCHEMA) -> DataFrame:
        table = Table(str(tmp_path / "feed"), schema)
        table.append(make_df(spark, rows, schema).coalesce(1))
        return table.stream(spark)

    return append


def stream_one_file_per_trigger(spark, path: str, schema: str) -> DataFrame:
    return Table(path, schema).stream(spark, maxFilesPerTrigger=1)


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        pytest.param(
            sales.start_hourly_sales,
            sales.hourly_sales_table,
            sql.HOURLY_SALES,
            id="hourly sales",
        ),
        pytest.param(
            sales.start_trending_products,
            sales.trending_table,
            sql.TRENDING_PRODUCTS,
            id="trending",
        ),
        pytest.param(
            funnel.start_funnel_upsert, funnel_table, USER_FUNNEL, id="funnel"
        ),
        pytest.param(
            funnel.start_cart_conversion,
            funnel.conversions_table,
            sql.CART_CONVERSIONS,
            id="conversions",
        ),
        pytest.param(
            visits.start_user_visits, visits.visits_table, sql.USER_VISITS, id="visits"
        ),
    ],
)
def test_table_matches_reference_sql_after_batch_replay(
    spark, lake, awkward, start, table, statement
):
    events_df = stream_one_file_per_trigger(
        spark, f"{awkward}/typed_events.parquet", TYPED_EVENT_SCHEMA
    )
    with stopped(Table, "replace_partitions", after=True, on_call=2):
        drain(start(events_df, lake))
    assert not table(lake).read(spark).isEmpty()
    assert drain(start(events_df, lake))
    assert not drain(start(events_df, lake))
    assert_matches_sql(
        table(lake).read(spark).drop("month", "cart_date", "end_date"),
        statement,
        awkward,
    )


@pytest.mark.parametrize(
    ("step", "on_call"), [("append_once", 2), ("replace_partitions", 2)]
)
def test_blacklists_match_reference_sql_after_second_batch_replay(
    spark, lake, awkward, step, on_call
):
    with replayed(bronze_events(spark, awkward), [day(0), day(31)]) as (
        bronze,
        load_numbers,
    ):
        with stopped(Table, step, after=True, on_call=on_call):
            for _ in load_numbers:
                blacklists.update_blacklists(bronze.stream(spark), lake)
        assert list(load_numbers) == [3]
        assert_matches_sql(
            blacklists.update_blacklists(bronze.stream(spark), lake),
            sql.BLACKLIST_ENTRIES,
            awkward,
        )


@pytest.mark.parametrize(
    ("starts", "counts"), [([], [3]), ([day(0), day(1), day(2)], [1, 2, 2, 3])]
)
def test_replay_appends_one_load_at_a_time(spark, starts, counts):
    events_df = make_df(
        spark,
        [raw(loaded_at=time) for time in (at(days=2), at(), at(seconds=-1))],
        BRONZE_EVENT_SCHEMA,
    )
    with replayed(events_df, starts) as (table, load_numbers):
        assert [table.read(spark).count() for _ in load_numbers] == counts
        assert len({file.parent for file in list_data_files(table.path)}) == len(counts)


def test_later_rows_clear_blacklist_entries(lake, feed):
    blacklist_df = blacklists.update_blacklists(
        feed(*[raw("cart")] * 101, schema=BRONZE_EVENT_SCHEMA), lake
    )
    assert_rows_equal(blacklist_df, [("bot", "u", 101.0), ("spam", "s", 101.0)])
    assert_rows_equal(
        blacklists.update_blacklists(
            feed(raw("view"), schema=BRONZE_EVENT_SCHEMA), lake
        ),
        [("bot", "u", 102.0)],
    )
    assert_rows_equal(
        blacklists.update_blacklists(
            feed(raw(user_session="second"), schema=BRONZE_EVENT_SCHEMA), lake
        ),
        [],
    )


def test_bounded_dedup_keeps_rows_at_horizon_boundaries_and_evicts_state(
    spark, lake, feed
):
    def make_raw_event(event_hours: float, loaded_hours: float) -> dict:
        return raw(
            event_time=format_event_time(at(hours=event_hours)),
            loaded_at=at(hours=loaded_hours),
        )

    batches = [
        [make_raw_event(0, 0), make_raw_event(48, 24), raw(event_time=None)],
        [make_raw_event(24, 24)],
        [
            make_raw_event(0, 24),
            make_raw_event(0, 24) | {"brand": "Acme"},
            make_raw_event(0, 24.001),
        ],
        [make_raw_event(500, 500)],
        [make_raw_event(500, 501)],
    ]
    for batch in batches:
        dedup_query, out_of_horizon_query = dedup.start_bounded_dedup(
            feed(*batch, schema=BRONZE_EVENT_SCHEMA), lake
        )
        drain(dedup_query, out_of_horizon_query)
    expected = [(0, "acme"), (0, "Acme"), (24, "acme"), (48, "acme"), (500, "acme")]
    deduplicated_df = (
        dedup.deduplicated_events_table(lake).read(spark).select("event_time", "brand")
    )
    assert_rows_equal(
        deduplicated_df,
        [(format_event_time(at(hours=hours)), brand) for hours, brand in expected],
    )
    assert_rows_equal(
        dedup.out_of_horizon_events_table(lake).read(spark).select("loaded_at"),
        [(at(),), (at(hours=24.001),)],
    )
    assert dedup_query.lastProgress.stateOperators[0].numRowsRemoved == 4


def test_cart_conversion_handles_cart_arriving_after_purchase(spark, lake, feed):
    drain(funnel.start_cart_conversion(feed(event("purchase", at(days=1))), lake))
    carts = (
        event("cart", time)
        for time in (at(seconds=-1), at(), at(days=1), at(days=1, seconds=1))
    )
    drain(funnel.start_cart_conversion(feed(*carts), lake))
    assert_rows_equal(
        funnel.conversions_table(lake).read(spark).select("carted_at", "converted"),
        [
            (at(seconds=-1), False),
            (at(), True),
            (at(days=1), True),
            (at(days=1, seconds=1), False),
        ],
    )


def test_late_event_merges_two_visits_across_midnight(spark, lake, feed):
    table = visits.visits_table(lake)
    times = (
        at(days=-9),
        at(minutes=-30),
        at(minutes=30),
        at(minutes=60, seconds=1),
        at(days=9),
    )
    drain(
        visits.start_user_visits(
            feed(*(event(event_time=time) for time in times)), lake
        )
    )
    assert table.read(spark).count() == 5
    with changed_folders(table.path) as changed_partitions:
        drain(visits.start_user_visits(feed(event("purchase")), lake))
    single_event_visits = [(time, time, 1, 0.0) for time in (times[0], *times[3:])]
    visits_df = table.read(spark).select("started_at", "ended_at", "events", "gmv")
    assert_rows_equal(visits_df, [(times[1], times[2], 3, 2.5), *single_event_visits])
    assert changed_partitions == {"end_date=2023-12-31", "end_date=2024-01-01"}


def test_late_event_merges_into_multi_day_visit(spark, lake, feed):
    long_visit_events = [event(event_time=at(minutes=30 * n)) for n in range(3 * 48)]
    drain(visits.start_user_visits(feed(*long_visit_events), lake))
    drain(
        visits.start_user_visits(
            feed(event(event_time=at(minutes=-30)), event(event_time=at(minutes=1))),
            lake,
        )
    )
    visits_df = (
        visits.visits_table(lake).read(spark).select("started_at", "ended_at", "events")
    )
    assert_rows_equal(
        visits_df,
        [
            (
                at(minutes=-30),
                long_visit_events[-1]["event_time"],
                len(long_visit_events) + 2,
            )
        ],
    )


def test_product_reenters_ranking_with_cumulative_count(spark, lake, feed):
    def make_cart_events(product_id: str, count: int) -> list[dict]:
        return [event("cart", product_id=product_id)] * count

    for batch in (
        [*make_cart_events("a", 3), *make_cart_events("b", 2)],
        make_cart_events("b", 2),
    ):
        drain(sales.start_trending_products(feed(*batch), lake, places=1))
    trending_df = (
        sales.trending_table(lake)
        .read(spark)
        .select("period_start", "product_id", "carts")
    )
    assert_rows_equal(
        trending_df, [(at(hours=-hours), "b", 4) for hours in (0, 6, 12, 18)]
    )
