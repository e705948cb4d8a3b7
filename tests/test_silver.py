"""Tests for cleaning-rule edge cases and the state that each Silver load mode keeps between runs."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from clickmart.config import BlacklistRules
from clickmart.ingest.jobs import bronze_table
from clickmart.schemas import SILVER_COLUMNS
from clickmart.silver import blacklists, incremental, jobs, reports
from clickmart.sources.streams import process_all_available
from clickmart.sources.tables import Lakehouse, Table
from clickmart.workspace import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.failures import changed_folders, list_data_files, stopped
from tests.rows import (
    START,
    at,
    event,
    make_event_df,
    raw,
    make_raw_df,
    format_event_time,
)


def make_duplicate_events(
    count: int, event_type: str = "view", **overrides: object
) -> list[dict]:
    """Return `count` duplicates of a raw event."""
    return [raw(event_type, **overrides)] * count


@pytest.fixture
def deliver(spark, lake) -> Callable[..., None]:
    """Return a function that appends raw rows to Bronze."""
    return lambda *rows: bronze_table(lake).append(make_raw_df(spark, rows).coalesce(1))


def stream_once(spark, lake) -> bool:
    bronze = bronze_table(lake)
    blacklist_entries = jobs.refresh_blacklists(bronze.read(spark), lake)
    return jobs.stream_silver(
        bronze.stream(spark), blacklist_entries, bronze.read(spark), lake
    )


def load_once(spark, lake) -> bool:
    return incremental.load_silver(
        spark, bronze_table(lake), lake, incremental.get_next_run_no(spark, lake)
    )


def silver(spark, lake, *columns: str):
    return jobs.silver_table(lake).read(spark).select(*columns)


def test_blacklists_flag_only_keys_strictly_above_threshold(spark):
    bronze_df = make_raw_df(
        spark,
        [
            *make_duplicate_events(100, user_id="on the limit"),
            *make_duplicate_events(101, user_id=""),
            *make_duplicate_events(101, user_id=None),
            *make_duplicate_events(101, user_id="no session", user_session=None),
            *make_duplicate_events(100, user_id="mostly no session", user_session=None),
            raw(user_id="mostly no session", event_time="unreadable"),
            *make_duplicate_events(101, user_id="no times", event_time=None),
            *make_duplicate_events(
                50, "cart", user_id=None, user_session="on the limit"
            ),
            *make_duplicate_events(51, "cart", user_id=None, user_session=""),
            raw("View", user_session=""),
            *make_duplicate_events(51, "cart", user_id=None, user_session=None),
            *make_duplicate_events(51, "cart", user_id=None, user_session="looked"),
            raw("view", user_session="looked"),
        ],
    )
    expected = [
        ("bot", "", 101.0),
        ("bot", "mostly no session", 101.0),
        ("spam", "", 51.0),
    ]
    activity_df = blacklists.to_activity_counts(bronze_df)
    assert_rows_equal(blacklists.build_blacklist_entries(bronze_df), expected)
    assert_rows_equal(
        blacklists.detect_bots(activity_df).select("user_id", "clicks_per_session"),
        [row[1:] for row in expected[:2]],
    )
    assert_rows_equal(
        blacklists.spam(activity_df).select("user_session", "count_carts"), [("", 51)]
    )


def test_blacklist_thresholds_are_configurable(spark):
    bronze_df = make_raw_df(spark, make_duplicate_events(3, "cart"))
    assert_rows_equal(
        blacklists.build_blacklist_entries(bronze_df, BlacklistRules(2.5, 2)),
        [("bot", "u", 3.0), ("spam", "s", 3.0)],
    )


def test_rebuild_casts_fills_defaults_validates_and_deduplicates(spark, lake):
    bronze_rows = [
        raw(brand="ACME", price="2.50", category_code="skin.cream"),
        raw(brand="acme", price=" 25e-1", category_code="skin"),
        raw(
            event_time="soon",
            user_id="",
            product_id="",
            brand="",
            category_code=None,
            user_session=None,
        ),
        raw(
            event_time=None,
            user_id="",
            product_id="",
            brand=None,
            category_code="",
            user_session=None,
        ),
        *(
            raw(product_id="no price", price=price)
            for price in (None, "", "0", "-1", "NaN", "Infinity")
        ),
        raw(user_id=None),
        raw(product_id=None),
    ]
    for _ in range(2):
        silver_df = jobs.rebuild_silver(make_raw_df(spark, bronze_rows), lake)
    assert_rows_equal(
        silver_df,
        [
            (START, "view", "p", "c", "skin", None, "acme", 2.5, "u", "s"),
            (None, "view", "", "c", "accessories", "other", "unbranded", 2.5, "", None),
        ],
    )


@pytest.mark.parametrize("codes_fit_broadcast", [True, False])
def test_rebuild_breaks_ties_by_smallest_category_levels_not_raw_code(
    spark, lake, request, codes_fit_broadcast
):
    if not codes_fit_broadcast:
        request.getfixturevalue("without_broadcast")
    codes_by_expected_levels = {
        ("a", "z"): ["a-b.a", "a.z", "a b"],
        ("b", None): ["b.", "b", "b.a"],
        ("c", "d"): ["c.d.z", "c.d-", "c.d.a"],
        ("accessories", "other"): ["b", None, ""],
        ("z", "a"): ["é.a", "z.a"],
    }
    bronze_rows = [
        raw(product_id=levels[0], category_code=code)
        for levels, codes in codes_by_expected_levels.items()
        for code in codes
    ]
    silver_df = jobs.rebuild_silver(make_raw_df(spark, bronze_rows), lake)
    expected = [(main, main, sub) for main, sub in codes_by_expected_levels]
    assert_rows_equal(
        silver_df.select("product_id", "main_category", "sub_category"), expected
    )


@pytest.mark.parametrize("run", [stream_once, load_once])
def test_deduplicates_across_runs_without_applying_blacklists_retroactively(
    spark, lake, deliver, run
):
    deliver(raw(event_time=None), raw(user_id="turns bot"))
    deliver(
        *make_duplicate_events(101, user_id="cleared"), raw("cart", user_id="cleared")
    )
    assert run(spark, lake)
    first_run_files = list_data_files(jobs.silver_table(lake).path)
    deliver(
        raw(event_time="", brand="ACME"),
        *make_duplicate_events(101, "cart", user_id="turns bot"),
        raw("purchase", user_id="cleared", user_session="second"),
        raw("cart", user_id="cleared"),
    )
    assert run(spark, lake)
    assert not run(spark, lake)
    assert_rows_equal(
        silver(spark, lake, "user_id", "event_type"),
        [
            ("u", "view"),
            ("turns bot", "view"),
            ("cleared", "purchase"),
            ("cleared", "cart"),
        ],
    )
    assert first_run_files < list_data_files(jobs.silver_table(lake).path)


@pytest.mark.parametrize(
    ("run", "step", "on_call"),
    [(stream_once, "append_once", 1), (load_once, "append", 2)],
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, lake, deliver, run, step, on_call
):
    deliver(raw())
    with stopped(Table, step, after=True, on_call=on_call):
        run(spark, lake)
    assert_rows_equal(silver(spark, lake, "event_type"), [("view",)])
    deliver(raw(), raw("cart"))
    run(spark, lake)
    assert_rows_equal(silver(spark, lake, "event_type"), [("view",), ("cart",)])


def test_stream_applies_blacklists_too_large_to_broadcast(
    spark, lake, deliver, without_broadcast
):
    guest_events = [raw(user_id="guest", user_session=str(n)) for n in range(90)]
    deliver(
        *guest_events,
        *make_duplicate_events(101, user_id="bot"),
        *make_duplicate_events(51, "cart", user_session="spam"),
        raw(user_session=None),
    )
    stream_once(spark, lake)
    assert_rows_equal(
        silver(spark, lake, "user_id").groupBy("user_id").count(),
        [("guest", 90), ("u", 1)],
    )


def test_stream_resumes_after_blacklists_exceed_broadcast_threshold(
    spark, lake, deliver, request
):
    deliver(raw())
    stream_once(spark, lake)
    request.getfixturevalue("without_broadcast")
    deliver(raw(), raw("cart"), *make_duplicate_events(101, user_id="bot"))
    stream_once(spark, lake)
    assert_rows_equal(
        silver(spark, lake, "user_id", "event_type"), [("u", "view"), ("u", "cart")]
    )


def test_stream_reads_bronze_from_any_catalog_table(spark, lake):
    for rows in ([raw()], [raw(), raw("cart")]):
        make_raw_df(spark, rows).drop("loaded_at").write.saveAsTable(
            "raw_events", mode="append"
        )
        bronze_df = spark.read.table("raw_events")
        jobs.stream_silver(
            spark.readStream.table("raw_events"),
            jobs.refresh_blacklists(bronze_df, lake),
            bronze_df,
            lake,
        )
    assert_rows_equal(silver(spark, lake, "event_type"), [("view",), ("cart",)])


def test_stream_keeps_new_events_regardless_of_lateness(spark, lake, deliver):
    for event_times in ([at(days=900)], [at(days=899), at(days=900)], [START, None]):
        deliver(
            *(raw(event_time=time and format_event_time(time)) for time in event_times)
        )
        stream_once(spark, lake)
    assert_rows_equal(
        silver(spark, lake, "event_time"),
        [(START,), (at(days=899),), (at(days=900),), (None,)],
    )


def test_continuous_load_filters_each_batch_using_cumulative_activity(spark, lake):
    bronze = bronze_table(lake)
    batches = [
        make_duplicate_events(60),
        make_duplicate_events(60, "cart"),
        [raw("purchase", user_session="second"), raw()],
    ]
    for batch_ids in ([0, 1], [2]):
        query, monitor = incremental.start_continuous_load(
            bronze.stream(spark), lake, every="50 milliseconds"
        )
        try:
            for batch_id in batch_ids:
                bronze.append_once(
                    make_raw_df(spark, batches[batch_id]), f"load-{batch_id}"
                )
                process_all_available(query)
        finally:
            query.stop()
            monitor.stop()
    silver_df = incremental.partitioned_silver_table(lake).read(spark)
    assert_rows_equal(
        silver_df.select("event_type", "run_no"), [("view", 1), ("purchase", 3)]
    )


def test_repair_matches_rebuild_and_rewrites_only_changed_partitions(
    spark, lake, deliver, tmp_path
):
    second_day, third_day = (format_event_time(at(days=days)) for days in (1, 2))
    deliver(
        raw(),
        raw(user_id="turns bot", event_time=second_day),
        *make_duplicate_events(51, "cart", user_session="x", event_time=third_day),
    )
    load_once(spark, lake)
    deliver(*make_duplicate_events(100, user_id="turns bot"), raw(user_session="x"))
    load_once(spark, lake)
    assert incremental.get_next_run_no(spark, lake) == 3
    bronze_df = bronze_table(lake).read(spark)
    with changed_folders(jobs.silver_table(lake).path) as changed_partitions:
        changes_df = incremental.repair_silver(bronze_df, lake, 3)
    assert_rows_equal(
        changes_df.select("user_id", "change_kind"),
        [("turns bot", "delete"), ("u", "insert")],
    )
    assert changed_partitions == {"event_date=2024-01-02", "event_date=2024-01-03"}
    rebuilt_df = jobs.rebuild_silver(bronze_df, Lakehouse(str(tmp_path / "rebuilt")))
    assert_rows_equal(silver(spark, lake, *SILVER_COLUMNS), collect_rows(rebuilt_df))
    with changed_folders(jobs.silver_table(lake).path) as changed_partitions:
        assert incremental.repair_silver(bronze_df, lake, 4).isEmpty()
    assert not changed_partitions


def test_reconciliation_sorts_by_month_and_does_not_join_null_months(spark):
    bronze_df = make_raw_df(
        spark,
        [
            raw(),
            raw(),
            raw(event_time=format_event_time(at(seconds=-1))),
            *make_duplicate_events(3, event_time="soon"),
        ],
    )
    silver_df = make_event_df(
        spark, [event(event_time=at(days=31)), event(), event(event_time=None)]
    )
    assert collect_rows(reports.reconcile(bronze_df, silver_df)) == [
        (None, 3, None, None),
        (None, None, 1, None),
        ("2023-12", 1, None, None),
        ("2024-01", 2, 1, 1),
        ("2024-02", None, 1, None),
    ]


def test_quarantine_contains_all_duplicates_except_row_kept_in_silver(spark, lake):
    rows = [
        *make_duplicate_events(40, category_code="z"),
        raw(category_code="a", price="2.50"),
        raw(price="3"),
        raw(price="free"),
    ]
    bronze_df = make_raw_df(spark, rows).repartition(4)
    rejected_df = reports.find_rejected_rows(
        materialize(
            reports.classify_raw_rows(
                bronze_df, jobs.refresh_blacklists(bronze_df, lake)
            )
        )
    )
    assert_rows_equal(
        rejected_df.groupBy("outcome", "category_code").count(),
        [("duplicate", "z", 40), ("bad_price", "skin.cream", 1)],
    )
