"""Boundary-case tests for the audits and reports, using small inputs and hand-computed expected results.

All messages, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import json

from clickmart.bronze import queries as bronze
from clickmart.gold import queries as gold
from clickmart.ingest import queries as ingest
from clickmart.silver import queries as silver
from tests.compare import assert_rows_equal
from tests.rows import START, at, day, event, raw, format_event_time


def test_column_profile_distinguishes_null_blank_and_unparseable_values(answer):
    rows = [
        raw(price=price, brand=None)
        for price in (None, "", " 1e1", "1e99", "12,50", "12,50")
    ]
    profile_df = answer(bronze.bronze_column_profile, bronze_events=rows).filter(
        "column_name IN ('price', 'brand')"
    )
    assert_rows_equal(
        profile_df, [("price", 6, 1, 1, 4, 5, 3), ("brand", 6, 6, 0, 0, None, None)]
    )


def test_missing_category_is_recovered_from_most_frequent_code_per_id(answer):
    rows = [raw(category_code=code) for code in ("a.b", "a.b", "a.b", "c.d", "", None)]
    rows += [
        raw(category_id="complete"),
        raw(category_id="unknown", category_code=None),
    ]
    assert_rows_equal(
        answer(bronze.recoverable_categories, bronze_events=rows),
        [("c", "a.b", 0.75, 4, 2)],
    )


def test_event_is_late_only_when_lag_exceeds_one_day(answer):
    rows = [raw(loaded_at=at(seconds=lag)) for lag in (-0.5, 0, 86_400.9, 86_401)]
    lateness_df = answer(
        bronze.arrival_lateness, bronze_events=[*rows, raw(event_time="soon")]
    )
    assert_rows_equal(lateness_df, [(day(0), 4, 1, 1, 0, 86_401, 86_401)])


def test_volume_alerts_flag_long_and_ongoing_outages_as_stalled(answer):
    rows = [
        raw(loaded_at=at(days=days))
        for days, count in {0: 4, 7: 2, 14: 7, 56: 1}.items()
        for _ in range(count)
    ]
    alerts_df = answer(bronze.load_volume_alerts, day(63), bronze_events=rows)
    mondays = [
        (0, 4, None, "new"),
        (7, 2, 4.0, "normal"),
        (14, 7, 3.0, "high"),
        (56, 1, 4.0, "low"),
    ]
    mondays += [
        *((days, 0, 4.0, "stalled") for days in range(21, 56, 7)),
        (63, 0, 3.0, "stalled"),
    ]
    assert_rows_equal(
        alerts_df.filter("dayofweek(load_date) = 2"),
        [(day(days), *rest) for days, *rest in mondays],
    )
    assert_rows_equal(
        alerts_df.filter("row_count = 0").groupBy("status").count(), [("stalled", 60)]
    )


def test_burst_detection_starts_at_101_events_per_second(answer):
    def make_events(session: str, seconds: int, count: int) -> list[dict]:
        return [
            raw(user_session=session, event_time=format_event_time(at(seconds=seconds)))
        ] * count

    rows = [
        *make_events("calm", 0, 100),
        *make_events("calm", 1, 100),
        *make_events("", 0, 100),
        *make_events("", 1, 101),
        *make_events("", 2, 101),
    ]
    assert_rows_equal(
        answer(bronze.burst_sessions, bronze_events=rows),
        [("", at(seconds=1), 101, 2, 302)],
    )


def test_accounts_are_linked_transitively_ignoring_blank_keys(answer):
    user_sessions = [
        ("b", "1"),
        ("a", "1"),
        ("a", "2"),
        *[("c", "2")] * 101,
        ("d", ""),
        ("e", ""),
        ("", "1"),
        ("", "3"),
        ("f", "3"),
    ]
    linked_df = answer(
        bronze.linked_accounts,
        bronze_events=[
            raw(user_id=user, user_session=session) for user, session in user_sessions
        ],
    )
    assert_rows_equal(
        linked_df,
        [("a", "a", 3, False, 1), ("b", "a", 3, False, 1), ("c", "a", 3, True, 1)],
    )


def test_blacklist_impact_reports_bot_and_spam_overlap_separately(answer):
    rows = [raw("cart", user_id="bot", user_session="spam")] * 50 + [
        raw(None, user_id="bot", price="-1")
    ] * 151
    rows += [raw("cart", user_session="spam"), *[raw("cart", price="n/a")] * 49]
    expected = [
        ("cart", "both", 50, 0.5, 125.0),
        ("cart", "spam", 1, 0.01, 2.5),
        ("cart", "clean", 49, 0.49, 0.0),
    ]
    assert_rows_equal(
        answer(silver.blacklist_impact, bronze_events=rows),
        [*expected, (None, "bot", 151, 1.0, 0.0)],
    )


def test_limit_sweep_flags_key_only_for_exceeded_thresholds(answer):
    rows = (
        [raw(user_id="busy")] * 50
        + [raw("cart", user_id=None, user_session="blind")] * 25
        + [raw()] * 25
    )
    zero_count_rows = [
        (name, threshold, 0, 0, 0.0)
        for name, min_threshold in [("bot", 50), ("spam", 25)]
        for threshold in (min_threshold, 2 * min_threshold, 4 * min_threshold)
    ]
    sweep_df = answer(silver.blacklist_limit_sweep, bronze_events=rows)
    assert_rows_equal(
        sweep_df, [("bot", 25, 1, 50, 0.5), ("spam", 10, 1, 25, 0.25), *zero_count_rows]
    )


def test_user_is_blacklisted_at_101st_event_and_cleared_by_second_session(answer):
    rows = [
        *[raw()] * 100,
        raw(loaded_at=at(days=1)),
        raw(loaded_at=at(days=2)),
        raw(user_session="t", loaded_at=at(days=3)),
    ]
    expected = [
        ("bot", "u", day(1), "listed", 101.0, 100),
        ("bot", "u", day(3), "cleared", None, 102),
    ]
    assert_rows_equal(answer(silver.blacklist_changes, bronze_events=rows), expected)


def test_schema_drift_uses_last_top_level_field_with_case_sensitive_name(answer):
    payloads = [
        '{"price": "7", "price": 7}',
        '{"price": 7.5}',
        '{"Price": {"price": "7"}}',
        '{"price": "cut',
    ]
    lines = [(f"{index}.json", 1, payload) for index, payload in enumerate(payloads)]
    drift_df = answer(ingest.inbox_schema_drift, inbox_lines=lines).filter(
        "lower(member_name) = 'price'"
    )
    assert_rows_equal(
        drift_df,
        [
            ("price", "number", True, 2, 2),
            ("price", "missing", True, 1, 1),
            ("Price", "object", False, 1, 1),
        ],
    )


def test_order_audit_checks_within_partitions_and_allows_equal_timestamps(answer):
    def make_record(
        partition: int, offset: int, seconds: int, key: bytes = b"u"
    ) -> tuple:
        return (
            partition,
            offset,
            START,
            key,
            json.dumps({"event_time": format_event_time(at(seconds=seconds))}).encode(),
        )

    records = [
        make_record(0, 1, 60),
        make_record(0, 2, 60),
        make_record(0, 1 << 40, 15),
        make_record(1, 3, 0),
        make_record(0, 4, 0, b""),
    ]
    assert_rows_equal(
        answer(ingest.topic_order_audit, topic_records=records), [("u", 4, 2, 1, 45)]
    )


def test_partition_balance_reports_offset_gaps_and_assigns_no_share_to_null_keys(
    answer,
):
    records = [
        (0, 5, START, b"a", b"12"),
        (0, 6, START, None, None),
        (0, 9, START, None, b"3"),
        (1, 0, START, None, b""),
    ]
    balance_df = answer(ingest.topic_partition_balance, topic_records=records)
    assert_rows_equal(
        balance_df, [(0, 3, 5, 9, 2, 3, 1 / 3, 1.5), (1, 1, 0, 0, 0, 0, 0.0, 0.5)]
    )


def test_product_history_versions_reverted_state_and_uses_latest_event_per_day(answer):
    prices = [(0, 9), (0.5, 1), (1, 1), (3, 1), (3, 2), (5, 1)]
    history_df = answer(
        gold.product_history,
        typed_events=[
            event("view", at(days=days), price=price) for days, price in prices
        ],
    )
    expected = [
        (1, 1.0, day(0), day(3)),
        (2, 2.0, day(3), day(5)),
        (3, 1.0, day(5), None),
    ]
    assert_rows_equal(
        history_df.select("version_no", "price", "valid_from", "valid_to"), expected
    )


def test_null_sub_category_counts_as_distinct_variant(answer):
    events = [
        *(event("view", at(days=days)) for days in range(3)),
        event("view", None, sub_category=None),
    ]
    conflicts_df = answer(
        gold.product_attribute_conflicts,
        typed_events=[*events, event(product_id="steady")],
    )
    expected = [
        ("p", "skin", "cream", "acme", 3, 0.75, START, at(days=2)),
        ("p", "skin", None, "acme", 1, 0.25, None, None),
    ]
    assert_rows_equal(conflicts_df, expected)
