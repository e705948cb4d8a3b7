"""Boundary tests for each dashboard measure, using small inputs and hand-computed expected results."""

from __future__ import annotations

from clickmart.measures import queries
from tests.rows import at, day, event, make_purchase


def test_drilldown_counts_an_order_under_each_of_its_brands(check):
    drill_path = (2024, 1, 1, "skin")
    total_rows = [
        (depth, *drill_path[:depth], *[None] * (5 - depth), 10.0, 2, 5.0)
        for depth in range(5)
    ]
    brand_rows = [
        (5, *drill_path, "a", 4.0, 1, 4.0),
        (5, *drill_path, "b", 6.0, 1, 6.0),
    ]
    check(
        queries.aov_drilldown,
        [make_purchase(0, price=4, brand="a"), make_purchase(0, price=6, brand="b")],
        [*total_rows, *brand_rows],
    )


def test_exact_cube_counts_an_order_once(check):
    brand_metrics = [
        ("a", 4.0, 1, 1, 4.0),
        ("b", 6.0, 1, 1, 6.0),
        (None, 10.0, 1, 1, 10.0),
    ]
    expected = [
        (month, category, *metrics)
        for month in ("unknown", None)
        for category in ("skin", None)
        for metrics in brand_metrics
    ]
    check(
        queries.aov_exact_cube,
        [
            make_purchase(None, price=4, brand="a"),
            make_purchase(None, price=6, brand="b"),
        ],
        expected,
    )


def test_near_threshold_range_starts_at_80_percent_inclusive(check):
    events = [
        make_purchase(days, price=price)
        for days, price in enumerate([7.99, 8, 9.99, 10])
    ]
    unmet_threshold_rows = [
        (threshold, 0, 0.0, 0, 0) for threshold in (1500, 2000, 2500, 3000, 4000, 5000)
    ]
    check(
        queries.free_shipping_thresholds,
        [*events, make_purchase(9, price=99, user_session="")],
        [(1000, 1, 0.25, 2, 201), *unmet_threshold_rows],
    )


def test_cart_value_excludes_removed_items(check):
    def make_cart_events(session: str, price: float, *event_types: str) -> list[dict]:
        return [
            event(event_type, user_session=session, product_id=str(price), price=price)
            for event_type in event_types
        ]

    events = [
        *make_cart_events("swapped", 45, "cart", "remove_from_cart"),
        *make_cart_events("swapped", 6, "cart", "purchase"),
        *make_cart_events("just below", 9.99, "cart"),
        *make_cart_events("one of two left", 10, "cart", "cart", "remove_from_cart"),
        *make_cart_events("one of two left", 30, "remove_from_cart"),
        *make_cart_events("emptied", 20, "cart", "remove_from_cart"),
    ]
    check(
        queries.checkout_by_cart_value,
        events,
        [(0, 2, 1, 0.5, 999), (1000, 1, 0, 0.0, 1000)],
    )


def test_funnel_rates_match_event_types_exactly_and_may_exceed_one(check):
    events = [
        *map(event, ["view", "cart", "cart", "View", "cart "]),
        make_purchase(None),
    ]
    expected = [
        ("2024-01", 1, 2, 0, 2.0, 0.0, 0.0),
        ("unknown", 0, 0, 1, None, None, None),
        ("all", 1, 2, 1, 2.0, 0.5, 1.0),
    ]
    check(queries.funnel_rates, events, expected)


def test_funnel_groups_by_current_brand_and_whether_user_has_dated_purchase(check):
    events = [
        event("view", at(seconds=-1), brand="old"),
        make_purchase(0, brand="new"),
        make_purchase(None, "undated", brand="old"),
    ]
    expected = [
        (1, "new", True, 1, 0, 0),
        (2, "new", True, 0, 0, 1),
        (None, "new", False, 0, 0, 1),
    ]
    check(queries.funnel_by_weekday_brand, events, expected)


def test_affinity_compares_segment_brand_share_to_overall_share(check):
    events = [
        make_purchase(0, "new", 3, brand="a"),
        make_purchase(0, "new", 1, brand="b"),
        make_purchase(-61, "gone", 4, brand="b"),
    ]
    expected = [
        ("Newbie", "a", 1, 3.0, 0.75, 2.0),
        ("Newbie", "b", 1, 1.0, 0.25, 0.4),
        ("Churning", "b", 1, 4.0, 1.0, 1.6),
    ]
    check(queries.segment_brand_mix, events, expected)


def test_leads_require_spend_above_50_and_break_ties_lexicographically(check):
    events = [
        make_purchase(days, user_id, 20, brand=brand)
        for user_id in "ba"
        for days, brand in enumerate("zyx")
    ]
    events += [
        make_purchase(days, "exactly 50", price)
        for days, price in enumerate([20, 20, 10])
    ]
    events += [
        make_purchase(days, "top", 20, brand=brand)
        for days, brand in [(0, "z"), (0, "z"), (1, "y"), (None, "x")]
    ]
    expected = [
        ("top", 1, day(1), 3, 80.0, 4 / 3, "z"),
        ("a", 2, day(2), 3, 60.0, 1.0, "x"),
        ("b", 3, day(2), 3, 60.0, 1.0, "x"),
    ]
    check(queries.wholesale_leads, events, expected)


def test_inactive_buyer_changes_segment_after_30_and_60_days(check):
    events = [
        make_purchase(10),
        *(event(event_time=at(days=days)) for days in (40, 70, 91)),
    ]
    expected = [
        (day(10), "None", "Newbie", 1),
        (day(40), "Newbie", "Newbie", 1),
        (day(70), "Newbie", "Regular", 1),
        (day(91), "Regular", "Churning", 1),
    ]
    check(queries.rfm_segment_migration, events, expected)
