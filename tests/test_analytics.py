"""Test each analytics query on small boundary cases against hand-computed results."""

from __future__ import annotations

import random

from clickmart.analytics import lookalikes, queries
from clickmart.workspace import materialize
from tests.compare import assert_rows_equal
from tests.rows import START, at, day, event, make_purchase


def make_session_events(
    session_id: str, *event_specs: tuple[str, float], **values: object
) -> list[dict]:
    """Build a session's events from (event type, seconds after ``START``) pairs."""
    return [
        event(event_type, at(seconds=seconds), user_session=session_id, **values)
        for event_type, seconds in event_specs
    ]


def baskets(*orders: str) -> list[dict]:
    """Build purchase events for one order per string, using each character as a product ID."""
    return [
        make_purchase(order_index, product_id=product)
        for order_index, products in enumerate(orders)
        for product in products
    ]


def test_rfm_quintiles_count_only_strictly_lower_ranked_buyers(check):
    events = [
        make_purchase(0, "a", 1),
        make_purchase(1, "b", 1),
        make_purchase(1, "c", 2),
        make_purchase(3, "d", 3),
        make_purchase(3, "e", 2),
        make_purchase(4, "e", 2),
    ]
    expected = [
        ("a", 4, 1, 100, 1, 1, 1),
        ("b", 3, 1, 100, 2, 1, 1),
        ("c", 3, 1, 200, 2, 1, 3),
        ("d", 1, 1, 300, 4, 1, 4),
        ("e", 0, 2, 400, 5, 5, 5),
    ]
    check(
        queries.rfm_quintile_scores, [*events, make_purchase(None, "undated")], expected
    )


def test_cohort_week_ends_on_sunday_night(check):
    events = [
        make_purchase(0, "a"),
        make_purchase(6.999, "b"),
        make_purchase(7, "b"),
        make_purchase(7, "c"),
    ]
    expected = [
        (day(0), 0, 2, 2, 1.0, 5.0),
        (day(0), 1, 2, 1, 0.5, 2.5),
        (day(7), 0, 1, 1, 1.0, 2.5),
    ]
    check(queries.cohort_retention, events, expected)


def test_right_censored_buyer_does_not_lower_return_curve(check):
    events = [
        make_purchase(0, "back"),
        make_purchase(2, "back"),
        make_purchase(0, "gone"),
        make_purchase(0.5, "gone"),
        make_purchase(4, "new"),
    ]
    check(
        queries.buyer_return_curve,
        events,
        [(0, 3, 0, 0.0), (2, 2, 1, 0.5), (4, 1, 0, 0.5)],
    )


def test_buyer_counts_as_new_throughout_first_purchase_date(check):
    events = [
        make_purchase(0),
        make_purchase(0.999, price=5),
        make_purchase(1, user_session=None),
    ]
    check(
        queries.new_vs_returning_sales,
        events,
        [(day(0), "new", 1, 2, 7.5, 3.75), (day(1), "returning", 1, 0, 2.5, None)],
    )


def test_active_user_windows_span_exactly_7_and_30_days(check):
    events = [
        make_purchase(0, "buyer"),
        *(event(event_time=at(days=days)) for days in (6, 7, 29, 30)),
    ]
    expected = [
        (day(0), 1, 1, 1, 1, 1.0),
        (day(6), 1, 2, 2, 1, 0.5),
        (day(7), 1, 1, 2, 1, 0.5),
        (day(29), 1, 1, 2, 1, 0.5),
        (day(30), 1, 1, 1, 0, 1.0),
    ]
    check(queries.rolling_active_users, events, expected)


def test_repurchase_intervals_ignore_same_day_repeats_and_interpolate_median(check):
    events = [
        *(make_purchase(days, "a") for days in (0, 0.5, 1, 3, 6)),
        make_purchase(0, "b"),
        make_purchase(10, "b"),
        make_purchase(0, "c"),
    ]
    expected = [("p", 3, 2, 4, 4.0, 2.5), ("q", 1, 0, 0, None, None)]
    check(
        queries.repurchase_intervals,
        [*events, make_purchase(0, product_id="q")],
        expected,
    )


def test_top_products_are_limited_to_ten_despite_ties(check):
    events = [
        *(make_purchase(0, price=1, product_id=product) for product in "abcdefghijZ"),
        make_purchase(0, "v", 0.125, product_id="j"),
    ]
    tied_rows = [
        ("2024-01", "skin", rank, product, 100, 1, 1)
        for rank, product in enumerate("Zabcdefgh", 2)
    ]
    check(
        queries.top_products_by_category,
        events,
        [("2024-01", "skin", 1, "j", 113, 2, 2), *tied_rows],
    )


def test_sales_trend_fills_missing_dates_and_resets_month_to_date_total(check):
    zero_sales_rows = [("acme", day(days), 0, 100, 0, None) for days in range(6)]
    expected = [
        ("acme", day(-1), 100, 100, 100, None),
        *zero_sales_rows,
        ("acme", day(6), 300, 300, 300, 3.0),
    ]
    check(
        queries.brand_sales_trend,
        [make_purchase(-1, price=1), make_purchase(6, price=3)],
        expected,
    )


def test_abc_classes_change_at_exactly_80_and_95_percent(check):
    events = [
        make_purchase(None, price=price, product_id=product)
        for product, price in zip("abcd", (40, 40, 15, 5))
    ]
    expected = [
        ("a", 4000, 1, 0.4, "A"),
        ("b", 4000, 2, 0.8, "A"),
        ("c", 1500, 3, 0.95, "B"),
        ("d", 500, 4, 1.0, "C"),
    ]
    check(queries.product_abc_classes, events, expected)


def test_intraday_discount_counts_as_two_price_changes(check):
    events = [
        event("view", at(minutes=minutes), price=price)
        for minutes, price in [(0, 10), (1, 5), (2, 10), (300, 10)]
    ]
    expected = [
        ("p", at(minutes=1), 10.0, 1, 0, 5.0, 1, 1, 1.0),
        ("p", at(minutes=2), 5.0, 1, 1, 10.0, 2, 0, -1.0),
    ]
    check(
        queries.price_change_response,
        [*events, event("purchase", at(minutes=1), price=5)],
        expected,
    )


def test_purchase_before_same_day_price_increase_is_attributed_to_old_price(check):
    events = [
        event(price=10),
        event("purchase", at(hours=1), price=10),
        event("view", at(hours=2), price=20),
    ]
    check(
        queries.price_change_response,
        events,
        [("p", at(hours=2), 10.0, 1, 1, 20.0, 1, 0, -1.0)],
    )


def test_sales_drivers_round_halves_away_from_zero_and_span_empty_months(check):
    january = [
        make_purchase(0, price=1),
        make_purchase(1, price=1.01),
        make_purchase(2, price=7, product_id="lost"),
    ]
    february = [
        make_purchase(31, price=2),
        make_purchase(32, price=3, product_id="new"),
    ]
    expected = [
        ("2024-02", "acme", 500, 901, 300, 700, -101, 100),
        ("2024-03", "acme", 0, 500, 0, 500, 0, 0),
        ("2024-04", "", 250, 0, 250, 0, 0, 0),
    ]
    check(
        queries.sales_change_drivers,
        [*january, *february, make_purchase(91, brand=""), make_purchase(None)],
        expected,
    )


def test_lookalike_requires_three_shared_products_and_10_percent_jaccard_similarity(
    check,
):
    def make_cart_events(user: str, products: list[str]) -> list[dict]:
        return [
            event("cart", None, user_id=user, product_id=product)
            for product in products
        ]

    vip_purchases = [
        make_purchase(days, vip, 20, product_id=product)
        for vip in ("V", "v")
        for days, product in enumerate("abc")
    ]
    other_products = list(map(str, range(28)))
    events = [
        *vip_purchases,
        *make_cart_events("two", [*"ab"]),
        *make_cart_events("tenth", [*"abc", *other_products[1:]]),
        *make_cart_events("less", [*"abc", *other_products]),
    ]
    expected = [("tenth", "V", 3, 0.1, 2), ("same", "V", 3, 1.0, 2)]
    check(
        queries.wholesale_lookalikes,
        [*events, *make_cart_events("same", [*"abc"])],
        expected,
    )


def test_lookalikes_do_not_materialize_all_pairs_when_users_share_bestsellers(
    check, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(lookalikes, "materialize", materialize_spy)
    vips, prospects = ([f"{prefix}{n}" for n in range(40)] for prefix in "vp")
    events = [
        make_purchase(days, vip, 20, product_id=product)
        for vip in vips
        for days, product in enumerate([*"abc", vip])
    ]
    events += [
        event("cart", user_id=user, product_id=product)
        for user in prospects
        for product in [*"abc", user]
    ]
    check(
        queries.wholesale_lookalikes,
        events,
        [(user, "v0", 3, 0.6, 40) for user in prospects],
    )
    assert max(df.count() for df in materialized_dfs) <= len(events)


def test_lookalikes_across_multiple_blocks_match_brute_force(check, monkeypatch):
    monkeypatch.setattr(lookalikes, "BLOCK_PRODUCTS", 60)
    rng = random.Random(1)
    vips, prospects = (
        {
            f"{prefix}{n}": set(
                map(str, rng.sample(range(40), rng.choice([3, 5, 8, 30])))
            )
            for n in range(25)
        }
        for prefix in "vp"
    )
    vips["é"], prospects["twin"], prospects["stranger"] = (
        vips["v0"],
        prospects["p0"],
        set("xyz"),
    )
    expected = []
    for user, user_products in prospects.items():
        pairs = [
            (
                -len(user_products & vip_products) / len(user_products | vip_products),
                vip,
                len(user_products & vip_products),
            )
            for vip, vip_products in vips.items()
        ]
        matches = sorted(pair for pair in pairs if pair[0] <= -0.1 and pair[2] >= 3)
        expected += [
            (user, vip, n_shared, -neg_similarity, len(matches))
            for neg_similarity, vip, n_shared in matches[:1]
        ]
    events = [
        make_purchase(n % 3, vip, 20, product_id=product)
        for vip, vip_products in vips.items()
        for n, product in enumerate(vip_products)
    ]
    events += [
        event("cart", user_id=user, product_id=product)
        for user, user_products in prospects.items()
        for product in user_products
    ]
    check(queries.wholesale_lookalikes, events, expected)


def test_session_summary_counts_rows_with_null_event_time(check):
    events = [
        *make_session_events(
            "s", ("view", 0), ("cart", 1.5), ("remove_from_cart", 61.9)
        ),
        event("purchase", None, user_id=""),
    ]
    events += [
        event("wishlist", None, user_session=session_id)
        for session_id in ("undated", "", None)
    ]
    expected = [
        ("s", START, at(seconds=61.9), 61, 4, 2, 1, 1, 1, 1, 1, 2.5),
        ("undated", None, None, None, 1, 1, 1, 0, 0, 0, 0, 0.0),
    ]
    check(queries.session_summary, events, expected)


def test_ordered_funnel_treats_equal_timestamps_as_in_order(check):
    events = [
        *make_session_events("at once", ("view", 0), ("cart", 0), ("purchase", 0)),
        *make_session_events(
            "bought too early", ("cart", 0), ("view", 1), ("purchase", 5), ("cart", 11)
        ),
        *make_session_events("no cart", ("view", 0), ("purchase", 1)),
        *make_session_events("no view", ("cart", 0), ("purchase", 1)),
    ]
    check(queries.ordered_session_funnel, events, [(day(0), 3, 2, 1, 5.0, 0.0)])


def test_cart_item_added_again_after_removal_counts_as_abandoned(check):
    events = [
        *make_session_events(
            "bought", ("cart", 0), ("remove_from_cart", 1), ("purchase", 0)
        ),
        *make_session_events("removed", ("cart", 0), ("remove_from_cart", 0)),
        *make_session_events("again", ("cart", 0), ("remove_from_cart", 1), price=4),
        *make_session_events("again", ("cart", 2)),
        *make_session_events("bought before", ("purchase", 0), ("cart", 1)),
    ]
    check(queries.cart_abandonment, events, [("p", 4, 1, 1, 2, 0.5, 6.5)])


def test_cart_purchase_delay_ignores_purchases_before_cart_event(check):
    cart_events = [
        event("cart", at(hours=12), user_id=user)
        for user in ("same day", "later", "before", "never")
    ]
    events = [
        *cart_events,
        make_purchase(0.5, "same day"),
        make_purchase(3, "later"),
        make_purchase(0.25, "before"),
    ]
    check(queries.cart_purchase_delay, events, [(0, 4, 1, 0.25), (3, 3, 1, 0.5)])


def test_view_attribution_window_is_exactly_168_hours(check):
    purchase_times = (at(seconds=-1), START, at(hours=168), at(hours=168, seconds=1))
    attributions = [
        (None, None, 0),
        (START, 0, 1),
        (START, 604_800, 1),
        (None, None, 0),
    ]
    events = [
        event(),
        *(event("purchase", time, user_session="other") for time in purchase_times),
    ]
    check(
        queries.purchase_view_attribution,
        events,
        [
            ("u", "p", time, *attribution)
            for time, attribution in zip(purchase_times, attributions)
        ],
    )


def test_transitions_break_timestamp_ties_by_funnel_order(check):
    events = [
        *make_session_events(
            "a", ("cart", 0), ("view", 0), ("wishlist", 1), ("purchase", 900)
        ),
        *make_session_events("b", ("view", 0)),
    ]
    expected = [
        ("start", "view", 2, 1.0, None),
        ("view", "cart", 1, 0.5, 0.0),
        ("view", "end", 1, 0.5, None),
        ("cart", "purchase", 1, 1.0, 900.0),
        ("purchase", "end", 1, 1.0, None),
    ]
    check(queries.event_transitions, events, expected)


def test_pagerank_redistributes_dangling_node_rank_to_all_products(check):
    events = [
        *make_session_events("s", ("view", 0), ("view", 1), product_id="a"),
        *make_session_events("s", ("view", 1), product_id="b"),
    ]
    # Each iteration updates product a's score to 0.5 - 0.425 * score, which converges to 20/57.
    score_a = 20 / 57 + (0.5 - 20 / 57) * 0.425**20
    check(
        queries.product_browse_rank, events, [("a", 0, score_a), ("b", 1, 1 - score_a)]
    )


def test_purchase_probability_horizon_is_exactly_ten_steps(check):
    view_events = [
        event("view", at(seconds=position), product_id=product)
        for position, product in enumerate("abcdefghijk")
    ]
    events = [
        *view_events,
        *make_session_events("s", ("purchase", 20), ("cart", 21)),
        *make_session_events("leaves", ("view", 0), product_id="k"),
    ]
    expected = [
        ("a", "view", 1, 0.0),
        *((product, "view", 1, 0.5) for product in "bcdefghij"),
        ("k", "view", 2, 0.5),
    ]
    check(queries.purchase_reach_probability, events, expected)


def test_bought_together_is_limited_to_five_products_despite_ties(answer):
    related_df = answer(
        queries.bought_together, typed_events=baskets("abcdefg", "agg", "b", "z")
    ).filter("product_id = 'a'")
    tied_rows = [
        ("a", rank, related_product, 1, 0.5, 2.0)
        for rank, related_product in enumerate("cde", 3)
    ]
    assert_rows_equal(
        related_df, [("a", 1, "g", 2, 1.0, 2.0), ("a", 2, "b", 1, 0.5, 1.0), *tied_rows]
    )


def test_frequent_itemsets_require_min_support_of_three_baskets(check):
    expected = [(["a"], 1, 4, 1.0), (["b"], 1, 3, 0.75), (["a", "b"], 2, 3, 0.75)]
    check(queries.frequent_baskets, baskets("ab", "abc", "bacc", "a"), expected)
