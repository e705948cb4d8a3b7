"""DuckDB reference SQL that defines the expected results of the star schema queries in tests."""

from clickmart.functions.sql import LOAD_NO, TYPED_EVENTS_CTE

SEGMENT_EXPR = """
    CASE WHEN recency <= 30 AND frequency >= 3 AND monetary > 50 THEN 'VIP'
         WHEN recency <= 30 AND frequency = 1 THEN 'Newbie' WHEN recency > 60 THEN 'Churning' ELSE 'Regular' END"""

_LATEST_FIRST = "event_time DESC NULLS LAST, main_category DESC, sub_category DESC NULLS LAST, brand DESC"


def buyer_segments_sql(events_table: str) -> str:
    """Return SQL that computes RFM buyer segments from ``events_table``, which must have a ``date_key`` column."""
    return f"""
    SELECT user_id, recency, frequency, monetary, calc_date, {SEGMENT_EXPR} AS customer_segment
    FROM (
        SELECT user_id, (SELECT max(date_key) FROM {events_table}) AS calc_date, max(date_key) AS last_date,
               count(DISTINCT user_session) AS frequency, sum(price) AS monetary
        FROM {events_table} WHERE event_type = 'purchase' GROUP BY user_id),
        LATERAL (SELECT CAST(calc_date - last_date AS INTEGER) AS recency)"""


def user_funnel_sql(events_table: str) -> str:
    """Return SQL that computes the funnel fact from ``events_table``, which must have a ``date_key`` column."""
    return f"""
    SELECT date_key, product_id, user_id, count(*) FILTER (event_type = 'view') AS total_views,
           count(*) FILTER (event_type = 'cart') AS total_add_to_carts,
           count(*) FILTER (event_type = 'purchase') AS total_purchases
    FROM {events_table} GROUP BY ALL"""


CURRENT_PRODUCTS = f"""
WITH {TYPED_EVENTS_CTE}
SELECT product_id, main_category, sub_category, brand
FROM event QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {_LATEST_FIRST}) = 1"""

USERS = f"""
WITH {TYPED_EVENTS_CTE}
SELECT user_id, min(date_key) FILTER (event_type = 'purchase') AS first_purchase_date FROM event GROUP BY user_id"""

DATES = f"""
WITH {TYPED_EVENTS_CTE}
SELECT DISTINCT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       CAST(day(date_key) AS INTEGER) AS day, CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(dayofweek(date_key) + 1 AS INTEGER) AS day_of_week, coalesce(isodow(date_key) > 5, false) AS is_weekend
FROM event"""

DAILY_SALES = f"""
WITH {TYPED_EVENTS_CTE}
SELECT date_key, brand, main_category, sum(price) AS total_gmv, count(DISTINCT user_session) AS total_orders
FROM sale GROUP BY ALL"""

USER_FUNNEL = f"WITH {TYPED_EVENTS_CTE} {user_funnel_sql('event')}"

BUYER_SEGMENTS = f"WITH {TYPED_EVENTS_CTE} {buyer_segments_sql('event')}"

CONTROL_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({total_expr} AS DOUBLE) AS control_total FROM ({query})"
    for name, query, total_expr in (
        ("dim_product", CURRENT_PRODUCTS, "NULL"),
        ("dim_user", USERS, "count(first_purchase_date)"),
        ("dim_date", DATES, "count(*) FILTER (is_weekend)"),
        ("fact_daily_performance", DAILY_SALES, "coalesce(sum(total_orders), 0)"),
        (
            "fact_user_funnel",
            USER_FUNNEL,
            "coalesce(sum(total_views + total_add_to_carts + total_purchases), 0)",
        ),
        ("fact_rfm_segmentation", BUYER_SEGMENTS, "coalesce(sum(monetary), 0)"),
    )
)

MERGED_PRODUCTS = f"""
WITH {TYPED_EVENTS_CTE}
SELECT product_id, main_category, sub_category, brand, event_time AS last_event_time,
       min({LOAD_NO}) OVER (PARTITION BY product_id) AS first_load
FROM event QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {_LATEST_FIRST}) = 1"""

MERGED_USERS = f"""
WITH {TYPED_EVENTS_CTE},
seen AS (
    SELECT user_id, {LOAD_NO} AS load_no, min(date_key) FILTER (event_type = 'purchase') AS bought
    FROM event GROUP BY ALL),
stored AS (SELECT *, min(bought) OVER (PARTITION BY user_id ORDER BY load_no) AS known FROM seen),
changed AS (
    SELECT * FROM stored WINDOW loads AS (PARTITION BY user_id ORDER BY load_no)
    QUALIFY row_number() OVER loads = 1 OR known IS DISTINCT FROM lag(known) OVER loads)
SELECT user_id, min(known) AS first_purchase_date, min(load_no) AS first_load, max(load_no) AS changed_load
FROM changed GROUP BY user_id"""

RESTATED_DAILY_SALES = f"""
WITH {TYPED_EVENTS_CTE}
SELECT date_key, brand, main_category, sum(price) AS total_gmv, count(DISTINCT user_session) AS total_orders,
       max({LOAD_NO}) AS last_load
FROM sale GROUP BY ALL"""

CONFLICTING_VARIANTS = f"""
WITH {TYPED_EVENTS_CTE}
SELECT product_id, main_category, sub_category, brand, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM event GROUP BY 1, 2, 3, 4 QUALIFY count(*) OVER (PARTITION BY product_id) > 1"""

PRODUCT_VERSIONS = f"""
WITH {TYPED_EVENTS_CTE},
closing AS (
    SELECT *, (main_category, sub_category, brand, price) AS state FROM event WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, date_key ORDER BY {_LATEST_FIRST}, price DESC) = 1),
change AS (
    SELECT * FROM closing QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY date_key))
SELECT product_id, CAST(row_number() OVER days AS INTEGER) AS version_no, main_category, sub_category, brand, price,
       date_key AS valid_from, lead(date_key) OVER days AS valid_to
FROM change WINDOW days AS (PARTITION BY product_id ORDER BY date_key)"""
