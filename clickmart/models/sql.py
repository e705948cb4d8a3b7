"""DuckDB reference queries that give the models' expected rows and non-prediction columns in tests."""

from clickmart.functions.sql import TYPED_EVENTS_CTE

CLUSTERED_BUYERS = f"""
WITH {TYPED_EVENTS_CTE}
SELECT user_id, CAST((FROM latest) - max(date_key) AS INTEGER) AS recency,
       count(DISTINCT user_session) AS frequency, sum(price) AS monetary
FROM sale WHERE event_time IS NOT NULL GROUP BY user_id"""

BUYERS_AT_CUTOFF = f"""
WITH {TYPED_EVENTS_CTE},
cutoff AS (SELECT calc_date - 61 FROM latest)
SELECT user_id, CAST((FROM cutoff) - max(date_key) AS INTEGER) AS recency,
       count(DISTINCT user_session) AS frequency, sum(price) AS monetary,
       user_id NOT IN (SELECT user_id FROM sale WHERE date_key > (FROM cutoff)) AS churned
FROM sale WHERE date_key <= (FROM cutoff) GROUP BY user_id"""

SPEND_AROUND_CUTOFF = f"""
WITH {TYPED_EVENTS_CTE}
SELECT user_id, calc_date - 30 AS cutoff_date,
       coalesce(sum(price) FILTER (date_key BETWEEN calc_date - 59 AND calc_date - 30), 0) AS recent_spend,
       coalesce(sum(price) FILTER (date_key > calc_date - 30), 0) AS actual_spend
FROM sale, latest GROUP BY user_id, calc_date HAVING min(date_key) <= cutoff_date"""

SCORED_CART_SESSIONS = f"""
WITH {TYPED_EVENTS_CTE}
SELECT user_session, count(*) AS carts, sum(price) AS cart_value,
       EXISTS (FROM sale WHERE sale.user_session = cart.user_session AND sale.event_time IS NOT NULL) AS purchased
FROM event AS cart WHERE event_type = 'cart' AND event_time IS NOT NULL AND user_session <> ''
GROUP BY user_session HAVING min(date_key) >= DATE '2024-02-01'"""

RECOMMENDED_RANKS = f"""
WITH {TYPED_EVENTS_CTE},
history AS (FROM event WHERE event_type IN ('cart', 'purchase') AND date_key < DATE '2024-02-01'),
shopper AS (
    SELECT user_id, (SELECT count(DISTINCT product_id) FROM history) - count(DISTINCT product_id) AS candidates
    FROM history GROUP BY user_id)
SELECT user_id, CAST(unnest(generate_series(1, least(candidates, 10))) AS INTEGER) AS rec_rank FROM shopper"""

SALES_ON_TEST_DAYS = f"""
WITH {TYPED_EVENTS_CTE},
origin AS (SELECT max(date_key) - 14 FROM sale),
series AS (SELECT DISTINCT brand, main_category FROM sale WHERE date_key <= (FROM origin)),
test_day AS (SELECT *, (FROM origin) + CAST(unnest(generate_series(1, 14)) AS INTEGER) AS date_key FROM series)
SELECT brand, main_category, date_key, coalesce(sum(price), 0) AS actual_gmv
FROM test_day LEFT JOIN sale USING (brand, main_category, date_key) GROUP BY ALL"""
