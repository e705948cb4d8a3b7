"""DuckDB reference queries that define the expected output of the streaming jobs in tests."""

from clickmart.bronze.sql import DELIVERIES_CTE
from clickmart.functions.sql import FUNNEL_TOTALS, TYPED_EVENTS_CTE
from clickmart.ingest.sql import FIELDS
from clickmart.silver.sql import BOT_USERS, SPAM_SESSIONS

ON_TIME_EVENTS = f"""
WITH {DELIVERIES_CTE}
SELECT DISTINCT {FIELDS} FROM delivery
WHERE time BETWEEN loaded_at - INTERVAL 24 HOUR AND loaded_at + INTERVAL 24 HOUR"""

BLACKLIST_ENTRIES = f"""
SELECT 'bot' AS list_name, user_id AS listed_key, clicks_per_session AS measure FROM ({BOT_USERS})
UNION ALL SELECT 'spam', user_session, count_carts FROM ({SPAM_SESSIONS})"""

HOURLY_SALES = f"""
WITH {TYPED_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, main_category, {FUNNEL_TOTALS},
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS gmv,
       count(DISTINCT user_session) FILTER (event_type = 'purchase') AS order_count
FROM event WHERE event_time IS NOT NULL GROUP BY 1, 2"""

TRENDING_PRODUCTS = f"""
WITH {TYPED_EVENTS_CTE},
cart AS (
    SELECT product_id, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM event WHERE event_type = 'cart' AND event_time IS NOT NULL)
SELECT period_start,
       CAST(row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, product_id) AS INTEGER) AS trend_rank,
       product_id, count(*) AS carts
FROM cart GROUP BY period_start, product_id QUALIFY trend_rank <= 10"""

CART_CONVERSIONS = f"""
WITH {TYPED_EVENTS_CTE}
SELECT cart.user_id, cart.product_id, cart.event_time AS carted_at, min(sale.event_time) AS purchased_at,
       purchased_at IS NOT NULL AS converted
FROM event AS cart LEFT JOIN sale
  ON sale.user_id = cart.user_id AND sale.product_id = cart.product_id
 AND sale.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 24 HOUR
WHERE cart.event_type = 'cart' AND cart.event_time IS NOT NULL GROUP BY 1, 2, 3"""

USER_VISITS = f"""
WITH {TYPED_EVENTS_CTE},
paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE
              AS is_new
    FROM event WHERE event_time IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM paused)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS gmv
FROM numbered GROUP BY user_id, visit"""
