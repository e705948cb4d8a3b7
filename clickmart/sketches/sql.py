"""DuckDB reference queries that give the exact results the approximations are tested against."""

from clickmart.functions.sql import TYPED_EVENTS_CTE

EXACT_SESSIONS = """
SELECT user_id, count(event_time) AS events, count(DISTINCT user_session) AS sessions
FROM bronze_events WHERE user_id IS NOT NULL GROUP BY user_id HAVING sessions > 0"""

EXACT_REACH = f"""
WITH {TYPED_EVENTS_CTE}
SELECT brand, month_year, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) FILTER (event_type = 'purchase') AS orders
FROM event WHERE event_time IS NOT NULL GROUP BY CUBE (brand, month_year) HAVING count(*) > 0"""

SORTED_ORDER_VALUES = f"""
WITH {TYPED_EVENTS_CTE},
placed AS (
    SELECT min(month_year) AS month_year, sum(cents) AS cents
    FROM sale WHERE event_time IS NOT NULL AND user_session <> '' GROUP BY user_session)
SELECT month_year, list(cents ORDER BY cents) AS order_values FROM placed GROUP BY month_year"""

HEAVY_HITTERS = """
SELECT column_name, key_value, count(*) AS events_estimate,
       CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT) AS total_rows
FROM bronze_events UNPIVOT (key_value FOR column_name IN (user_id, user_session, product_id))
GROUP BY column_name, key_value QUALIFY events_estimate * 200 >= total_rows"""
