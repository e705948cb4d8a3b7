"""DuckDB reference queries used to test the Bronze reports."""

from clickmart.functions.sql import parse_price_sql, parse_time_sql, to_utc_sql
from clickmart.ingest.sql import FIELDS
from clickmart.schemas import EVENT_FIELDS
from clickmart.silver.sql import BOT_USERS

_PARSE_FAILURE_COUNTS = {
    "event_time": f"count(*) FILTER (event_time <> '' AND {parse_time_sql('event_time')} IS NULL)",
    "price": f"count(*) FILTER (price <> '' AND {parse_price_sql('price')} IS NULL)",
}

# Defines the "delivery" CTE: raw rows with their load time and parsed event time in UTC.
DELIVERIES_CTE = f"""
delivery AS (
    SELECT * REPLACE ({to_utc_sql("loaded_at")} AS loaded_at), {parse_time_sql("event_time")} AS time FROM bronze_events)"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) FILTER ({name} IS NULL) AS null_count,
           count(*) FILTER ({name} = '') AS empty_count, count(DISTINCT {name}) AS distinct_count,
           CAST(max(length({name})) AS INTEGER) AS max_length, {_PARSE_FAILURE_COUNTS.get(name, "NULL")} AS unreadable_count
    FROM bronze_events""" for name in EVENT_FIELDS)

DUPLICATE_EVENTS = f"""
WITH {DELIVERIES_CTE}
SELECT {FIELDS}, count(*) AS copies, min(loaded_at) AS first_loaded_at,
       (epoch_us(max(loaded_at)) - epoch_us(min(loaded_at))) // 1000000 AS spread_seconds
FROM delivery WHERE coalesce({FIELDS}) IS NOT NULL GROUP BY {FIELDS} HAVING copies > 1"""

INGESTION_LAG_PER_DAY = f"""
WITH {DELIVERIES_CTE},
lagged AS (
    SELECT CAST(time AS DATE) AS event_date, CAST(floor((epoch_us(loaded_at) - epoch_us(time)) / 1e6) AS BIGINT) AS lag
    FROM delivery WHERE time IS NOT NULL),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY event_date ORDER BY lag) AS reached,
           count(*) OVER (PARTITION BY event_date) AS n
    FROM lagged)
SELECT event_date, count(*) AS events, count(*) FILTER (lag < 0) AS early_events,
       count(*) FILTER (lag > 86400) AS late_events, min(lag) FILTER (100 * reached >= 50 * n) AS median_lag,
       min(lag) FILTER (100 * reached >= 99 * n) AS p99_lag, max(lag) AS max_lag
FROM placed GROUP BY event_date"""

VOLUME_PER_LOAD_DATE = f"""
WITH {DELIVERIES_CTE},
loaded AS (SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS n FROM delivery GROUP BY 1),
yesterday AS (SELECT CAST({to_utc_sql("now()")} AS DATE) - 1),
calendar AS (
    SELECT CAST(unnest(generate_series(min(load_date), (FROM yesterday), INTERVAL 1 DAY)) AS DATE) AS load_date
    FROM loaded),
daily AS (SELECT load_date, coalesce(n, 0) AS row_count FROM calendar LEFT JOIN loaded USING (load_date)),
compared AS (
    SELECT d.*, n
    FROM daily AS d LEFT JOIN loaded AS e ON e.load_date < d.load_date AND isodow(e.load_date) = isodow(d.load_date)
    QUALIFY row_number() OVER (PARTITION BY d.load_date ORDER BY e.load_date DESC) <= 4)
SELECT load_date, row_count, median(n) AS usual_rows,
       CASE WHEN row_count = 0 THEN 'stalled' WHEN usual_rows IS NULL THEN 'new'
            WHEN 2 * row_count < usual_rows THEN 'low' WHEN row_count > 2 * usual_rows THEN 'high'
            ELSE 'normal' END AS status
FROM compared GROUP BY load_date, row_count"""

SESSION_BURSTS = f"""
WITH {DELIVERIES_CTE},
tick AS (
    SELECT user_session, time, count(*) AS n
    FROM delivery WHERE user_session IS NOT NULL AND time IS NOT NULL GROUP BY ALL)
SELECT user_session, first(time ORDER BY n DESC, time) AS peak_time, max(n) AS peak_events,
       count(*) FILTER (n > 100) AS burst_seconds, CAST(sum(n) AS BIGINT) AS events
FROM tick GROUP BY user_session HAVING max(n) > 100"""

ACCOUNT_RINGS = f"""
WITH RECURSIVE
visit AS (SELECT DISTINCT user_id, user_session FROM bronze_events WHERE user_id <> '' AND user_session <> ''),
link AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM visit AS a JOIN visit AS b USING (user_session) WHERE a.user_id <> b.user_id),
reach AS (FROM link UNION SELECT reach.user_id, link.other FROM reach JOIN link ON reach.other = link.user_id),
ring AS (
    SELECT user_id, min(other) AS group_id, count(*) AS group_size,
           user_id IN (SELECT user_id FROM ({BOT_USERS})) AS is_bot
    FROM reach GROUP BY user_id)
SELECT *, count(*) FILTER (is_bot) OVER (PARTITION BY group_id) AS group_bots FROM ring"""

# The compacted partition summary without the file count, which depends on how Spark writes the data.
ROWS_PER_EVENT_DATE = f"""
WITH {DELIVERIES_CTE}
SELECT CAST(time AS DATE) AS event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       max(loaded_at) AS last_loaded_at
FROM delivery GROUP BY 1"""

ROWS_PER_EVENT_DATE = f"""
WITH {DELIVERIES_CTE}
SELECT CAST(time AS DATE) AS event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       max(loaded_at) AS last_loaded_at
FROM delivery GROUP BY 1"""

LIKELY_CATEGORY_CODES = """
WITH category AS (
    SELECT category_id, count(*) FILTER (category_code <> '') AS coded_rows, count(*) - coded_rows AS blank_rows
    FROM bronze_events WHERE category_id <> '' GROUP BY category_id)
SELECT category_id, category_code AS likely_code, count(*) / coded_rows AS agreement, coded_rows, blank_rows
FROM bronze_events JOIN category USING (category_id) WHERE category_code <> '' AND blank_rows > 0
GROUP BY category_id, category_code, coded_rows, blank_rows
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_code) = 1"""
