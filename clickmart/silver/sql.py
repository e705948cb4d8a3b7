"""DuckDB reference queries that give the expected results of the cleaning queries in tests."""

from clickmart.functions.sql import LOAD_NO, parse_price_sql, parse_time_sql, to_utc_sql
from clickmart.schemas import EVENT_KEY, SILVER_COLUMNS

_EVENT_KEY_SQL = ", ".join(EVENT_KEY)
_SILVER_COLUMNS_SQL = ", ".join(SILVER_COLUMNS)


def bot_users_sql(raw_table: str) -> str:
    """Return SQL that selects the bot users in ``raw_table``."""
    return f"""
    SELECT user_id, count(event_time) AS events, count(DISTINCT user_session) AS sessions,
           events / nullif(sessions, 0) AS clicks_per_session
    FROM {raw_table} WHERE user_id IS NOT NULL GROUP BY user_id HAVING clicks_per_session > 100"""


def spam_sessions_sql(raw_table: str) -> str:
    """Return SQL that selects the spam sessions in ``raw_table``."""
    return f"""
    SELECT user_session, count(*) FILTER (event_type = 'cart') AS count_carts,
           count(*) FILTER (event_type = 'view') AS count_views,
           count(*) FILTER (event_type = 'purchase') AS count_purchases
    FROM {raw_table} WHERE user_session IS NOT NULL GROUP BY user_session
    HAVING count_carts > 50 AND count_views = 0 AND count_purchases = 0"""


def judged(raw_table: str, blacklist_source: str) -> str:
    """Return SQL that parses ``raw_table`` and adds ``fault``, the rejection reason (null for valid rows).

    The bot and spam blacklists are computed from ``blacklist_source``.
    """
    return f"""
    SELECT *, CASE WHEN is_bot THEN 'bot_user' WHEN is_spam THEN 'spam_session' WHEN user_id IS NULL THEN 'null_user'
                   WHEN product_id IS NULL THEN 'null_product' WHEN price IS NULL THEN 'bad_price'
                   WHEN price <= 0 THEN 'nonpositive_price' END AS fault
    FROM (
        SELECT * REPLACE ({parse_time_sql("event_time")} AS event_time, {parse_price_sql("price")} AS price,
                          coalesce(lower(nullif(brand, '')), 'unbranded') AS brand),
               string_split(coalesce(nullif(category_code, ''), 'accessories.other'), '.') AS levels,
               levels[1] AS main_category, levels[2] AS sub_category,
               coalesce(user_id IN (SELECT user_id FROM ({bot_users_sql(blacklist_source)})), false) AS is_bot,
               coalesce(user_session IN (SELECT user_session FROM ({spam_sessions_sql(blacklist_source)})), false) AS is_spam
        FROM {raw_table})"""


def clean_events_sql(raw_table: str) -> str:
    """Return SQL that cleans and deduplicates ``raw_table`` into Silver events."""
    return f"""
    SELECT {_SILVER_COLUMNS_SQL} FROM ({judged(raw_table, raw_table)}) WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY {_EVENT_KEY_SQL} ORDER BY main_category, sub_category NULLS FIRST) = 1"""


def _valid_rows_in_run_sql(run_no: int) -> str:
    classified_sql = judged(
        f"(FROM delivery WHERE run_no = {run_no})",
        f"(FROM delivery WHERE run_no <= {run_no})",
    )
    return f"SELECT * FROM ({classified_sql}) WHERE fault IS NULL"


_CLASSIFIED_ROWS = judged("bronze_events", "bronze_events")

BOT_USERS = bot_users_sql("bronze_events")

SPAM_SESSIONS = spam_sessions_sql("bronze_events")

CLEAN_EVENTS = clean_events_sql("bronze_events")

CLEAN_EVENTS_BY_RUN = f"""
WITH delivery AS (
    SELECT *, {LOAD_NO} AS run_no FROM (SELECT * REPLACE ({to_utc_sql("loaded_at")} AS loaded_at) FROM bronze_events))
SELECT {_SILVER_COLUMNS_SQL}, run_no FROM ({" UNION ALL ".join(map(_valid_rows_in_run_sql, (1, 2, 3)))})
QUALIFY row_number() OVER (PARTITION BY {_EVENT_KEY_SQL} ORDER BY run_no, main_category, sub_category NULLS FIRST) = 1"""

REPAIR_CHANGES = f"""
WITH stored AS (SELECT {_EVENT_KEY_SQL} FROM ({CLEAN_EVENTS_BY_RUN})), correct AS (SELECT {_EVENT_KEY_SQL} FROM ({CLEAN_EVENTS}))
SELECT *, 'delete' AS change_kind FROM (FROM stored EXCEPT FROM correct)
UNION ALL SELECT *, 'insert' FROM (FROM correct EXCEPT FROM stored)"""

ROWS_PER_MONTH = f"""
WITH raw AS (
    SELECT strftime(event_time, '%Y-%m') AS month_year, count(*) AS bronze_total_rows FROM ({_CLASSIFIED_ROWS}) GROUP BY 1),
clean AS (
    SELECT strftime(event_time, '%Y-%m') AS month_year, count(*) AS silver_total_rows FROM ({CLEAN_EVENTS}) GROUP BY 1)
SELECT *, bronze_total_rows - silver_total_rows AS rows_filtered_out
FROM raw FULL JOIN clean USING (month_year) ORDER BY month_year NULLS FIRST"""

ROWS_PER_OUTCOME = f"""
WITH fate AS (
    SELECT strftime(event_time, '%Y-%m') AS month_year,
           coalesce(fault, if(row_number() OVER (PARTITION BY fault, {_EVENT_KEY_SQL}) = 1, 'kept', 'duplicate')) AS outcome
    FROM ({_CLASSIFIED_ROWS}))
SELECT month_year, outcome, count(*) AS row_count FROM fate GROUP BY ALL"""

TRAFFIC_PER_CLASS = f"""
WITH class AS (
    SELECT event_type,
           CASE WHEN is_bot AND is_spam THEN 'both' WHEN is_bot THEN 'bot' WHEN is_spam THEN 'spam'
                ELSE 'clean' END AS traffic_class,
           count(*) AS events, coalesce(sum(price) FILTER (price > 0), 0) AS amount
    FROM ({_CLASSIFIED_ROWS}) GROUP BY ALL)
SELECT event_type, traffic_class, events, events / sum(events) OVER (PARTITION BY event_type) AS share, amount
FROM class"""

KEYS_PER_THRESHOLD = """
WITH holder AS (
    SELECT 'bot' AS list_name, count(event_time) / nullif(count(DISTINCT user_session), 0) AS measure, count(*) AS n
    FROM bronze_events WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT 'spam', count(*) FILTER (event_type = 'cart'), count(*) FROM bronze_events WHERE user_session IS NOT NULL
    GROUP BY user_session HAVING count(*) FILTER (event_type IN ('view', 'purchase')) = 0),
candidate AS (
    SELECT 'bot' AS list_name, unnest([25, 50, 100, 200]) AS limit_value
    UNION ALL SELECT 'spam', unnest([10, 25, 50, 100]))
SELECT c.list_name, limit_value, count(n) AS listed_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS listed_rows,
       listed_rows / nullif(all_rows, 0) AS row_share
FROM (SELECT *, (SELECT count(*) FROM bronze_events) AS all_rows FROM candidate) AS c
LEFT JOIN holder ON holder.list_name = c.list_name AND measure > limit_value
GROUP BY c.list_name, limit_value, all_rows"""

BLACKLIST_CHANGES = f"""
WITH delivery AS (SELECT *, CAST({to_utc_sql("loaded_at")} AS DATE) AS load_date FROM bronze_events),
standing AS (
    SELECT DISTINCT 'bot' AS list_name, user_id AS listed_key, load_date, count(event_time) OVER so_far AS events,
           nullif(greatest(events / nullif(count(DISTINCT user_session) OVER so_far, 0), 100), 100) AS measure
    FROM delivery WHERE user_id IS NOT NULL WINDOW so_far AS (PARTITION BY user_id ORDER BY load_date)
    UNION ALL
    SELECT DISTINCT 'spam', user_session, load_date, count(event_time) OVER to_date,
           CASE WHEN count(*) FILTER (event_type IN ('view', 'purchase')) OVER to_date = 0
                THEN nullif(greatest(count(*) FILTER (event_type = 'cart') OVER to_date, 50), 50) END
    FROM delivery WHERE user_session IS NOT NULL WINDOW to_date AS (PARTITION BY user_session ORDER BY load_date))
SELECT list_name, listed_key, load_date, if(measure IS NULL, 'cleared', 'listed') AS change_kind, measure,
       lag(events, 1, 0) OVER by_day AS earlier_events
FROM standing WINDOW by_day AS (PARTITION BY list_name, listed_key ORDER BY load_date)
QUALIFY (measure IS NULL) <> (lag(measure) OVER by_day IS NULL)"""
