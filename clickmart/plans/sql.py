"""DuckDB reference SQL for the scheduled entry points, used as expected results in tests."""

from clickmart.functions.sql import parse_time_sql, to_utc_sql
from clickmart.gold.sql import CONTROL_TOTALS, user_funnel_sql, buyer_segments_sql
from clickmart.ingest.sql import DRAINED_EVENTS, EXPORTS_CTE, LOADED_INBOX_EVENTS
from clickmart.silver.sql import clean_events_sql


def typed_events_cte(raw_table: str) -> str:
    """Build the ``typed_events`` CTE of Silver events from ``raw_table``, used by the star schema queries."""
    return f"typed_events AS MATERIALIZED (SELECT *, event_time AS loaded_at FROM ({clean_events_sql(raw_table)}))"


INBOX_EVENTS_PER_DAY = f"""
WITH {EXPORTS_CTE}
SELECT CAST({parse_time_sql("event_time")} AS DATE) AS event_date, event_type,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM csv_event GROUP BY ALL"""

SEGMENTS_FROM_TOPIC = f"""
WITH bronze AS ({DRAINED_EVENTS}),
silver AS (SELECT *, CAST(event_time AS DATE) AS date_key FROM ({clean_events_sql("bronze")}))
{buyer_segments_sql("silver")}"""

DAILY_SALES_FROM_BRONZE = f"""
SELECT CAST(event_time AS DATE) AS date_key, brand, main_category, sum(price) AS total_gmv,
       count(DISTINCT user_session) AS total_orders
FROM ({clean_events_sql("bronze_events")}) WHERE event_type = 'purchase' GROUP BY ALL"""

FUNNEL_FROM_EXPORTS = f"""
WITH {EXPORTS_CTE},
silver AS (SELECT *, CAST(event_time AS DATE) AS date_key FROM ({clean_events_sql("csv_event")}))
{user_funnel_sql("silver")}"""

CATALOG_TOTALS = f"""
WITH bronze AS MATERIALIZED ({LOADED_INBOX_EVENTS}), {typed_events_cte("bronze")}
SELECT 'gold' AS layer, * FROM ({CONTROL_TOTALS}) WHERE table_name <> 'fact_daily_performance'
UNION ALL SELECT 'bronze', 'events_bronze', count(*), NULL FROM bronze
UNION ALL SELECT 'silver', 'events_silver', count(*), coalesce(sum(price), 0) FROM typed_events
UNION ALL
SELECT 'gold', 'fact_daily_performance', count(DISTINCT (CAST(event_time AS DATE), brand)), coalesce(sum(price), 0)
FROM typed_events WHERE event_type = 'purchase'"""

ERASURE_LOG = f"""
WITH {typed_events_cte("bronze_events")},
seen AS (
    SELECT user_id, CAST(max({to_utc_sql("loaded_at")}) AS DATE) AS last_seen, count(*) AS bronze_rows
    FROM bronze_events GROUP BY user_id)
SELECT user_id, last_seen, bronze_rows, count(price) AS silver_rows,
       count(DISTINCT (CAST(event_time AS DATE), product_id)) FILTER (price IS NOT NULL) AS funnel_rows,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS gmv_removed
FROM seen LEFT JOIN typed_events USING (user_id)
WHERE user_id IS NOT NULL AND (SELECT max(last_seen) FROM seen) - last_seen > 90 GROUP BY ALL"""
