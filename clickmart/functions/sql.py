"""DuckDB SQL fragments for parsing raw text, shared by the reference queries used in tests."""


def parse_time_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a UTC timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(left({expr}, 19) AS TIMESTAMP) END"


def parse_price_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite 32-bit float, yielding null if it is invalid."""
    is_numeric = (
        rf"regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(TRY_CAST({expr} AS FLOAT)) THEN TRY_CAST({expr} AS FLOAT) END"


def to_utc_sql(expr: str) -> str:
    """Return SQL that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


# CTEs for typed events with UTC timestamps ("event"), purchases ("sale") and the latest event date ("latest").
TYPED_EVENTS_CTE = f"""
event AS (
    SELECT * REPLACE ({to_utc_sql("event_time")} AS event_time, {to_utc_sql("loaded_at")} AS loaded_at),
           CAST({to_utc_sql("event_time")} AS DATE) AS date_key,
           strftime({to_utc_sql("event_time")}, '%Y-%m') AS month_year,
           CAST(round(CAST(price AS DOUBLE) * 100) AS BIGINT) AS cents
    FROM typed_events),
sale AS (SELECT * FROM event WHERE event_type = 'purchase'),
latest AS (SELECT max(date_key) AS calc_date FROM event)"""

FUNNEL_TOTALS = """
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases"""

LOAD_NO = "CASE WHEN loaded_at < DATE '2024-01-01' THEN 1 WHEN loaded_at < DATE '2024-02-01' THEN 2 ELSE 3 END"
