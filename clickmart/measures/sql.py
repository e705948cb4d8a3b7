"""DuckDB reference queries that give the expected results of the measures in tests."""

from clickmart.functions.sql import FUNNEL_TOTALS, TYPED_EVENTS_CTE
from clickmart.gold.sql import (
    CURRENT_PRODUCTS,
    DAILY_SALES,
    DATES,
    SEGMENT_EXPR,
    buyer_segments_sql,
)

_DASHBOARD_AOV_EXPRS = """
    sum(total_gmv) AS gmv, CAST(sum(total_orders) AS BIGINT) AS order_count, gmv / nullif(order_count, 0) AS aov"""

AOV_PER_BRAND = (
    f"SELECT brand, {_DASHBOARD_AOV_EXPRS} FROM ({DAILY_SALES}) GROUP BY brand"
)

AOV_DRILLDOWN = f"""
SELECT CAST(5 - bit_count(grouping(year, quarter, month, main_category, brand)) AS INTEGER) AS depth,
       year, quarter, month, main_category, brand, {_DASHBOARD_AOV_EXPRS}
FROM ({DAILY_SALES}) LEFT JOIN ({DATES}) USING (date_key)
GROUP BY ROLLUP (year, quarter, month, main_category, brand) HAVING count(*) > 0"""

EXACT_AOV_CUBE = f"""
WITH {TYPED_EVENTS_CTE}
SELECT month_year, main_category, brand, sum(price) AS gmv, count(DISTINCT user_session) AS order_count,
       count(DISTINCT user_id) AS buyers, gmv / nullif(order_count, 0) AS aov
FROM (SELECT * REPLACE (coalesce(month_year, 'unknown') AS month_year) FROM sale)
GROUP BY CUBE (month_year, main_category, brand) HAVING count(*) > 0"""

SHIPPING_THRESHOLDS = f"""
WITH {TYPED_EVENTS_CTE},
shipment AS (SELECT sum(cents) AS worth FROM sale WHERE user_session <> '' GROUP BY user_session),
outlook AS (
    SELECT *, 5 * worth >= 4 * threshold_cents AND worth < threshold_cents AS is_near
    FROM (SELECT unnest([1000, 1500, 2000, 2500, 3000, 4000, 5000]) AS threshold_cents) LEFT JOIN shipment ON true)
SELECT threshold_cents, count(*) FILTER (worth >= threshold_cents) AS qualifying_orders,
       qualifying_orders / nullif(count(worth), 0) AS qualifying_share, count(*) FILTER (is_near) AS near_orders,
       CAST(coalesce(sum(threshold_cents - worth) FILTER (is_near), 0) AS BIGINT) AS top_up_cents
FROM outlook GROUP BY threshold_cents"""

CHECKOUT_PER_CART_VALUE = f"""
WITH {TYPED_EVENTS_CTE},
line AS (
    SELECT user_session, {FUNNEL_TOTALS}, carts - count(*) FILTER (event_type = 'remove_from_cart') AS remaining,
           sum(cents) FILTER (event_type = 'cart') * remaining // carts AS worth
    FROM event WHERE user_session <> '' GROUP BY user_session, product_id),
cart AS (
    SELECT sum(worth) FILTER (remaining > 0) AS worth, sum(purchases) > 0 AS bought FROM line GROUP BY user_session)
SELECT list_max(list_filter([0, 1000, 1500, 2000, 2500, 3000, 4000, 5000], lambda t: t <= worth)) AS from_cents,
       count(*) AS cart_sessions, count(*) FILTER (bought) AS buying_sessions,
       buying_sessions / cart_sessions AS checkout_rate,
       CAST(coalesce(sum(worth) FILTER (NOT bought), 0) AS BIGINT) AS unbought_cents
FROM cart WHERE worth IS NOT NULL GROUP BY 1"""

MONTHLY_FUNNEL_RATES = f"""
WITH {TYPED_EVENTS_CTE}
SELECT *, carts / nullif(views, 0) AS view_to_cart, purchases / nullif(carts, 0) AS cart_to_order,
       purchases / nullif(views, 0) AS view_to_order
FROM (SELECT coalesce(month_year, 'unknown') AS month_year, {FUNNEL_TOTALS} FROM event GROUP BY 1
      UNION ALL SELECT 'all', {FUNNEL_TOTALS} FROM event)"""

FUNNEL_PER_WEEKDAY_AND_BRAND = f"""
WITH {TYPED_EVENTS_CTE}
SELECT CAST(dayofweek(date_key) + 1 AS INTEGER) AS day_of_week, product.brand,
       user_id IN (SELECT user_id FROM sale WHERE event_time IS NOT NULL) AS is_buyer, {FUNNEL_TOTALS}
FROM event JOIN ({CURRENT_PRODUCTS}) AS product USING (product_id) GROUP BY 1, 2, 3"""

CONVERSION_PER_SEGMENT = f"""
WITH {TYPED_EVENTS_CTE},
total AS (
    SELECT coalesce(customer_segment, 'Visitor') AS customer_segment, count(DISTINCT user_id) AS users, {FUNNEL_TOTALS}
    FROM event LEFT JOIN ({buyer_segments_sql("event")}) USING (user_id) GROUP BY 1)
SELECT *, purchases / nullif(views, 0) AS view_to_order, purchases / nullif(carts, 0) AS cart_to_order,
       cart_to_order / nullif(sum(purchases) OVER () / nullif(sum(carts) OVER (), 0), 0) AS lift
FROM total"""

BRANDS_PER_SEGMENT = f"""
WITH {TYPED_EVENTS_CTE},
mix AS (
    SELECT customer_segment, brand, count(DISTINCT user_id) AS buyers, sum(price) AS gmv
    FROM sale JOIN ({buyer_segments_sql("event")}) USING (user_id) GROUP BY ALL)
SELECT *, gmv / sum(gmv) OVER (PARTITION BY customer_segment) AS segment_share,
       segment_share / (sum(gmv) OVER (PARTITION BY brand) / sum(gmv) OVER ()) AS affinity
FROM mix"""

RANKED_VIPS = f"""
WITH {TYPED_EVENTS_CTE},
bought AS (SELECT user_id, brand, count(*) AS items, max(date_key) AS last_date FROM sale GROUP BY ALL),
buyer AS (
    SELECT user_id, sum(items) AS items, max(last_date) AS last_date,
           first(brand ORDER BY items DESC, brand) AS top_brand
    FROM bought GROUP BY user_id)
SELECT user_id, row_number() OVER (ORDER BY round(monetary, 2) DESC, user_id) AS lead_rank,
       last_date AS last_purchase_date, frequency AS order_count, monetary, items / frequency AS items_per_order,
       top_brand
FROM ({buyer_segments_sql("event")}) JOIN buyer USING (user_id) WHERE customer_segment = 'VIP'"""

SEGMENT_TRANSITIONS = f"""
WITH {TYPED_EVENTS_CTE},
month_end AS (SELECT max(date_key) AS calc_date FROM event GROUP BY month_year),
standing AS (
    SELECT calc_date, user_id, calc_date - max(date_key) AS recency, count(DISTINCT user_session) AS frequency,
           sum(price) AS monetary, {SEGMENT_EXPR} AS to_segment
    FROM sale JOIN month_end ON date_key <= calc_date GROUP BY calc_date, user_id),
step AS (
    SELECT *, lag(to_segment, 1, 'None') OVER (PARTITION BY user_id ORDER BY calc_date) AS from_segment FROM standing)
SELECT calc_date, from_segment, to_segment, count(*) AS users FROM step GROUP BY ALL"""
