"""DuckDB reference queries used to test the analytics results, written for readability over performance."""

from clickmart.functions.sql import FUNNEL_TOTALS, TYPED_EVENTS_CTE
from clickmart.gold.sql import buyer_segments_sql

# Defines the "step" CTE: events with a valid timestamp, a session and a known funnel stage.
_STEPS_CTE = f"""{TYPED_EVENTS_CTE},
step AS (
    SELECT *, list_position(['view', 'cart', 'remove_from_cart', 'purchase'], event_type) AS stage
    FROM event WHERE event_time IS NOT NULL AND user_session <> '' AND stage IS NOT NULL)"""

_BASKETS_CTE = f"""{TYPED_EVENTS_CTE},
item AS (SELECT DISTINCT user_session, product_id FROM sale WHERE user_session <> ''),
all_baskets AS (SELECT count(DISTINCT user_session) AS n FROM item)"""


def _quintile_sql(order_by: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER () AS INTEGER)"


RFM_SCORES = f"""
WITH {TYPED_EVENTS_CTE},
buyer AS (
    SELECT user_id, CAST((FROM latest) - max(date_key) AS INTEGER) AS recency,
           count(DISTINCT user_session) AS frequency,
           CAST(sum(cents) AS BIGINT) AS monetary_cents
    FROM sale WHERE event_time IS NOT NULL GROUP BY user_id)
SELECT *, {_quintile_sql("recency DESC")} AS r_score, {_quintile_sql("frequency")} AS f_score,
       {_quintile_sql("monetary_cents")} AS m_score
FROM buyer"""

WEEKLY_COHORTS = f"""
WITH {TYPED_EVENTS_CTE},
weekly AS (
    SELECT user_id, price, CAST(date_trunc('week', date_key) AS DATE) AS week_start,
           min(week_start) OVER (PARTITION BY user_id) AS cohort_week
    FROM sale WHERE event_time IS NOT NULL),
cohort AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weekly GROUP BY cohort_week)
SELECT cohort_week, CAST((week_start - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS buyers, buyers / cohort_size AS retention, sum(price) AS gmv
FROM weekly JOIN cohort USING (cohort_week) GROUP BY 1, 2, 3"""

REPEAT_PURCHASE_CURVE = f"""
WITH {TYPED_EVENTS_CTE},
buyer AS (SELECT list(DISTINCT date_key ORDER BY date_key) AS dates FROM sale WHERE date_key NOTNULL GROUP BY user_id),
pause AS (
    SELECT CAST(coalesce(dates[2], (FROM latest)) - dates[1] AS INTEGER) AS days, len(dates) > 1 AS is_over FROM buyer),
step AS (
    SELECT d.days, count(*) AS waiting, count(*) FILTER (is_over AND pause.days = d.days) AS returned
    FROM (SELECT DISTINCT days FROM pause) AS d JOIN pause ON pause.days >= d.days GROUP BY d.days)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS returned_share FROM step"""

SALES_BY_BUYER_TYPE = f"""
WITH {TYPED_EVENTS_CTE},
marked AS (
    SELECT *, if(date_key = min(date_key) OVER (PARTITION BY user_id), 'new', 'returning') AS buyer_kind
    FROM sale WHERE event_time IS NOT NULL)
SELECT date_key, buyer_kind, count(DISTINCT user_id) AS buyers, count(DISTINCT user_session) AS order_count,
       sum(price) AS gmv, gmv / nullif(order_count, 0) AS aov
FROM marked GROUP BY 1, 2"""

ACTIVE_USERS = f"""
WITH {TYPED_EVENTS_CTE},
active AS (SELECT DISTINCT user_id, date_key AS active_on, event_type = 'purchase' AS bought FROM event)
SELECT date_key, count(DISTINCT user_id) FILTER (active_on = date_key) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > date_key - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (bought) AS buyers_30d, users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT date_key FROM event) JOIN active ON active_on BETWEEN date_key - 29 AND date_key
GROUP BY date_key"""

REPURCHASE_INTERVALS = f"""
WITH {TYPED_EVENTS_CTE},
restock AS (
    SELECT *, date_key - lag(date_key) OVER (PARTITION BY product_id, user_id ORDER BY date_key) AS gap
    FROM (SELECT DISTINCT product_id, user_id, date_key FROM sale WHERE event_time IS NOT NULL))
SELECT product_id, count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) FILTER (gap > 0) AS repeat_buyers,
       count(gap) AS gap_count, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days
FROM restock GROUP BY product_id"""

MONTHLY_BESTSELLERS = f"""
WITH {TYPED_EVENTS_CTE}
SELECT month_year, main_category,
       CAST(row_number() OVER (PARTITION BY month_year, main_category ORDER BY sum(cents) DESC, product_id) AS INTEGER)
           AS sales_rank,
       product_id, CAST(sum(cents) AS BIGINT) AS gmv_cents, count(*) AS units, count(DISTINCT user_id) AS buyers
FROM sale WHERE event_time IS NOT NULL GROUP BY month_year, main_category, product_id QUALIFY sales_rank <= 10"""

BRAND_TREND = f"""
WITH {TYPED_EVENTS_CTE},
sold AS (SELECT brand, date_key AS sold_on, sum(cents) AS cents FROM sale WHERE event_time IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT brand,
           CAST(unnest(generate_series(min(sold_on), (SELECT max(sold_on) FROM sold), INTERVAL 1 DAY)) AS DATE)
           AS date_key
    FROM sold GROUP BY brand)
SELECT brand, date_key, CAST(sum(if(sold_on = date_key, cents, 0)) AS BIGINT) AS gmv_cents,
       CAST(sum(if(date_key - sold_on < 7, cents, 0)) AS BIGINT) AS week_cents,
       CAST(sum(if(sold_on >= date_trunc('month', date_key), cents, 0)) AS BIGINT) AS month_to_date_cents,
       week_cents / nullif(sum(if(date_key - sold_on BETWEEN 7 AND 13, cents, 0)), 0) AS week_ratio
FROM calendar JOIN sold USING (brand) WHERE sold_on <= date_key GROUP BY brand, date_key"""

ABC_CLASSES = f"""
WITH {TYPED_EVENTS_CTE},
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(gmv_cents) OVER best_first AS so_far,
           sum(gmv_cents) OVER () AS total
    FROM (SELECT product_id, CAST(sum(cents) AS BIGINT) AS gmv_cents FROM sale GROUP BY product_id)
    WINDOW best_first AS (ORDER BY gmv_cents DESC, product_id))
SELECT product_id, gmv_cents, sales_rank, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN 100 * (so_far - gmv_cents) < 80 * total THEN 'A'
            WHEN 100 * (so_far - gmv_cents) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

PRICE_CHANGE_IMPACT = f"""
WITH {TYPED_EVENTS_CTE},
placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY product_id ORDER BY event_time, price)
              - dense_rank() OVER (PARTITION BY product_id, price ORDER BY event_time) AS period
    FROM event WHERE event_time IS NOT NULL),
held AS (
    SELECT product_id, min(event_time) AS changed_at, price, {FUNNEL_TOTALS}
    FROM placed GROUP BY product_id, price, period)
SELECT product_id, changed_at, lag(price) OVER periods AS price_before, lag(views) OVER periods AS views_before,
       lag(purchases) OVER periods AS purchases_before, price AS price_after, views AS views_after,
       purchases AS purchases_after,
       purchases / nullif(views, 0) - purchases_before / nullif(views_before, 0) AS conversion_change
FROM held WINDOW periods AS (PARTITION BY product_id ORDER BY changed_at, price) QUALIFY price_before IS NOT NULL"""

SALES_DRIVERS = f"""
WITH {TYPED_EVENTS_CTE},
side AS (
    SELECT date_trunc('month', date_key) + to_months(shift) AS month, brand, product_id, shift = 1 AS is_earlier, cents
    FROM sale, (VALUES (0), (1)) AS shifts(shift)),
product AS (
    SELECT strftime(month, '%Y-%m') AS month_year, brand,
           count(*) FILTER (NOT is_earlier) AS units, coalesce(sum(cents) FILTER (NOT is_earlier), 0) AS sales,
           count(*) FILTER (is_earlier) AS old_units, coalesce(sum(cents) FILTER (is_earlier), 0) AS old_sales,
           CASE WHEN units > 0 AND old_units > 0 THEN round((units - old_units) * old_sales / old_units) END AS volume
    FROM side GROUP BY month, brand, product_id)
SELECT month_year, brand, CAST(sum(sales) AS BIGINT) AS gmv_cents, CAST(sum(old_sales) AS BIGINT) AS previous_cents,
       CAST(sum(if(old_units = 0, sales, 0)) AS BIGINT) AS new_cents,
       CAST(sum(if(units = 0, old_sales, 0)) AS BIGINT) AS lost_cents,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume_cents,
       CAST(coalesce(sum(sales - old_sales - volume), 0) AS BIGINT) AS price_cents
FROM product
WHERE month_year > (SELECT min(month_year) FROM sale) AND month_year <= (SELECT max(month_year) FROM sale)
GROUP BY ALL"""

NEAREST_VIPS = f"""
WITH {TYPED_EVENTS_CTE},
vip AS (SELECT user_id FROM ({buyer_segments_sql("event")}) WHERE customer_segment = 'VIP'),
taken AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size, user_id IN (FROM vip) AS is_vip
    FROM (SELECT DISTINCT user_id, product_id FROM event WHERE event_type IN ('cart', 'purchase'))),
pair AS (
    SELECT p.user_id, v.user_id AS vip_id, count(*) AS shared_products,
           count(*) / (p.size + v.size - count(*)) AS similarity
    FROM taken AS p JOIN taken AS v USING (product_id)
    WHERE v.is_vip AND NOT p.is_vip GROUP BY p.user_id, v.user_id, p.size, v.size)
SELECT *, count(*) OVER (PARTITION BY user_id) AS matching_vips
FROM pair WHERE shared_products >= 3 AND similarity >= 0.1
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, vip_id) = 1"""

SESSION_SUMMARIES = f"""
WITH {TYPED_EVENTS_CTE}
SELECT user_session, min(event_time) AS started_at, max(event_time) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
       count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'remove_from_cart') AS removals,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS gmv
FROM event WHERE user_session <> '' GROUP BY user_session"""


def _first_step_sql(event_type: str, start_time_col: str) -> str:
    return f"""(
        SELECT min(event_time) FROM step AS s
        WHERE (s.user_session, s.product_id) = (j.user_session, j.product_id)
          AND event_type = '{event_type}' AND event_time >= j.{start_time_col})"""


STRICT_FUNNEL = f"""
WITH {_STEPS_CTE},
viewed AS (
    SELECT user_session, product_id, min(event_time) AS viewed_at FROM step WHERE event_type = 'view' GROUP BY ALL),
carted AS (SELECT *, {_first_step_sql("cart", "viewed_at")} AS carted_at FROM viewed AS j),
bought AS (SELECT *, {_first_step_sql("purchase", "carted_at")} AS purchased_at FROM carted AS j)
SELECT CAST(viewed_at AS DATE) AS date_key, count(*) AS viewed, count(carted_at) AS carted,
       count(purchased_at) AS purchased, avg(epoch(carted_at - viewed_at)) AS mean_seconds_to_cart,
       avg(epoch(purchased_at - carted_at)) AS mean_seconds_to_purchase
FROM bought GROUP BY 1"""

CART_OUTCOMES = f"""
WITH {_STEPS_CTE},
item AS (
    SELECT user_session, product_id, min(event_time) AS first_cart, max(event_time) AS last_cart, max(price) AS worth
    FROM step WHERE event_type = 'cart' GROUP BY ALL),
fate AS (
    SELECT product_id, worth, bool_or(event_type = 'purchase' AND event_time >= first_cart) AS is_bought,
           bool_or(event_type = 'remove_from_cart' AND event_time >= last_cart) AND NOT is_bought AS is_removed
    FROM item JOIN step USING (user_session, product_id) GROUP BY user_session, product_id, worth)
SELECT product_id, count(*) AS carted, count(*) FILTER (is_bought) AS purchased,
       count(*) FILTER (is_removed) AS removed,
       carted - purchased - removed AS abandoned, abandoned / carted AS abandonment_rate,
       coalesce(sum(worth) FILTER (NOT is_bought AND NOT is_removed), 0) AS abandoned_value
FROM fate GROUP BY product_id"""

CART_TO_PURCHASE_CURVE = f"""
WITH {TYPED_EVENTS_CTE},
cart AS (
    SELECT user_id, product_id, min(event_time) AS carted_at, min(date_key) AS carted_on
    FROM event WHERE event_type = 'cart' AND event_time IS NOT NULL GROUP BY ALL),
item AS (
    SELECT min(date_key) FILTER (event_time >= carted_at) AS bought_on,
           CAST(coalesce(bought_on, (FROM latest)) - carted_on AS INTEGER) AS days
    FROM cart LEFT JOIN sale USING (user_id, product_id) GROUP BY user_id, product_id, carted_on),
risk AS (
    SELECT days, (SELECT count(*) FROM item AS other WHERE other.days >= item.days) AS waiting,
           count(bought_on) AS bought
    FROM item GROUP BY days)
SELECT *, 1 - product(1 - bought / waiting) OVER (ORDER BY days) AS bought_share FROM risk"""

VIEWS_BEFORE_PURCHASE = f"""
WITH {TYPED_EVENTS_CTE},
bought AS (SELECT DISTINCT user_id, product_id, event_time AS purchased_at FROM sale WHERE event_time IS NOT NULL)
SELECT b.user_id, b.product_id, purchased_at, max(v.event_time) AS last_viewed_at,
       (epoch_us(purchased_at) - epoch_us(last_viewed_at)) // 1000000 AS seconds_since_view,
       count(v.event_time) AS view_count
FROM bought AS b LEFT JOIN event AS v
  ON v.event_type = 'view' AND v.user_id = b.user_id AND v.product_id = b.product_id
 AND v.event_time BETWEEN purchased_at - INTERVAL 168 HOUR AND purchased_at
GROUP BY 1, 2, 3"""

EVENT_TRANSITIONS = f"""
WITH {_STEPS_CTE},
linked AS (
    SELECT *, lag(event_type) OVER timeline AS earlier, lead(event_type) OVER timeline AS later,
           epoch(lead(event_time) OVER timeline - event_time) AS wait
    FROM step WINDOW timeline AS (PARTITION BY user_session ORDER BY event_time, stage)),
hop AS (
    SELECT event_type AS from_type, coalesce(later, 'end') AS to_type, wait FROM linked
    UNION ALL SELECT 'start', event_type, NULL FROM linked WHERE earlier IS NULL)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability, avg(wait) AS mean_seconds
FROM hop GROUP BY from_type, to_type"""

PRODUCT_PAGERANK = f"""
WITH RECURSIVE {_STEPS_CTE},
hop AS (
    SELECT product_id, lead(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS target
    FROM step WHERE event_type = 'view'),
link AS MATERIALIZED (
    SELECT product_id, target, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
    FROM hop WHERE product_id <> target GROUP BY product_id, target),
product AS MATERIALIZED (SELECT product_id, count(*) OVER () AS n FROM hop GROUP BY product_id),
ranking AS (
    SELECT 0 AS iteration, product_id, n, CAST(1 / n AS DOUBLE) AS score FROM product
    UNION ALL
    SELECT iteration + 1, product_id, n, 0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(stranded, 0) / n)
    FROM (SELECT *, sum(score) FILTER (product_id NOT IN (SELECT product_id FROM link)) OVER () AS stranded
          FROM ranking)
    LEFT JOIN (
        SELECT target AS product_id, sum(score * share) AS received FROM ranking JOIN link USING (product_id) GROUP BY 1
    ) USING (product_id)
    WHERE iteration < 20)
SELECT product_id, (SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) FROM link WHERE target = r.product_id) AS in_weight,
       score
FROM ranking AS r WHERE iteration = 20"""

PURCHASE_PROBABILITY = f"""
WITH RECURSIVE {_STEPS_CTE},
visit AS MATERIALIZED (
    SELECT product_id, event_type, lead(product_id) OVER timeline AS next_product,
           lead(event_type) OVER timeline AS next_type
    FROM step
    WINDOW timeline AS (PARTITION BY user_session ORDER BY event_time, stage, product_id ROWS UNBOUNDED PRECEDING)
    QUALIFY count(*) FILTER (event_type = 'purchase') OVER timeline = 0),
chance AS (
    SELECT 0 AS iteration, product_id, event_type, count(*) AS visits, CAST(0 AS DOUBLE) AS probability
    FROM visit GROUP BY product_id, event_type
    UNION ALL
    SELECT here.iteration + 1, visit.product_id, visit.event_type, count(*),
           avg(if(next_type = 'purchase', 1, coalesce(there.probability, 0)))
    FROM visit JOIN chance AS here USING (product_id, event_type)
    LEFT JOIN chance AS there ON (there.product_id, there.event_type) = (next_product, next_type)
    WHERE here.iteration < 10 GROUP BY 1, 2, 3)
SELECT product_id, event_type, visits, probability FROM chance WHERE iteration = 10"""

CO_PURCHASED_PRODUCTS = f"""
WITH {_BASKETS_CTE},
held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM item)
SELECT a.product_id,
       CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INTEGER)
       AS partner_rank,
       b.product_id AS partner_id, count(*) AS shared_baskets, count(*) / a.baskets AS confidence,
       count(*) / a.baskets / (b.baskets / (FROM all_baskets)) AS lift
FROM held AS a JOIN held AS b ON a.user_session = b.user_session AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets QUALIFY partner_rank <= 5"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_BASKETS_CTE},
needed AS (SELECT greatest(3, ceil(n / 1000)) FROM all_baskets),
found AS (
    SELECT user_session, [product_id] AS products FROM item
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)
    UNION ALL
    SELECT user_session, list_append(products, product_id)
    FROM found JOIN item USING (user_session) WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (FROM needed))
SELECT products, CAST(len(products) AS INTEGER) AS set_size, count(*) AS baskets,
       count(*) / (FROM all_baskets) AS support
FROM found GROUP BY products"""
