"""Compare every query expressible in SQL with its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from clickmart.analytics import queries as analytics
from clickmart.analytics import sql as analytics_sql
from clickmart.bronze import queries as bronze
from clickmart.bronze import sql as bronze_sql
from clickmart.gold import queries as gold
from clickmart.gold import sql as gold_sql
from clickmart.ingest import queries as ingest
from clickmart.ingest import sql as ingest_sql
from clickmart.measures import queries as measures
from clickmart.measures import sql as measures_sql
from clickmart.plans import queries as plans
from clickmart.plans import sql as plans_sql
from clickmart.silver import queries as silver
from clickmart.silver import sql as silver_sql
from clickmart.streaming import queries as streaming
from clickmart.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql

STATEMENTS = {
    ingest.csv_to_topic: ingest_sql.PUBLISHED_MESSAGES,
    ingest.csv_resumable_load: ingest_sql.LOADED_EXPORT_FILES,
    ingest.topic_to_inbox: ingest_sql.DRAINED_EVENTS,
    ingest.inbox_to_bronze: ingest_sql.LOADED_INBOX_EVENTS,
    ingest.csv_rejects: ingest_sql.MALFORMED_LINES,
    ingest.topic_dead_letters: ingest_sql.DEAD_LETTERS,
    ingest.inbox_schema_drift: ingest_sql.JSON_FIELD_TYPES,
    ingest.delivery_audit: ingest_sql.DELIVERY_GAPS,
    ingest.topic_order_audit: ingest_sql.OUT_OF_ORDER_RECORDS,
    ingest.topic_partition_balance: ingest_sql.PARTITION_SKEW,
    silver.bot_users: silver_sql.BOT_USERS,
    silver.spam_sessions: silver_sql.SPAM_SESSIONS,
    silver.blacklist_impact: silver_sql.TRAFFIC_PER_CLASS,
    silver.blacklist_limit_sweep: silver_sql.KEYS_PER_THRESHOLD,
    silver.blacklist_changes: silver_sql.BLACKLIST_CHANGES,
    silver.silver_rebuild: silver_sql.CLEAN_EVENTS,
    silver.silver_stream: silver_sql.CLEAN_EVENTS,
    silver.silver_incremental_runs: silver_sql.CLEAN_EVENTS_BY_RUN,
    silver.silver_continuous_load: silver_sql.CLEAN_EVENTS_BY_RUN,
    silver.silver_blacklist_repair: silver_sql.REPAIR_CHANGES,
    silver.monthly_reconciliation: silver_sql.ROWS_PER_MONTH,
    silver.silver_drop_reasons: silver_sql.ROWS_PER_OUTCOME,
    gold.gold_star_build: gold_sql.CONTROL_TOTALS,
    gold.dim_product: gold_sql.CURRENT_PRODUCTS,
    gold.dim_user: gold_sql.USERS,
    gold.dim_date: gold_sql.DATES,
    gold.fact_daily_performance: gold_sql.DAILY_SALES,
    gold.fact_user_funnel: gold_sql.USER_FUNNEL,
    gold.fact_rfm_segmentation: gold_sql.BUYER_SEGMENTS,
    gold.product_history: gold_sql.PRODUCT_VERSIONS,
    gold.product_attribute_conflicts: gold_sql.CONFLICTING_VARIANTS,
    gold.dim_product_upsert: gold_sql.MERGED_PRODUCTS,
    gold.dim_user_upsert: gold_sql.MERGED_USERS,
    gold.daily_performance_late_merge: gold_sql.RESTATED_DAILY_SALES,
    gold.rfm_segmentation_upsert: gold_sql.BUYER_SEGMENTS,
    gold.gold_star_refresh: gold_sql.CONTROL_TOTALS,
    measures.aov_by_brand: measures_sql.AOV_PER_BRAND,
    measures.aov_drilldown: measures_sql.AOV_DRILLDOWN,
    measures.aov_exact_cube: measures_sql.EXACT_AOV_CUBE,
    measures.free_shipping_thresholds: measures_sql.SHIPPING_THRESHOLDS,
    measures.checkout_by_cart_value: measures_sql.CHECKOUT_PER_CART_VALUE,
    measures.funnel_rates: measures_sql.MONTHLY_FUNNEL_RATES,
    measures.funnel_by_weekday_brand: measures_sql.FUNNEL_PER_WEEKDAY_AND_BRAND,
    measures.segment_conversion: measures_sql.CONVERSION_PER_SEGMENT,
    measures.segment_brand_mix: measures_sql.BRANDS_PER_SEGMENT,
    measures.wholesale_leads: measures_sql.RANKED_VIPS,
    measures.rfm_segment_migration: measures_sql.SEGMENT_TRANSITIONS,
    bronze.bronze_column_profile: bronze_sql.COLUMN_PROFILE,
    bronze.recoverable_categories: bronze_sql.LIKELY_CATEGORY_CODES,
    bronze.duplicate_deliveries: bronze_sql.DUPLICATE_EVENTS,
    bronze.arrival_lateness: bronze_sql.INGESTION_LAG_PER_DAY,
    bronze.load_volume_alerts: bronze_sql.VOLUME_PER_LOAD_DATE,
    bronze.burst_sessions: bronze_sql.SESSION_BURSTS,
    bronze.linked_accounts: bronze_sql.ACCOUNT_RINGS,
    analytics.rfm_quintile_scores: analytics_sql.RFM_SCORES,
    analytics.cohort_retention: analytics_sql.WEEKLY_COHORTS,
    analytics.buyer_return_curve: analytics_sql.REPEAT_PURCHASE_CURVE,
    analytics.new_vs_returning_sales: analytics_sql.SALES_BY_BUYER_TYPE,
    analytics.rolling_active_users: analytics_sql.ACTIVE_USERS,
    analytics.repurchase_intervals: analytics_sql.REPURCHASE_INTERVALS,
    analytics.top_products_by_category: analytics_sql.MONTHLY_BESTSELLERS,
    analytics.brand_sales_trend: analytics_sql.BRAND_TREND,
    analytics.product_abc_classes: analytics_sql.ABC_CLASSES,
    analytics.price_change_response: analytics_sql.PRICE_CHANGE_IMPACT,
    analytics.sales_change_drivers: analytics_sql.SALES_DRIVERS,
    analytics.wholesale_lookalikes: analytics_sql.NEAREST_VIPS,
    analytics.session_summary: analytics_sql.SESSION_SUMMARIES,
    analytics.ordered_session_funnel: analytics_sql.STRICT_FUNNEL,
    analytics.cart_abandonment: analytics_sql.CART_OUTCOMES,
    analytics.cart_purchase_delay: analytics_sql.CART_TO_PURCHASE_CURVE,
    analytics.purchase_view_attribution: analytics_sql.VIEWS_BEFORE_PURCHASE,
    analytics.event_transitions: analytics_sql.EVENT_TRANSITIONS,
    analytics.product_browse_rank: analytics_sql.PRODUCT_PAGERANK,
    analytics.purchase_reach_probability: analytics_sql.PURCHASE_PROBABILITY,
    analytics.bought_together: analytics_sql.CO_PURCHASED_PRODUCTS,
    analytics.frequent_baskets: analytics_sql.FREQUENT_ITEMSETS,
    streaming.stream_bounded_dedup: streaming_sql.ON_TIME_EVENTS,
    streaming.stream_blacklist_watch: streaming_sql.BLACKLIST_ENTRIES,
    streaming.stream_hourly_sales: streaming_sql.HOURLY_SALES,
    streaming.stream_trending_products: streaming_sql.TRENDING_PRODUCTS,
    streaming.stream_funnel_upsert: gold_sql.USER_FUNNEL,
    streaming.stream_cart_conversion: streaming_sql.CART_CONVERSIONS,
    streaming.stream_user_visits: streaming_sql.USER_VISITS,
    plans.scheduled_ingest_cycle: plans_sql.INBOX_EVENTS_PER_DAY,
    plans.exports_to_gold: plans_sql.FUNNEL_FROM_EXPORTS,
    plans.topic_to_gold: plans_sql.SEGMENTS_FROM_TOPIC,
    plans.bronze_to_gold: plans_sql.DAILY_SALES_FROM_BRONZE,
    plans.inbox_to_catalog: plans_sql.CATALOG_TOTALS,
    plans.inactive_user_erasure: plans_sql.ERASURE_LOG,
}
ARCHIVES = ("sample", "awkward", "empty")


@pytest.fixture(scope="module")
def comparisons(
    request, spark: SparkSession, awkward, empty
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since job scheduling overhead dominates on small datasets."""
    data_dirs = {"awkward": awkward, "empty": empty}
    if data_root := os.environ.get("TEST_DATA_DIR"):
        data_dirs["sample"] = f"{data_root}/sf0.01"

    def compare(query, archive: str) -> None:
        assert_matches_sql(
            query(spark.newSession(), data_dirs[archive]),
            STATEMENTS[query],
            data_dirs[archive],
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected = [case for case in selected if case["archive"] in data_dirs]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["archive"]): pool.submit(compare, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ARCHIVES)
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(comparisons, query, archive):
    if (query, archive) not in comparisons:
        pytest.skip("TEST_DATA_DIR is not set")
    comparisons[query, archive].result()
