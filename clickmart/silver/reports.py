"""Reconciliation and data quality reports for the rows rejected during cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clickmart.config import BlacklistRules
from clickmart.functions.events import sum_or_zero
from clickmart.functions.money import parse_price
from clickmart.functions.times import month_label, parse_event_time, utc_date, utc_month
from clickmart.operators.joins import lookup_join, sparse_join
from clickmart.schemas import EVENT_KEY
from clickmart.silver.blacklists import (
    BOT,
    BLACKLIST_ENTRY_KEY,
    RULE_INPUT_COLUMNS,
    KEY_COLUMN_BY_BLACKLIST,
    SPAM,
    flag_blacklisted,
    build_blacklist_entries,
    violation_measure,
    aggregate_session_activity,
    explode_blacklist_keys,
)
from clickmart.silver.cleaning import rejection_conditions, typed_column_exprs
from clickmart.workspace import materialize


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare monthly Bronze and Silver row counts, ordered by month. A layer with no rows in a month has a null count.

    Rows without a parseable timestamp have a null month and do not match in the join: each layer reports
    them in a separate row, sorted first.
    """
    bronze_counts = _count_raw_rows_per_month(bronze).withColumnRenamed(
        "count", "bronze_total_rows"
    )
    silver_counts = silver.groupBy(utc_month("event_time").alias("month")).agg(
        count("*").alias("silver_total_rows")
    )
    return (
        bronze_counts.join(silver_counts, "month", "full")
        .select(
            month_label("month").alias("month_year"),
            "bronze_total_rows",
            "silver_total_rows",
            (col("bronze_total_rows") - col("silver_total_rows")).alias(
                "rows_filtered_out"
            ),
        )
        .orderBy("month_year", "silver_total_rows")
    )


def compute_blacklist_impact(bronze: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute row count, share and amount by event type and traffic class (bot, spam, both or clean)."""
    traffic_class = (
        when(col("is_bot") & col("is_spam"), "both")
        .when(col("is_bot"), "bot")
        .when(col("is_spam"), "spam")
        .otherwise("clean")
    )
    amount = greatest(parse_price(col("price")), lit(0.0))
    share = col("events") / F.sum("events").over(Window.partitionBy("event_type"))
    return (
        flag_blacklisted(bronze, blacklist)
        .groupBy("event_type", traffic_class.alias("traffic_class"))
        .agg(count("*").alias("events"), sum_or_zero(amount).alias("amount"))
        .select("event_type", "traffic_class", "events", share.alias("share"), "amount")
    )


def sweep_blacklist_thresholds(
    bronze: DataFrame,
    bot_thresholds: Sequence[int] = (25, 50, 100, 200),
    spam_thresholds: Sequence[int] = (10, 25, 50, 100),
) -> DataFrame:
    """Count the keys and raw rows that would be blacklisted at each candidate threshold.

    The blacklists are built once at the lowest thresholds; each higher threshold selects a subset of those entries.
    """
    thresholds = {BOT: bot_thresholds, SPAM: spam_thresholds}
    blacklist = materialize(
        build_blacklist_entries(
            bronze, BlacklistRules(min(bot_thresholds), min(spam_thresholds))
        )
    )

    def build_threshold_metrics(list_name: str, threshold: int) -> Column:
        is_blacklisted = col("measure") > threshold
        return struct(
            lit(list_name).alias("list_name"),
            lit(threshold).alias("limit_value"),
            count_if(is_blacklisted).alias("listed_keys"),
            sum_or_zero(when(is_blacklisted, col("count"))).alias("listed_rows"),
        )

    def sweep_thresholds(list_name: str) -> DataFrame:
        lookups = {"listed_key": blacklist.filter(col("list_name") == list_name)}
        return (
            sparse_join(
                bronze.select(
                    col(KEY_COLUMN_BY_BLACKLIST[list_name]).alias("listed_key")
                ),
                lookups,
            )
            .groupBy("listed_key", "measure")
            .count()
            .agg(
                array(
                    *(
                        build_threshold_metrics(list_name, threshold)
                        for threshold in thresholds[list_name]
                    )
                ).alias("rows")
            )
            .select(inline("rows"))
        )

    share = try_divide("listed_rows", bronze.agg(count("*")).scalar())
    return (
        sweep_thresholds(BOT)
        .union(sweep_thresholds(SPAM))
        .withColumn("row_share", share)
    )


def compute_blacklist_changes(
    bronze: DataFrame, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Return the load dates on which each key was "listed" or "cleared", based on all rows loaded through that date.

    ``earlier_events`` counts the key's events loaded before that date, which an incremental load has already processed.
    The windows run on daily aggregates, so their size is bounded by the number of days even for hot keys.
    """
    is_first_day = col("load_date") == F.min("load_date").over(
        Window.partitionBy("user_id", "user_session")
    )
    daily_activity = aggregate_session_activity(
        bronze.withColumn("load_date", utc_date("loaded_at")), "load_date"
    ).withColumn("sessions", (is_first_day & isnotnull("user_session")).cast("bigint"))
    key_window = Window.partitionBy(*BLACKLIST_ENTRY_KEY).orderBy("load_date")
    is_blacklisted = isnotnull("measure")
    return (
        explode_blacklist_keys(daily_activity)
        .groupBy(*BLACKLIST_ENTRY_KEY, "load_date")
        .agg(*(F.sum(name).alias(name) for name in RULE_INPUT_COLUMNS))
        .withColumns(
            {name: F.sum(name).over(key_window) for name in RULE_INPUT_COLUMNS}
        )
        .withColumn("measure", violation_measure(rules))
        .withColumn("earlier_events", lag("events", 1, 0).over(key_window))
        .withColumn("was_listed", lag(is_blacklisted, 1, False).over(key_window))
        .filter(is_blacklisted != col("was_listed"))
        .withColumn("change_kind", when(is_blacklisted, "listed").otherwise("cleared"))
        .select(
            *BLACKLIST_ENTRY_KEY,
            "load_date",
            "change_kind",
            "measure",
            "earlier_events",
        )
    )


def classify_raw_rows(bronze: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Tag each raw row with its first failed rule as ``outcome``, or, if valid, a ``fingerprint`` of its event key."""
    typed_columns = typed_column_exprs()
    conditions = {
        "bot_user": col("is_bot"),
        "spam_session": col("is_spam"),
        **rejection_conditions(parse_price(col("price"))),
    }
    outcome = coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )
    fingerprint = when(
        isnull("outcome"), xxhash64(*(typed_columns[name] for name in EVENT_KEY))
    )
    classified_rows = flag_blacklisted(bronze, blacklist).select(
        *bronze.columns, outcome.alias("outcome")
    )
    return classified_rows.withColumn("fingerprint", fingerprint)


def find_rejected_rows(classified_rows: DataFrame) -> DataFrame:
    """Return the raw rows that do not reach Silver, unchanged and with their ``outcome``.

    Expects materialized ``classify_raw_rows`` output. Fingerprints are counted first, so only rows that share
    a fingerprint are compared on the full event key.
    """
    valid_rows = classified_rows.dropna(subset=["fingerprint"]).drop("outcome")
    duplicate_fingerprints = materialize(
        valid_rows.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    duplicates = _find_dropped_duplicates(
        lookup_join(
            valid_rows, duplicate_fingerprints, "fingerprint", "left_semi"
        ).drop("fingerprint")
    )
    invalid_rows = classified_rows.dropna(subset=["outcome"]).drop("fingerprint")
    return invalid_rows.unionByName(duplicates.withColumn("outcome", lit("duplicate")))


def count_outcomes(bronze: DataFrame, rejected_rows: DataFrame) -> DataFrame:
    """Count raw rows by month and outcome, given materialized ``find_rejected_rows`` output. Other rows are "kept"."""
    month = utc_month(parse_event_time(col("event_time"))).alias("month")
    rejected_counts = rejected_rows.groupBy(month, "outcome").count()
    kept_counts = (
        _count_raw_rows_per_month(bronze)
        .union(rejected_counts.select("month", -col("count")))
        .withColumn("outcome", lit("kept"))
    )
    return (
        rejected_counts.unionByName(kept_counts)
        .groupBy(month_label("month").alias("month_year"), "outcome")
        .agg(F.sum("count").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def _count_raw_rows_per_month(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(
        utc_month(parse_event_time(col("event_time"))).alias("month")
    ).count()


def _find_dropped_duplicates(valid_rows: DataFrame) -> DataFrame:
    """Return all duplicates of each event except the row that Silver keeps.

    Rows are ranked in two stages to avoid skew: first within their input partition (the ``heat`` column), then
    globally among each partition's top row, whose ``heat`` is set to null. A heavily duplicated event therefore
    sends only one row per partition to the global ranking.
    """
    typed_columns = typed_column_exprs()
    key_columns = {f"key_{name}": typed_columns[name] for name in EVENT_KEY}
    category = struct(typed_columns["main_category"], typed_columns["sub_category"])
    keyed_rows = valid_rows.withColumns(
        {**key_columns, "category": category, "heat": spark_partition_id()}
    )
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns, "heat").orderBy(
            "category", *valid_rows.columns
        )
    )
    locally_ranked = keyed_rows.withColumn("place", row_number).withColumn(
        "heat", when(col("place") > 1, col("heat"))
    )
    is_duplicate = col("heat").isNotNull() | (col("place") > 1)
    return (
        locally_ranked.withColumn("place", row_number)
        .filter(is_duplicate)
        .select(*valid_rows.columns)
    )
