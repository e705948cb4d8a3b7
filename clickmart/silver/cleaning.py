"""Row-level rules that transform raw events into Silver events, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from clickmart.functions.events import split_category_code, normal_brand
from clickmart.functions.money import parse_price
from clickmart.functions.times import parse_event_time
from clickmart.schemas import EVENT_KEY, SILVER_COLUMNS
from clickmart.silver.blacklists import exclude_blacklisted
from clickmart.sources.streams import first_seen


def typed_column_exprs() -> dict[str, Column]:
    """Map each Silver column to an expression over the raw columns. Unparseable values become null."""
    main_category, sub_category = split_category_code(col("category_code"))
    derived = {
        "event_time": parse_event_time(col("event_time")),
        "main_category": main_category,
        "sub_category": sub_category,
        "brand": normal_brand(col("brand")),
        "price": parse_price(col("price")),
    }
    return {name: derived.get(name, col(name)).alias(name) for name in SILVER_COLUMNS}


def rejection_conditions(price: Column) -> dict[str, Column]:
    """Map rejection reasons to conditions, in order of precedence. Unparseable timestamps are not rejected."""
    return {
        "null_user": col("user_id").isNull(),
        "null_product": col("product_id").isNull(),
        "bad_price": price.isNull(),
        "nonpositive_price": price <= 0,
    }


def select_valid_events(raw: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the rows that match no ``rejection_conditions``, in the Silver schema plus ``extra_columns``."""
    valid_rows = raw.dropna(subset=["user_id", "product_id"]).filter(
        parse_price(col("price")) > 0
    )
    # The filter has already validated the price format, so a cast is enough.
    columns = typed_column_exprs() | {
        "price": col("price").try_cast("float").alias("price")
    }
    return valid_rows.select(*columns.values(), *extra_columns)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on the event key, treating nulls as equal.

    Duplicates may differ in category. The smallest is kept, so the result does not depend on row order. A stream
    chooses within the first micro-batch that contains the key, and keeps every key in state indefinitely.
    """
    min_category = F.min(struct("main_category", "sub_category")).alias("category")
    deduplicated = (
        first_seen(events, EVENT_KEY, min_category)
        if events.isStreaming
        else events.groupBy(*EVENT_KEY).agg(min_category)
    )
    return deduplicated.select(*EVENT_KEY, "category.*").select(*SILVER_COLUMNS)


def clean_events(
    raw: DataFrame, blacklist: DataFrame, skew_profile: DataFrame | None = None
) -> DataFrame:
    """Build Silver events from raw rows: apply the materialized ``blacklist``, validate and deduplicate.

    The blacklist is applied first, so blacklisted rows stay out of the deduplication state and can be redelivered.
    """
    return deduplicate_events(
        select_valid_events(exclude_blacklisted(raw, blacklist, skew_profile))
    )


def rank_categories(raw: DataFrame) -> DataFrame:
    """Return each category code with its main category, subcategory and a ``category_rank`` in the same sort order.

    Materialize the result before use.
    """
    main_category, sub_category = split_category_code(col("category_code"))
    return (
        raw.select(_category_join_key())
        .distinct()
        .withColumns({"main_category": main_category, "sub_category": sub_category})
        .orderBy("main_category", "sub_category", "category_code")
        .withColumn("category_rank", monotonically_increasing_id())
    )


def clean_events_by_rank(
    raw: DataFrame, blacklist: DataFrame, categories: DataFrame
) -> DataFrame:
    """Clean a batch like ``clean_events``, given materialized ``rank_categories`` output small enough to broadcast.

    A ``min`` over strings makes Spark sort all events on both sides of the shuffle. A numeric rank avoids the sort.
    """
    ranks = categories.select("category_code", "category_rank")
    category_levels = categories.drop("category_code")
    return (
        select_valid_events(exclude_blacklisted(raw, blacklist), _category_join_key())
        .join(broadcast(ranks), "category_code")
        .groupBy(*EVENT_KEY)
        .agg(F.min("category_rank").alias("category_rank"))
        .join(broadcast(category_levels), "category_rank")
        .select(*SILVER_COLUMNS)
    )


def _category_join_key() -> Column:
    """Return the raw category code as a join key, treating null and "" as the same category."""
    return coalesce("category_code", lit("")).alias("category_code")
