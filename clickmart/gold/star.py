"""Build, validate and query the six star schema tables together."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from clickmart.config import SegmentRules
from clickmart.functions.events import sum_or_zero
from clickmart.gold import dimensions, facts, upserts
from clickmart.operators.joins import lookup_join
from clickmart.schemas import OPAQUE_ID_COLUMNS
from clickmart.session import (
    HIGH_CARDINALITY_AGG_SETTINGS,
    default_settings,
    run_concurrently,
)
from clickmart.sources.streams import Batch, start_foreach_batch
from clickmart.sources.tables import Lakehouse, Table, ValidationError

StarSchema = Mapping[str, DataFrame]

# Key column of each dimension. A fact table references every dimension whose key column it contains.
DIMENSION_KEYS = {
    "dim_product": "product_id",
    "dim_user": "user_id",
    "dim_date": "date_key",
}
TABLES = {
    "dim_product": upserts.product_table,
    "dim_user": upserts.user_table,
    "dim_date": upserts.date_table,
    "fact_daily_performance": upserts.daily_table,
    "fact_user_funnel": upserts.funnel_table,
    "fact_rfm_segmentation": upserts.segment_table,
}


def write_star(
    events: DataFrame,
    write_table: Callable[[str, DataFrame], DataFrame],
    rules: SegmentRules = SegmentRules(),
) -> StarSchema:
    """Build the six tables from ``events``, write each with ``write_table``, and validate their keys.

    ``write_table`` takes a table name and a DataFrame and returns the stored rows. The user and date dimensions and
    the latest date are derived from the stored funnel fact, so the events are scanned twice in full and twice more
    for purchases only.
    """

    def write_tables(**tables: DataFrame) -> dict[str, DataFrame]:
        writes = [partial(write_table, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(events.sparkSession, writes)))

    star = write_tables(
        dim_product=dimensions.products(events),
        fact_daily_performance=facts.build_daily_performance(events),
        fact_user_funnel=facts.user_funnel(events),
    )
    funnel = star["fact_user_funnel"]
    buyers = facts.buyer_totals(
        facts.buyer_orders(events), funnel.agg(F.max("date_key")).scalar()
    )
    star |= write_tables(
        dim_user=dimensions.build_users_from_funnel(funnel),
        dim_date=dimensions.build_date_dimension(funnel),
        fact_rfm_segmentation=facts.segment_buyers(buyers, rules),
    )
    validate_dimension_keys(star)
    return {name: star[name] for name in TABLES}


def build_star(
    events: DataFrame, lake: Lakehouse, rules: SegmentRules = SegmentRules()
) -> StarSchema:
    """Overwrite all six tables from the same ``events``, validate their keys, and return them by name.

    If a write fails, that table keeps its previous rows and the error propagates to the caller.
    """

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        return replace(lake.table(name), plain_columns=OPAQUE_ID_COLUMNS).overwrite(df)

    lake.claim(events.sparkSession, "gold", "rebuild")
    with default_settings(events.sparkSession, HIGH_CARDINALITY_AGG_SETTINGS):
        return write_star(events, overwrite_table, rules)


def rebuild_star(
    spark: SparkSession,
    silver: Table,
    lake: Lakehouse,
    rules: SegmentRules = SegmentRules(),
) -> StarSchema:
    """Run ``build_star`` on the ``silver`` table. Raise without writing anything if it is missing or incomplete."""
    return build_star(silver.required(spark).read(spark), lake, rules)


def refresh_star(
    load: DataFrame, load_no: int, lake: Lakehouse, rules: SegmentRules = SegmentRules()
) -> None:
    """Merge one load of new events into all six tables. The result matches ``build_star`` over all loads.

    Each table's merge is idempotent, so a failed load can simply be retried.
    """
    _init_incremental_tables(load.sparkSession, lake)
    merges = [
        partial(upserts.upsert_products, load, load_no, lake),
        partial(upserts.upsert_users, load, load_no, lake),
        partial(upserts.restate_daily_performance, load, load_no, lake),
        partial(
            upserts.merge_funnel,
            facts.to_funnel_steps(load),
            Batch("star", load_no),
            lake,
        ),
        partial(upserts.resegment_buyers, load, load_no, lake, rules),
    ]
    run_concurrently(load.sparkSession, merges)


def start_star_refresh(
    events: DataFrame,
    lake: Lakehouse,
    rules: SegmentRules = SegmentRules(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch of append-only Silver ``events`` into the star schema as one load."""

    def merge_batch(load: DataFrame, batch: Batch) -> None:
        refresh_star(load, batch.number + 1, lake, rules)

    _init_incremental_tables(events.sparkSession, lake)
    return start_foreach_batch(
        events.drop("category_id"),
        merge_batch,
        lake.checkpoint("star_refresh"),
        trigger_interval,
    )


def read_star(spark: SparkSession, lake: Lakehouse) -> StarSchema:
    """Return the six stored tables by name. Raise ``MissingTableError`` if any has never been built.

    The load-tracking columns are null unless ``refresh_star`` wrote them.
    """
    return {
        name: get_table(lake).required(spark).read(spark)
        for name, get_table in TABLES.items()
    }


def validate_dimension_keys(star: StarSchema) -> None:
    """Raise ``ValidationError`` unless every key used by any table occurs exactly once in its dimension."""
    entry_count = col("entries")

    def find_key_violations(dimension: str, key: str) -> DataFrame:
        key_dfs = (
            df.select(key, lit(name).alias("table"))
            for name, df in star.items()
            if key in df.columns
        )
        return (
            reduce(DataFrame.union, key_dfs)
            .groupBy(key)
            .agg(count_if(col("table") == dimension).alias("entries"))
            .filter(entry_count != 1)
            .select(lit(dimension).alias("dimension"), entry_count)
        )

    violations = (
        reduce(
            DataFrame.union,
            (
                find_key_violations(dimension, key)
                for dimension, key in DIMENSION_KEYS.items()
            ),
        )
        .groupBy("dimension")
        .agg(
            count_if(entry_count == 0).alias("missing"),
            count_if(entry_count > 1).alias("repeated"),
        )
        .collect()
    )
    if violations:
        messages = (
            f"{row.dimension} lacks {row.missing} keys and repeats {row.repeated}"
            for row in sorted(violations)
        )
        raise ValidationError("; ".join(messages))


def compute_control_totals(star: StarSchema) -> DataFrame:
    """Return each table's row count and a control total for reconciling it against the events."""
    total_exprs = {
        "dim_product": lit(None),
        "dim_user": count("first_purchase_date"),
        "dim_date": count_if("is_weekend"),
        "fact_daily_performance": sum_or_zero("total_orders"),
        "fact_user_funnel": sum_or_zero(sum(col(name) for name in facts.FUNNEL_COUNTS)),
        "fact_rfm_segmentation": sum_or_zero("monetary"),
    }
    summaries = (
        star[name]
        .agg(lit(name), count("*"), total.cast("double"))
        .toDF("table_name", "row_count", "control_total")
        for name, total in total_exprs.items()
    )
    return reduce(DataFrame.union, summaries)


def join_dimensions(fact: DataFrame, star: StarSchema) -> DataFrame:
    """Left join ``fact`` to each stored dimension in ``star`` that it references."""
    joined = fact
    for name, key in DIMENSION_KEYS.items():
        if name in star and key in fact.columns:
            joined = lookup_join(joined, star[name], key, "left", profile=fact)
    # A null date key never matches in a join, so fill in its only non-null attribute: is_weekend = false.
    return (
        joined.fillna({"is_weekend": False})
        if "is_weekend" in joined.columns
        else joined
    )


def _init_incremental_tables(spark: SparkSession, lake: Lakehouse) -> None:
    """Claim Gold for incremental loads and create any of the six tables that are missing as empty tables."""
    lake.claim(spark, "gold", "incremental")
    for get_table in TABLES.values():
        get_table(lake).declare(spark)
