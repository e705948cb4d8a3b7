"""Jobs that populate the Silver table, either by a full rebuild or by appending from one stateful stream.

A lakehouse uses one of these or the loads in ``clickmart.silver.incremental``, and rejects attempts to mix them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import BlacklistRules
from clickmart.operators.joins import fits_broadcast
from clickmart.schemas import OPAQUE_ID_COLUMNS, SILVER_EVENT_SCHEMA, SILVER_TABLE
from clickmart.session import (
    HIGH_CARDINALITY_AGG_SETTINGS,
    default_settings,
    run_concurrently,
)
from clickmart.silver.blacklists import BLACKLIST_ENTRY_SCHEMA, build_blacklist_entries
from clickmart.silver.cleaning import (
    clean_events,
    clean_events_by_rank,
    rank_categories,
)
from clickmart.sources.streams import drain, start_first_seen_stream
from clickmart.sources.tables import Lakehouse, Table
from clickmart.workspace import materialize, temporary_folder


def silver_table(lake: Lakehouse) -> Table:
    """Return the Silver events table, regardless of which job wrote it."""
    return lake.table(SILVER_TABLE, SILVER_EVENT_SCHEMA)


def read_silver_stream(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Read Silver as a stream. Only ``stream_silver`` may write to it: a rebuild or repair would redeliver old rows."""
    lake.claim(spark, "silver", "stream")
    return silver_table(lake).required(spark).stream(spark)


def blacklist_table(lake: Lakehouse) -> Table:
    """Return the table holding the current entries of both blacklists."""
    return lake.table("blacklist", BLACKLIST_ENTRY_SCHEMA)


def refresh_blacklists(
    bronze: DataFrame, lake: Lakehouse, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Rebuild both blacklists from all of ``bronze``, overwrite the table and return the stored entries."""
    return blacklist_table(lake).overwrite(build_blacklist_entries(bronze, rules))


def rebuild_silver(
    bronze: DataFrame, lake: Lakehouse, rules: BlacklistRules = BlacklistRules()
) -> DataFrame:
    """Clean all of ``bronze`` and overwrite Silver. The result does not depend on arrival order."""
    spark = bronze.sparkSession
    silver = replace(silver_table(lake), plain_columns=OPAQUE_ID_COLUMNS)
    lake.claim(spark, "silver", "rebuild")
    with temporary_folder(spark, "categories") as folder, default_settings(
        spark, HIGH_CARDINALITY_AGG_SETTINGS
    ):
        blacklist, categories = run_concurrently(
            spark,
            [
                lambda: refresh_blacklists(bronze, lake, rules),
                lambda: materialize(rank_categories(bronze), folder),
            ],
        )
        if fits_broadcast(categories):
            return silver.overwrite(clean_events_by_rank(bronze, blacklist, categories))
        return silver.overwrite(clean_events(bronze, blacklist))


def stream_silver(
    bronze_stream: DataFrame,
    blacklist: DataFrame,
    skew_profile: DataFrame,
    lake: Lakehouse,
) -> bool:
    """Clean the new rows of ``bronze_stream`` using the materialized ``blacklist``, append them to Silver and stop.

    Deduplication uses Spark's state store, which makes small, frequent runs cheap. The state grows with Silver,
    because events are accepted however late they arrive. ``skew_profile`` is Bronze as a batch, used to detect hot
    keys when the blacklists are too large to broadcast. Returns whether there were new rows.
    """
    spark = blacklist.sparkSession
    events = clean_events(bronze_stream, blacklist, skew_profile)
    lake.claim(spark, "silver", "stream")
    has_new_rows = drain(
        start_first_seen_stream(
            events, silver_table(lake), lake.checkpoint("silver_stream")
        )
    )
    silver_table(lake).declare(spark)
    return has_new_rows
