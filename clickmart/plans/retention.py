"""Enforce data retention by erasing inactive users from every layer of a lakehouse maintained by full rebuilds.

Expired users are identified from Bronze, so its rows are deleted last and a rerun after an interruption finds the same
users. The erasure log is written first, so it retains the counts from before any deletion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from clickmart.config import SegmentRules
from clickmart.functions.events import sum_sales
from clickmart.functions.times import utc_date
from clickmart.gold.star import rebuild_star, read_star
from clickmart.ingest.jobs import bronze_table
from clickmart.operators.joins import fits_broadcast, sparse_join
from clickmart.silver.blacklists import BOT, BLACKLIST_ENTRY_KEY
from clickmart.silver.jobs import blacklist_table, silver_table
from clickmart.sources.merge import finish_interrupted_merge, merge_into
from clickmart.sources.tables import Lakehouse, Table, ValidationError
from clickmart.workspace import materialize, temporary_folder

RETENTION_DAYS = 90


def erasure_log_table(lake: Lakehouse) -> Table:
    """Return the audit table with one row per user erasure, recording the row counts and GMV removed."""
    count_columns_ddl = "bronze_rows bigint, silver_rows bigint, funnel_rows bigint"
    return lake.table(
        "erasure_log",
        f"user_id string, last_seen date, {count_columns_ddl}, gmv_removed double",
    )


def erase_inactive_users(
    spark: SparkSession,
    lake: Lakehouse,
    retention_days: int = RETENTION_DAYS,
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Erase users last loaded more than ``retention_days`` before the latest load, and return the full erasure log.

    Their rows are deleted from Bronze, Silver and the bot blacklist, and the star schema is rebuilt and validated.
    Other rows are unchanged, and the blacklists are not recomputed. A lakehouse maintained by streaming jobs is
    rejected: rewritten files would be reprocessed, and the users would remain in the streaming state.
    """
    bronze = bronze_table(lake).required(spark)
    silver = silver_table(lake).required(spark)
    lake.claim(spark, "silver", "rebuild")
    finish_interrupted_merge(spark, bronze)
    with temporary_folder(spark, "erasure") as temp_dir:
        expired_users = materialize(
            find_expired_users(bronze.read(spark), retention_days), temp_dir
        )
        lookups = {"user_id": expired_users.select("user_id")}
        is_small = fits_broadcast(expired_users)

        def join_expired(df: DataFrame, how: str) -> DataFrame:
            return sparse_join(df, lookups, how, is_small=is_small).select(*df.columns)

        if not expired_users.isEmpty():
            funnel = read_star(spark, lake)["fact_user_funnel"]
            _append_erasure_log(
                expired_users,
                join_expired(silver.read(spark), "left_semi"),
                join_expired(funnel, "left_semi"),
                lake,
            )
            merge_into(
                spark,
                silver,
                lambda existing_df: join_expired(existing_df, "left_anti"),
            )
            rebuild_star(spark, silver, lake, rules)
            bot_keys = expired_users.select(lit(BOT), "user_id").toDF(
                *BLACKLIST_ENTRY_KEY
            )
            merge_into(
                spark,
                blacklist_table(lake),
                lambda existing_df: existing_df.join(
                    bot_keys, BLACKLIST_ENTRY_KEY, "left_anti"
                ),
            )
            merge_into(
                spark,
                bronze,
                lambda existing_df: join_expired(existing_df, "left_anti"),
            )

        tables = {
            "Bronze": bronze.read(spark),
            "Silver": silver.read(spark),
            **read_star(spark, lake),
        }
        user_id_dfs = (
            df.select("user_id", lit(name))
            for name, df in tables.items()
            if "user_id" in df.columns
        )
        remaining_df = join_expired(
            reduce(DataFrame.union, user_id_dfs).toDF("user_id", "table"), "left_semi"
        )
        if failed_tables := sorted(
            row.table for row in remaining_df.select("table").distinct().collect()
        ):
            raise ValidationError(f"Expired users remain in {', '.join(failed_tables)}")
    return erasure_log_table(lake).read(spark)


def find_expired_users(
    bronze: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return (user_id, last_seen, bronze_rows) for users last loaded over ``retention_days`` before the latest load."""
    last_load_date = utc_date(F.max("loaded_at"))
    return (
        bronze.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(last_load_date.alias("last_seen"), count("*").alias("bronze_rows"))
        .filter(
            datediff(bronze.agg(last_load_date).scalar(), "last_seen") > retention_days
        )
    )


def _append_erasure_log(
    expired_users: DataFrame, events: DataFrame, funnel: DataFrame, lake: Lakehouse
) -> None:
    """Summarize the expired users' Silver ``events`` and ``funnel`` rows, and insert any entries not yet logged."""
    silver_stats = events.groupBy("user_id").agg(
        count("*").alias("silver_rows"), sum_sales().alias("gmv_removed")
    )
    funnel_stats = funnel.groupBy("user_id").agg(count("*").alias("funnel_rows"))
    entries = (
        expired_users.join(silver_stats, "user_id", "left")
        .join(funnel_stats, "user_id", "left")
        .fillna(0)
    )

    def insert_new_entries(existing_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(
            entries.join(existing_df, ["user_id", "last_seen"], "left_anti")
        )

    merge_into(expired_users.sparkSession, erasure_log_table(lake), insert_new_entries)
