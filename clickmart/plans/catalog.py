"""Pipeline from the inbox to the star schema, using catalog tables in a configurable table format.

All tables are read and written by name through Spark's table API, so the catalog and format determine file
locations and write guarantees. With plain Parquet or ORC, a Gold table is unavailable while it is being overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from clickmart.config import BlacklistRules, IngestLimits, SegmentRules
from clickmart.functions.events import sum_or_zero
from clickmart.gold import star
from clickmart.session import run_concurrently
from clickmart.silver.blacklists import build_blacklist_entries
from clickmart.silver.cleaning import clean_events
from clickmart.sources.inbox import decode_lines, stream_inbox
from clickmart.sources.streams import Batch, drain, start_foreach_batch
from clickmart.workspace import materialize, temporary_folder

BRONZE_EVENTS = "events_bronze"
SILVER_EVENTS = "events_silver"


@dataclass(frozen=True)
class CatalogLayout:
    """Streaming checkpoint directory, per-layer namespaces and table format.

    Missing namespaces are created at ``<location>/<namespace>``, or at the catalog's default if ``location`` is unset.
    """

    checkpoints: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    format: str = "parquet"
    location: str | None = None

    @property
    def bronze_events(self) -> str:
        return f"{self.bronze}.{BRONZE_EVENTS}"

    @property
    def silver_events(self) -> str:
        return f"{self.silver}.{SILVER_EVENTS}"


def load_catalog(
    spark: SparkSession,
    inbox: str,
    layout: CatalogLayout,
    limits: IngestLimits = IngestLimits(),
    blacklist_rules: BlacklistRules = BlacklistRules(),
    segment_rules: SegmentRules = SegmentRules(),
) -> None:
    """Append new inbox files to Bronze and new Bronze rows to Silver, then overwrite the six star schema tables.

    Both streams are checkpointed and stop after processing the available data, so this is safe to rerun at any time.
    """
    for namespace in (layout.bronze, layout.silver, layout.gold):
        location_args = (
            {"folder": f"{layout.location}/{namespace}"} if layout.location else {}
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} {'LOCATION :folder' if location_args else ''}",
            args=location_args,
        )
    append_bronze(spark, inbox, layout, limits)
    append_silver(spark, layout, blacklist_rules)
    replace_gold(spark, layout, segment_rules)


def append_bronze(
    spark: SparkSession,
    inbox: str,
    layout: CatalogLayout,
    limits: IngestLimits = IngestLimits(),
) -> None:
    """Append the raw records of each new inbox file to the Bronze table exactly once."""
    decoded_df = decode_lines(stream_inbox(spark, inbox, limits.inbox_files_per_batch))
    writer = decoded_df.select(
        "event.*", current_timestamp().alias("loaded_at")
    ).writeStream.trigger(availableNow=True)
    drain(
        writer.toTable(
            layout.bronze_events,
            layout.format,
            checkpointLocation=f"{layout.checkpoints}/bronze",
        )
    )
    spark.catalog.refreshTable(layout.bronze_events)


def append_silver(
    spark: SparkSession, layout: CatalogLayout, rules: BlacklistRules = BlacklistRules()
) -> None:
    """Build the blacklists from the full Bronze table, then clean new events and append them to the Silver table.

    Each micro-batch overwrites its own ``batch_no`` partition, so replays are idempotent in any table format.
    """
    bronze = spark.read.table(layout.bronze_events)

    def write_batch(events: DataFrame, batch: Batch) -> None:
        # This setting affects only the stream's cloned session.
        events.sparkSession.conf.set(
            "spark.sql.sources.partitionOverwriteMode", "dynamic"
        )
        _with_batch_no(events, batch.number).write.insertInto(
            layout.silver_events, overwrite=True
        )

    with temporary_folder(spark, "lists") as temp_dir:
        blacklist_entries = materialize(
            build_blacklist_entries(bronze, rules), temp_dir
        )
        events = clean_events(
            spark.readStream.table(layout.bronze_events), blacklist_entries, bronze
        )
        empty_df = _with_batch_no(spark.read.schema(events.schema).parquet(), 0)
        empty_df.write.saveAsTable(
            layout.silver_events, layout.format, "ignore", "batch_no"
        )
        drain(
            start_foreach_batch(
                events,
                write_batch,
                f"{layout.checkpoints}/silver",
                output_mode="update",
            )
        )
    spark.catalog.refreshTable(layout.silver_events)


def replace_gold(
    spark: SparkSession, layout: CatalogLayout, rules: SegmentRules = SegmentRules()
) -> None:
    """Overwrite the six star schema tables from the Silver table and validate their keys."""

    def save_table(name: str, df: DataFrame) -> DataFrame:
        df.write.saveAsTable(f"{layout.gold}.{name}", layout.format, "overwrite")
        return spark.read.table(f"{layout.gold}.{name}")

    star.write_star(spark.read.table(layout.silver_events), save_table, rules)


def table_totals(spark: SparkSession, layout: CatalogLayout) -> DataFrame:
    """Return (layer, table_name, row_count, control_total) for all eight catalog tables.

    The daily fact is counted by date and brand, so its count does not depend on which category survives deduplication.
    """

    def compute_totals(
        df: DataFrame, layer: str, name: str, control_total: Column
    ) -> DataFrame:
        return df.agg(lit(layer), lit(name), count("*"), control_total.cast("double"))

    gold = _read_star_tables(spark, layout)
    daily_fact_name = "fact_daily_performance"
    daily_brand_gmv = (
        gold[daily_fact_name]
        .groupBy("date_key", "brand")
        .agg(F.sum("total_gmv").alias("gmv"))
    )
    totals = [
        star.compute_control_totals(gold)
        .filter(col("table_name") != daily_fact_name)
        .select(lit("gold").alias("layer"), "*"),
        compute_totals(daily_brand_gmv, "gold", daily_fact_name, sum_or_zero("gmv")),
        compute_totals(
            spark.read.table(layout.silver_events),
            "silver",
            SILVER_EVENTS,
            sum_or_zero("price"),
        ),
        compute_totals(
            spark.read.table(layout.bronze_events), "bronze", BRONZE_EVENTS, lit(None)
        ),
    ]
    return reduce(DataFrame.union, totals)


def _with_batch_no(events: DataFrame, batch_no: int) -> DataFrame:
    return events.withColumn("batch_no", lit(batch_no).cast("bigint"))


def _read_star_tables(spark: SparkSession, layout: CatalogLayout) -> star.StarSchema:
    return {name: spark.read.table(f"{layout.gold}.{name}") for name in star.TABLES}
