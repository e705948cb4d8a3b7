"""Incremental Silver loads that deduplicate against the table itself.

Duplicates share an event date, so a batch is compared only with the date partitions it touches. There is no
streaming deduplication state to outgrow the cluster or go stale when the table is repaired, and replaying
a batch is idempotent.

Loads are not retroactive: rows remain if their user is blacklisted later, and rows dropped by an earlier
blacklist are loaded only if they are redelivered. ``repair_silver`` corrects both cases.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from clickmart.config import BlacklistRules
from clickmart.functions.times import parse_event_time, utc_date
from clickmart.operators.joins import split_by_bloom_filter
from clickmart.schemas import (
    EVENT_KEY,
    SILVER_COLUMNS,
    SILVER_EVENT_SCHEMA,
    SILVER_TABLE,
)
from clickmart.silver import blacklists
from clickmart.silver.cleaning import select_valid_events
from clickmart.sources.files import Files
from clickmart.sources.merge import finish_interrupted_merge, merge_into
from clickmart.sources.streams import (
    Batch,
    process_all_available,
    drain,
    start_foreach_batch,
)
from clickmart.sources.tables import (
    Lakehouse,
    Table,
    in_partitions,
    collect_partition_values,
)
from clickmart.streaming.blacklists import (
    start_blacklist_updates,
    activity_totals_table,
    streaming_blacklist_table,
)
from clickmart.workspace import materialize, temporary_folder

_RUNS_FOLDER = "_silver_runs"
_WATCH_INTERVAL = "200 milliseconds"


def partitioned_silver_table(lake: Lakehouse) -> Table:
    """Return the Silver table partitioned by event date, with the ``run_no`` that wrote each row."""
    return lake.table(
        SILVER_TABLE,
        f"{SILVER_EVENT_SCHEMA}, run_no int, event_date date",
        "event_date",
    )


def blacklist_history_table(lake: Lakehouse) -> Table:
    """Return the table of every blacklist entry ever applied, as of the first run that applied it."""
    return lake.table(
        "blacklist_history", f"{blacklists.BLACKLIST_ENTRY_SCHEMA}, run_no int"
    )


def get_next_run_no(spark: SparkSession, lake: Lakehouse) -> int:
    """Return the next run number. Each run creates a numbered marker folder, which avoids scanning Silver."""
    return (
        max(map(int, Files(spark).names_in(lake.folder(_RUNS_FOLDER))), default=0) + 1
    )


def append_run(
    new_rows: DataFrame,
    bronze: DataFrame,
    lake: Lakehouse,
    run_no: int,
    rules: BlacklistRules = BlacklistRules(),
) -> None:
    """Append the raw ``new_rows`` that are not yet in Silver and pass the blacklists built from all of ``bronze``."""
    with temporary_folder(bronze.sparkSession, "lists") as folder:
        _append_new_events(
            new_rows, _materialize_blacklists(bronze, rules, folder), lake, run_no
        )


def load_silver(
    spark: SparkSession,
    bronze: Table,
    lake: Lakehouse,
    run_no: int,
    rules: BlacklistRules = BlacklistRules(),
) -> bool:
    """Run one incremental load of the rows added since the checkpoint, using blacklists built from all of Bronze.

    Returns whether there were new rows.
    """
    with temporary_folder(spark, "lists") as folder:
        blacklist = _materialize_blacklists(bronze.read(spark), rules, folder)

        def write_batch(raw: DataFrame, batch: Batch) -> None:
            _append_new_events(raw, blacklist, lake, run_no)

        has_new_rows = drain(
            start_foreach_batch(
                bronze.stream(spark), write_batch, lake.checkpoint("silver_runs")
            )
        )
    partitioned_silver_table(lake).declare(spark)
    return has_new_rows


def start_continuous_load(
    bronze_stream: DataFrame,
    lake: Lakehouse,
    rules: BlacklistRules = BlacklistRules(),
    every: str = "1 minute",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append to Silver until the two returned queries are stopped; each micro-batch is one run.

    Each batch is filtered by blacklists built from all rows up to and including its own. The first query passes the
    batch's activity totals to the second, which keeps running counts per user and session, then waits for the updated
    blacklists. This avoids rereading earlier activity.
    """
    spark = bronze_stream.sparkSession
    run_numbers = itertools.count(get_next_run_no(spark, lake))
    blacklist_query = start_blacklist_updates(spark, lake, rules, _WATCH_INTERVAL)

    def write_batch(raw: DataFrame, batch: Batch) -> None:
        activity_totals_table(lake).append_once(
            blacklists.aggregate_session_activity(raw), batch.name
        )
        process_all_available(blacklist_query)
        _append_new_events(
            raw,
            streaming_blacklist_table(lake).read(raw.sparkSession),
            lake,
            next(run_numbers),
        )

    try:
        return (
            start_foreach_batch(
                bronze_stream, write_batch, lake.checkpoint("silver_continuous"), every
            ),
            blacklist_query,
        )
    except Exception:
        blacklist_query.stop()
        raise


def repair_silver(
    bronze: DataFrame,
    lake: Lakehouse,
    run_no: int,
    rules: BlacklistRules = BlacklistRules(),
) -> DataFrame:
    """Reconcile a fully loaded Silver table with the current blacklists and return the changes.

    Events of newly blacklisted users and sessions are deleted (``change_kind`` "delete"), and events of keys
    that are no longer blacklisted are restored ("insert"). Only the raw rows of cleared keys are reprocessed,
    and only the affected date partitions are rewritten.
    """
    spark = bronze.sparkSession
    silver = partitioned_silver_table(lake)
    lake.claim(spark, "silver", "incremental")
    finish_interrupted_merge(spark, silver)
    with temporary_folder(spark, "repair") as folder:
        current_blacklist = _materialize_blacklists(bronze, rules, folder)
        historical_keys = (
            blacklist_history_table(lake)
            .read(spark)
            .select(blacklists.BLACKLIST_ENTRY_KEY)
        )
        cleared_keys = materialize(
            historical_keys.subtract(
                current_blacklist.select(blacklists.BLACKLIST_ENTRY_KEY)
            ),
            folder,
        )
        restored_rows = blacklists.exclude_blacklisted(
            materialize(blacklists.select_blacklisted(bronze, cleared_keys), folder),
            current_blacklist,
        )
        inserts = _find_new_events(
            restored_rows, restored_rows, silver, run_no
        ).withColumn("change_kind", lit("insert"))
        deletes = blacklists.select_blacklisted(
            silver.read(spark), current_blacklist
        ).withColumn("change_kind", lit("delete"))
        changes = lake.table("silver_last_repair").overwrite(
            deletes.unionByName(inserts)
        )

        def apply_changes(existing: DataFrame) -> DataFrame:
            inserted_rows = changes.filter(col("change_kind") == "insert").drop(
                "change_kind"
            )
            return blacklists.exclude_blacklisted(
                existing, current_blacklist
            ).unionByName(inserted_rows)

        _record_run(current_blacklist, lake, run_no)
        merge_into(
            spark,
            silver,
            apply_changes,
            collect_partition_values(changes, "event_date"),
        )
    return changes


def _materialize_blacklists(
    bronze: DataFrame, rules: BlacklistRules, folder: str
) -> DataFrame:
    return materialize(blacklists.build_blacklist_entries(bronze, rules), folder)


def _append_new_events(
    raw: DataFrame, blacklist: DataFrame, lake: Lakehouse, run_no: int
) -> None:
    silver = partitioned_silver_table(lake)
    lake.claim(raw.sparkSession, "silver", "incremental")
    finish_interrupted_merge(raw.sparkSession, silver)
    _record_run(blacklist, lake, run_no)
    silver.append(
        _find_new_events(
            blacklists.exclude_blacklisted(raw, blacklist), raw, silver, run_no
        )
    )


def _record_run(blacklist: DataFrame, lake: Lakehouse, run_no: int) -> None:
    """Record the run and its ``blacklist`` entries before modifying Silver, so that a repair can revert them."""
    spark = blacklist.sparkSession
    history = blacklist_history_table(lake)
    Files(spark).make_folder(f"{lake.folder(_RUNS_FOLDER)}/{run_no}")
    new_entries = blacklist.join(
        history.read(spark), blacklists.BLACKLIST_ENTRY_KEY, "left_anti"
    )
    history.append(new_entries.withColumn("run_no", lit(run_no)))


def _find_new_events(
    allowed_rows: DataFrame, raw: DataFrame, silver: Table, run_no: int
) -> DataFrame:
    """Return the valid events in ``allowed_rows``, the non-blacklisted rows of ``raw``, that are not in ``silver``.

    One aggregation deduplicates both within the batch and against the table: existing rows sort before
    incoming ones, so their keys are filtered out.
    """
    incoming = select_valid_events(allowed_rows).withColumn("is_new", lit(True))
    existing = _read_duplicate_candidates(raw, silver).select(
        *EVENT_KEY, lit(False).alias("is_new")
    )
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*EVENT_KEY)
        .agg(F.min(struct("is_new", "main_category", "sub_category")).alias("first"))
        .select(*EVENT_KEY, "first.*")
        .filter("is_new")
        .select(
            *SILVER_COLUMNS,
            lit(run_no).alias("run_no"),
            utc_date("event_time").alias("event_date"),
        )
    )


def _read_duplicate_candidates(raw: DataFrame, silver: Table) -> DataFrame:
    """Read the existing events that ``raw`` may duplicate.

    A few late-arriving rows can touch weeks of partitions, so a Bloom filter avoids shuffling all of their rows.
    """
    spark = raw.sparkSession
    fingerprint = xxhash64("event_time", "user_id", "product_id")
    existing_dates = silver.stored_partitions(spark)
    if not existing_dates:
        return silver.read(spark)
    incoming = raw.withColumn("event_time", parse_event_time(col("event_time"))).select(
        utc_date("event_time").alias("event_date"), fingerprint.alias("fingerprint")
    )
    overlapping_dates = existing_dates.intersection(
        collect_partition_values(incoming, "event_date")
    )
    late_arrivals = incoming.filter(in_partitions("event_date", overlapping_dates))
    existing = silver.read_partitions(spark, overlapping_dates).withColumn(
        "fingerprint", fingerprint
    )
    candidates, _ = split_by_bloom_filter(existing, {"fingerprint": late_arrivals})
    return candidates
