"""Crash-safe, single-write merges into file-based tables.

Spark stages the merged rows next to the existing data, then swaps the folders. A manifest written beforehand records
one existing file per folder. The next run uses it to detect whether an interrupted merge took effect, complete it if
so, and avoid merging a replayed micro-batch twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.joins import split_by_composite_bloom_filter
from clickmart.sources.files import Files
from clickmart.sources.streams import Batch
from clickmart.sources.tables import Table

# Prefix of Spark's staging folders for dynamic overwrites. Each contains a "_temporary" folder while tasks run.
_STAGING_PREFIX = ".spark-staging-"


def merge_into(
    spark: SparkSession,
    table: Table,
    merge_fn: Callable[[DataFrame], DataFrame],
    partitions: Sequence[str | None] | None = None,
    batch: Batch | None = None,
    keys: DataFrame | None = None,
) -> None:
    """Replace the existing rows of ``table``, or of its ``partitions``, with ``merge_fn(existing rows)``.

    The merged rows must stay within ``partitions``. Given ``keys``, the key columns of the changes, ``merge_fn`` gets
    only the existing rows that may match a key, and the rest are copied without a shuffle. Pass the
    micro-``batch`` if the merge is not idempotent. Concurrent writers to a table are not supported.
    """
    last_batch = finish_interrupted_merge(spark, table)
    if (
        batch
        and last_batch
        and last_batch.stream_id == batch.stream_id
        and last_batch.number >= batch.number
    ):
        return
    if partitions is not None and not partitions:
        return
    if not table.partition_by and table.has_loose_files(spark):
        table.overwrite(table.read(spark))
    existing = (
        table.read(spark)
        if partitions is None
        else table.read_partitions(spark, partitions)
    )
    sentinel_files = table.witnesses(spark, partitions)
    can_prefilter = keys is not None and any(sentinel_files.values())
    candidates, unaffected = (
        split_by_composite_bloom_filter(existing, keys)
        if can_prefilter
        else (existing, None)
    )
    manifest = {
        "batch": batch,
        "witnesses": sentinel_files,
        "leftovers": sorted(_list_staging_folders(spark, table)),
    }
    Files(spark).write_bytes(f"{table.path}/_merging", json.dumps(manifest).encode())
    table.replace_partitions(merge_fn(candidates).select(*existing.columns), unaffected)
    _finalize_merge(spark, table, manifest, is_written=True)


def finish_interrupted_merge(spark: SparkSession, table: Table) -> Batch | None:
    """Complete any merge into ``table`` interrupted after its rows were written, and return the last merged batch."""
    if manifest_json := Files(spark).read_note(f"{table.path}/_merging"):
        manifest = json.loads(manifest_json)
        for name in _list_staging_folders(spark, table).difference(
            manifest["leftovers"]
        ):
            staged = replace(table, path=f"{table.path}/{name}")
            if not Files(spark).exists(f"{staged.path}/_temporary"):
                # The process was killed partway through the folder swaps, so commit the remaining staged folders.
                table.replace_partitions(
                    staged.read_folders(spark, staged.witnesses(spark))
                )
        _finalize_merge(spark, table, manifest, is_written=False)
    last_batch_json = Files(spark).read_note(f"{table.path}/_merged")
    return Batch(*json.loads(last_batch_json)) if last_batch_json else None


def _finalize_merge(
    spark: SparkSession, table: Table, manifest: dict, is_written: bool
) -> None:
    """Finalize a merge. If it took effect, empty the folders it did not replace, as it produced no rows for them."""
    unchanged = table.unchanged(spark, manifest["witnesses"])
    if is_written or len(unchanged) < len(manifest["witnesses"]):
        table.empty_folders(
            spark, [folder for folder in unchanged if manifest["witnesses"][folder]]
        )
        if manifest["batch"]:
            Files(spark).write_bytes(
                f"{table.path}/_merged", json.dumps(manifest["batch"]).encode()
            )
    Files(spark).write_bytes(f"{table.path}/_merging", b"")


def _list_staging_folders(spark: SparkSession, table: Table) -> set[str]:
    return {
        name
        for name in Files(spark).names_in(table.path)
        if name.startswith(_STAGING_PREFIX)
    }
