"""Working space for intermediate results, in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickmart.session import is_local
from clickmart.sources.files import Files

# Parquet files can only be split at row group boundaries. A default-sized row group holds millions of narrow
# rows, which the next job would have to read in a single task.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": "200000"}


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickmart-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root without creating it."""
    return f"{get_shared_root(spark)}/clickmart/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared root and delete it when the block exits."""
    temp_dir = new_temp_path(spark, label)
    fs, path = Files(spark).resolve(temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def materialize(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Files go under ``within`` if given, otherwise in a temporary directory that lasts until the application exits.
    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    output_dir = f"{within or create_temp_folder(spark, 'step')}/{uuid.uuid4().hex}"
    rows.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory under the shared root. Hadoop deletes it when the application exits."""
    temp_dir = new_temp_path(spark, label)
    fs, path = Files(spark).resolve(temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir
