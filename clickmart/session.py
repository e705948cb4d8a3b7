"""Spark session settings and helpers for sharing one session between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results. They make output easier to read and speed up planning and table scans.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Also the minimum split size. Events compress so well that the 4 MB default would give a small run only one task.
    "spark.sql.files.openCostInBytes": "512k",
}
# Two-level hash aggregation probes a small first-level map, which nearly always misses with millions of groups.
HIGH_CARDINALITY_AGG_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


def build_session(
    app_name: str = "clickmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the preferred settings, overridden by ``settings``. Jobs work with any session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**PREFERRED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks.

    On a cluster this is at least the shuffle partition count, since an idle autoscaling cluster has few cores.
    """
    default_parallelism = spark.sparkContext.defaultParallelism
    return (
        default_parallelism
        if is_local(spark)
        else max(default_parallelism, get_shuffle_partitions(spark))
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
