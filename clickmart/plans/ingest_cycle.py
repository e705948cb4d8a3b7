"""Recurring ingest cycle: publish new CSV events, then drain the topic into the inbox."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from clickmart.config import IngestLimits, RetryPolicy
from clickmart.ingest.jobs import drain_topic_to_inbox, publish_exports
from clickmart.sources.tables import Lakehouse
from clickmart.sources.topic import Topic

log = logging.getLogger(__name__)


def run_ingest_cycle(
    spark: SparkSession,
    exports: str,
    topic: Topic,
    inbox: str,
    lake: Lakehouse,
    limits: IngestLimits = IngestLimits(),
    retry: RetryPolicy = RetryPolicy(),
) -> bool:
    """Run one ingest cycle and return whether either stage processed new data.

    The topic is drained only after publishing succeeds. Each stage resumes from its own checkpoint, so
    retries do not repeat completed work. If a stage exhausts its retries, the exception propagates to the caller.
    """
    publish = partial(
        publish_exports, spark, exports, topic, lake, limits, retry.timeout_seconds
    )
    drain = partial(
        drain_topic_to_inbox, spark, topic, inbox, lake, limits, retry.timeout_seconds
    )
    published = _run_with_retries("publish", publish, retry)
    drained = _run_with_retries("drain", drain, retry)
    return published or drained


def _run_with_retries(name: str, stage: Callable[[], bool], retry: RetryPolicy) -> bool:
    for attempt in range(1, retry.retries + 1):
        try:
            return stage()
        except Exception:
            log.warning(
                "Stage %s failed; retry %d of %d follows",
                name,
                attempt,
                retry.retries,
                exc_info=True,
            )
            time.sleep(retry.delay_seconds)
    return stage()
