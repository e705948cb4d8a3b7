"""Deduplicate the raw event stream with bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.times import (
    SECONDS_PER_HOUR,
    parse_event_time,
    seconds_between,
)
from clickmart.schemas import BRONZE_EVENT_SCHEMA, EVENT_FIELDS, RAW_EVENT_SCHEMA
from clickmart.sources.streams import (
    first_seen,
    start_append_stream,
    start_first_seen_stream,
)
from clickmart.sources.tables import Lakehouse, Table


def deduplicated_events_table(lake: Lakehouse) -> Table:
    """Return the table of deduplicated raw events that arrived on time."""
    return lake.table("unique_events", RAW_EVENT_SCHEMA)


def out_of_horizon_events_table(lake: Lakehouse) -> Table:
    """Return the table of events that arrived outside the horizon or have no parseable event time."""
    return lake.table("untimely_events", BRONZE_EVENT_SCHEMA)


def start_bounded_dedup(
    bronze_df: DataFrame,
    lake: Lakehouse,
    horizon_hours: int = 24,
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Deduplicate events loaded within ``horizon_hours`` of their event time, and quarantine all other rows.

    Batches must arrive in ``loaded_at`` order. One on-time row can be a full horizon ahead of its load time
    and the next a full horizon behind, so state is retained for just over two horizons: the shortest
    watermark delay that never drops an on-time row. Returns one query for each of the two tables.
    """
    horizon_seconds = horizon_hours * SECONDS_PER_HOUR
    parsed_df = bronze_df.withColumn("time", parse_event_time(col("event_time")))
    is_on_time = coalesce(
        F.abs(seconds_between("time", "loaded_at")) <= horizon_seconds, lit(False)
    )
    on_time_df = parsed_df.filter(is_on_time).withWatermark(
        "time", f"{2 * horizon_seconds + 1} seconds"
    )
    deduplicated_df = first_seen(on_time_df, [*EVENT_FIELDS, "time"]).drop("time")
    out_of_horizon_df = parsed_df.filter(~is_on_time).drop("time")
    return (
        start_first_seen_stream(
            deduplicated_df,
            deduplicated_events_table(lake),
            lake.checkpoint("unique_events"),
            every,
        ),
        start_append_stream(
            out_of_horizon_df,
            out_of_horizon_events_table(lake),
            lake.checkpoint("untimely_events"),
            every,
        ),
    )
