"""Factories for small event tables. Fields have defaults, so tests override only the values they need."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmart.schemas import (
    BRONZE_EVENT_SCHEMA,
    EVENT_FIELDS,
    FILE_LINE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TYPED_EVENT_SCHEMA,
)

# A Monday. All times in the tests are UTC.
START = dt.datetime(2024, 1, 1)

ARCHIVE_TABLES = {
    "export_lines": FILE_LINE_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "inbox_lines": FILE_LINE_SCHEMA,
    "bronze_events": BRONZE_EVENT_SCHEMA,
    "typed_events": TYPED_EVENT_SCHEMA,
}

Row = Mapping[str, object] | Sequence[object]


def at(**offset: float) -> dt.datetime:
    """Return ``START`` plus an offset in days, hours, minutes or seconds."""
    return START + dt.timedelta(**offset)


def day(days: int) -> dt.date:
    """Return the date ``days`` days after ``START``."""
    return at(days=days).date()


def format_event_time(timestamp: dt.datetime) -> str:
    """Format a timestamp as it appears in the shop's raw events."""
    return f"{timestamp:%Y-%m-%d %H:%M:%S} UTC"


def raw(event_type: str | None = "view", **values: object) -> dict[str, object]:
    """Build a raw event with valid defaults, overridden by ``values``."""
    return {
        "event_time": format_event_time(START),
        "event_type": event_type,
        "product_id": "p",
        "category_id": "c",
        "category_code": "skin.cream",
        "brand": "acme",
        "price": "2.5",
        "user_id": "u",
        "user_session": "s",
        "loaded_at": START,
    } | values


def event(
    event_type: str | None = "view",
    event_time: dt.datetime | None = START,
    **values: object,
) -> dict:
    """Build a cleaned, typed event with valid defaults, overridden by ``values``."""
    typed_fields = {
        "event_time": event_time,
        "main_category": "skin",
        "sub_category": "cream",
        "price": 2.5,
    }
    return raw(event_type) | typed_fields | values


def make_purchase(
    days: float | None, user: str = "u", price: float = 2.5, **values: object
) -> dict:
    """Build a purchase ``days`` days after ``START``, with a session ID derived from ``user`` and ``days``."""
    event_time = None if days is None else at(days=days)
    return (
        event(
            "purchase",
            event_time,
            user_id=user,
            price=price,
            user_session=f"{user} {days}",
        )
        | values
    )


def csv_line(row: Mapping[str, object]) -> str:
    """Serialize a ``raw`` event as a CSV export line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row[name] for name in EVENT_FIELDS)
    return buffer.getvalue()


def write_export(path: Path, lines: Iterable[str], line_end: str = "\n") -> None:
    """Write a CSV export containing a header followed by ``lines``."""
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_end.join([",".join(EVENT_FIELDS), *lines]).encode())


def make_arrow_table(rows: Iterable[Row], schema: str) -> pa.Table:
    """Build an Arrow table from rows given as mappings or positional sequences."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_archive(folder: Path, **tables: Iterable[Row]) -> str:
    """Write a Parquet archive from rows keyed by table name and return its path. Omitted tables are written empty."""
    for name, schema in ARCHIVE_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, rows: Iterable[Row], schema: str) -> DataFrame:
    """Build a DataFrame from rows given as mappings or positional sequences."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame with the bronze event schema from ``raw`` rows."""
    return make_df(spark, rows, BRONZE_EVENT_SCHEMA)


def make_event_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame with the typed event schema from ``event`` rows."""
    return make_df(spark, rows, TYPED_EVENT_SCHEMA)
