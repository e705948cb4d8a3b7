"""Builders for the edge-case and empty test archives.

All data in the edge-case archive is synthetic, including the corrupt lines and messages. Values have low cardinality,
so ties, duplicates, nulls and blanks are common, and one hot key accounts for at least a third of the rows.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from clickmart.schemas import (
    BRONZE_EVENT_SCHEMA,
    EVENT_FIELDS,
    EVENT_KEY,
    FILE_LINE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TYPED_EVENT_SCHEMA,
)
from tests.rows import Row, make_arrow_table, at, raw, format_event_time

SCHEMAS = {
    "export_lines": FILE_LINE_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "inbox_lines": FILE_LINE_SCHEMA,
    "bronze_events": BRONZE_EVENT_SCHEMA,
    "typed_events": TYPED_EVENT_SCHEMA,
}
FILES_PER_TABLE = 3

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = ["", " ", "007", "7", "é", "\uff5e", "\U0001f484"]
EVENT_TYPES = (
    ["view", "cart", "purchase"] * 4
    + ["remove_from_cart"] * 2
    + ["View", "cart ", "", None]
)
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00 UTC",
    "2024-01-05T10:00:00Z",
    "2024-01-05 24:00:00 UTC",
]
PRICES = ["2.5", "2.50", " 2.5 ", "25e-1", "19.99"] * 3 + [
    None,
    "",
    "0",
    "-1",
    "NaN",
    "Infinity",
    "1e39",
    "2,5",
    "3f",
]
INVALID_CSV_LINES = [
    "",
    " ",
    "a,b",
    "," * 9,
    '"open,b,c',
    'a"b' + "," * 8,
    '"a" ' + "," * 8,
    ",".join(EVENT_FIELDS),
]
INVALID_JSON_LINES = [
    "",
    " \t",
    "plain text",
    "[1]",
    "null",
    '"text"',
    "7",
    '{"brand": "cut',
    "{} {}",
    "{'brand': 'a'}",
    "{},",
]
EDGE_CASE_JSON_LINES = [
    "{}",
    ' {"brand": "first", "brand": "last", "Brand": "other"} ',
    '{"product_id": 7, "price": null, "user_id": true, "category_id": [1,"a"], "extra": {"user_session": "inner"}}',
]


def write_empty_archive(output_dir: Path) -> str:
    """Write all five tables with no rows and return the archive path."""
    return _write_tables(output_dir, dict.fromkeys(SCHEMAS, []))


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> str:
    """Write all five tables with edge-case data and return the archive path."""
    rng = random.Random(seed)
    source_events = [
        {name: _random_raw_event(rng)[name] or "" for name in EVENT_FIELDS}
        for _ in range(300)
    ]
    typed_by_key = {
        tuple(row[name] for name in EVENT_KEY): row
        for row in (_random_typed_event(rng) for _ in range(1500))
    }
    tables = {
        "export_lines": _generate_export_lines(rng, source_events),
        "topic_records": _build_topic_records(rng, source_events),
        "inbox_lines": [
            (f"{n % 4}.json", n + 1, text)
            for n, text in enumerate(_generate_json_payloads(rng, source_events))
        ],
        "bronze_events": _generate_bronze_events(rng),
        "typed_events": list(typed_by_key.values()),
    }
    return _write_tables(output_dir, tables)


def _write_tables(output_dir: Path, tables: Mapping[str, list[Row]]) -> str:
    for name, rows in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                make_arrow_table(rows[part::FILES_PER_TABLE], SCHEMAS[name]),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)


def _random_key(rng: random.Random, prefix: str, cardinality: int) -> str:
    return rng.choices(
        [
            f"hot {prefix}",
            rng.choice(EDGE_CASE_STRINGS),
            f"{prefix}{rng.randrange(cardinality)}",
        ],
        [4, 1, 5],
    )[0]


def _random_shared_fields(rng: random.Random) -> dict[str, object]:
    """Generate common event fields, with timestamps near boundaries: midnight, 30 minutes, a day, a week and DST."""
    days = rng.choice([-62, -57, -31, -8, -2, -1, 0, 6, 7, 29, 30, 31, 59])
    event_time = at(
        days=days, seconds=rng.choice([0, 0, 1, 1800, 3601, 3 * 3600, 6 * 3600, 86399])
    )
    load_delay = dt.timedelta(
        seconds=rng.choice([0, 0.5, 180, 180, 86400, 86400.5, -86400, -0.5, 40 * 86400])
    )
    return {
        "event_time": event_time,
        "event_type": rng.choice(EVENT_TYPES),
        "product_id": _random_key(rng, "product", 25),
        "category_id": rng.choice(["1", "1", "", None]),
        "user_id": _random_key(rng, "user", 120),
        "user_session": (
            None if rng.random() < 0.05 else _random_key(rng, "session", 40)
        ),
        "loaded_at": event_time + load_delay,
    }


def _random_typed_event(rng: random.Random) -> dict[str, object]:
    row = _random_shared_fields(rng)
    return row | {
        "event_time": None if rng.random() < 0.05 else row["event_time"],
        "main_category": rng.choice(["skin", "Skin", "", "hair"]),
        "sub_category": rng.choice(["cream", "", None]),
        "brand": rng.choice(
            ["unbranded", "unbranded", "acme", " acme", "\uff5e", "\U0001f484"]
        ),
        "price": rng.choice([0.004, 0.125, 2.5, 8.0, 10.0, 19.99]),
    }


def _random_raw_event(rng: random.Random) -> dict[str, object]:
    row = _random_shared_fields(rng)
    row |= {
        "event_time": (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.1
            else format_event_time(row["event_time"])
        ),
        "category_code": rng.choice(
            ["skin.cream", "skin.cream.night", "Skin", ".", "skin.", "", None]
        ),
        "brand": rng.choice(
            ["acme", "ACME", " Acme", "ÉCLAT", 'say "hi", \\', "", None]
        ),
        "price": rng.choice(PRICES),
    }
    return (
        row | {rng.choice(["user_id", "product_id"]): None}
        if rng.random() < 0.05
        else row
    )


def _generate_bronze_events(rng: random.Random) -> list[Row]:
    rows = [_random_raw_event(rng) for _ in range(1000)]
    december, january, february = ({"loaded_at": at(days=days)} for days in (-5, 5, 40))

    def make_events(
        count: int, event_type: str, user: str, session: str | None, overrides: dict
    ) -> list[Row]:
        return [
            raw(
                event_type,
                user_id=user,
                user_session=session,
                product_id=str(n),
                **overrides,
            )
            for n in range(count)
        ]

    return [
        *rows,
        *(
            row | rng.choice([{}, february, {"category_code": "another.one"}])
            for row in rng.sample(rows, 150)
        ),
        *[dict.fromkeys(EVENT_FIELDS) | january] * 3,
        *[raw(user_id="hot user", user_session="copies")] * 400,
        raw(event_time="1970-01-01 00:00:00 UTC", price="0"),
        *make_events(100, "view", "on the limit", "a", december),
        *make_events(60, "view", "listed later", "b", december),
        *make_events(41, "view", "listed later", None, february),
        *make_events(101, "view", "cleared later", "c", december),
        *make_events(1, "view", "cleared later", "a", january),
        *make_events(50, "cart", "hot user", "on the limit", january),
        *make_events(51, "cart", "hot user", "spam", january),
        *make_events(51, "cart", "hot user", "cleared later", december),
        *make_events(1, "purchase", "hot user", "cleared later", february),
        *make_events(101, "cart", "bot and spammer", "d", january),
    ]


def _generate_export_lines(rng: random.Random, events: list[dict]) -> list[Row]:
    lines_by_file = {
        name: [",".join(EVENT_FIELDS)]
        for name in ("2023-12.csv", "2024-01 a+b%=é.csv", "_late/1.csv")
    }
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        event.values() for event in events + events[:20]
    )
    for line in [
        *buffer.getvalue().split("\n"),
        *INVALID_CSV_LINES,
        *INVALID_CSV_LINES,
    ]:
        lines = rng.choice(list(lines_by_file.values()))
        lines.insert(rng.randint(1, len(lines)), line)
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_json_payloads(rng: random.Random, events: list[dict]) -> list[str]:
    payloads = [
        json.dumps(event, ensure_ascii=rng.random() < 0.5)
        for event in rng.choices(events, k=len(events))
    ]
    return [
        *payloads,
        *INVALID_JSON_LINES,
        *EDGE_CASE_JSON_LINES,
        *EDGE_CASE_JSON_LINES,
    ]


def _build_topic_records(rng: random.Random, events: list[dict]) -> list[Row]:
    values = [
        *(text.encode() for text in _generate_json_payloads(rng, events)),
        None,
        b'{"brand": "\xff"}',
    ]
    keys = [b"hot"] * 4 + [b"a", b"b", "é".encode(), b"", b"\xff", None]
    return [
        (rng.randrange(3), (1 << 33) + 7001 * n, at(days=70), rng.choice(keys), value)
        for n, value in enumerate(values)
    ]
