"""Fuzz the CSV and JSON readers against Python reference parsers, using synthetic valid and corrupted text."""

from __future__ import annotations

import json
import random
import re

from pyspark.sql.functions import col

from clickmart.schemas import EVENT_FIELDS, FILE_LINE_SCHEMA, RAW_EVENT_SCHEMA
from clickmart.sources.exports import export_events, export_rejects
from clickmart.sources.topic import (
    decode_records,
    encode_messages,
    filter_parsed_records,
)
from tests.compare import assert_rows_equal
from tests.rows import csv_line, make_df

TEXT_FRAGMENTS = [
    "a",
    "Z",
    "1",
    " ",
    "\t",
    "\r",
    ",",
    '"',
    "'",
    "\\",
    "#",
    "{",
    "}",
    "[",
    "]",
    ":",
    "null",
]
TEXT_FRAGMENTS += [
    "é",
    "\0",
    "\x1f",
    "\x85",
    "\u2028",
    "\ufeff",
    "\uffff",
    "\U0001f484",
]
CSV_FIELD_PATTERN = r'(?:"((?:[^"]|"")*)"|([^",]*)),'


def generate_random_events(rng: random.Random) -> list[dict[str, str]]:
    return [
        {
            name: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))
            for name in EVENT_FIELDS
        }
        for _ in range(2_000)
    ]


def corrupt_text(rng: random.Random, text: str) -> str:
    offset = rng.randrange(len(text) + 1)
    return (
        text[:offset]
        + rng.choice(["", *TEXT_FRAGMENTS])
        + text[offset + rng.choice([0, 1, 1, len(text)]) :]
    )


def test_csv_lines_are_parsed_exactly_or_rejected(spark):
    rng = random.Random(1)
    valid_lines = [csv_line(event) for event in generate_random_events(rng)]
    lines = dict(
        enumerate(
            [
                *valid_lines,
                *filter(None, (corrupt_text(rng, line) for line in valid_lines)),
            ],
            2,
        )
    )
    expected = {
        line_no: [
            quoted.replace('""', '"') or unquoted
            for quoted, unquoted in re.findall(CSV_FIELD_PATTERN, f"{text},")
        ]
        for line_no, text in lines.items()
        if re.fullmatch(f"(?:{CSV_FIELD_PATTERN}){{9}}", f"{text},")
    }
    lines_df = make_df(
        spark, [("a.csv", *line) for line in lines.items()], FILE_LINE_SCHEMA
    )
    assert_rows_equal(
        export_events(lines_df).drop("file_name"),
        [(line_no, *values) for line_no, values in expected.items()],
    )
    assert_rows_equal(
        export_rejects(lines_df).select("line_no"),
        [(line_no,) for line_no in lines.keys() - expected.keys()],
    )


def test_events_round_trip_through_message_encoding(spark):
    events = [*generate_random_events(random.Random(2)), dict.fromkeys(EVENT_FIELDS)]
    decoded = decode_records(encode_messages(make_df(spark, events, RAW_EVENT_SCHEMA)))
    assert_rows_equal(decoded.select("event.*"), [event.values() for event in events])


def test_corrupted_messages_are_parsed_iff_still_valid_json_objects(spark):
    rng, expected = random.Random(3), []
    payloads = [
        corrupt_text(rng, json.dumps(event, ensure_ascii=False))
        for event in generate_random_events(rng)
        for _ in range(3)
    ]
    for index, payload in enumerate(payloads):
        try:
            expected.append((index, *map(json.loads(payload).get, EVENT_FIELDS)))
        except (json.JSONDecodeError, AttributeError):
            continue
    records = make_df(spark, enumerate(payloads), "number int, text string")
    decoded = decode_records(
        records.withColumn("msg_value", col("text").cast("binary"))
    )
    assert_rows_equal(
        filter_parsed_records(decoded).select("number", "event.*"), expected
    )
