"""End-to-end ingestion query tests on synthetic input: verbatim JSON numbers, arbitrary file names and batch limits."""

from __future__ import annotations

import json

import pytest

from clickmart.config import IngestLimits
from clickmart.ingest import queries as ingest
from clickmart.plans import queries as plans
from clickmart.schemas import EVENT_FIELDS
from tests.compare import assert_rows_equal
from tests.rows import START, csv_line, day, raw

NUMBERS = ["12.50", "12345678.0", "1487580005134238553.0", "1e400"]
FILE_NAMES = ["2024-01_выгрузка_событий_магазина_косметики.csv", "a b%" * 49 + ".csv"]


@pytest.fixture
def numbers_as_users() -> dict[str, list]:
    """Return the same purchases as export, topic and inbox rows, with ``user_id`` as an unquoted number in the JSON."""
    events = [
        {name: raw("purchase", user_id=number)[name] for name in EVENT_FIELDS}
        for number in NUMBERS
    ]
    payloads = [
        json.dumps(event).replace(f'"{number}"', number)
        for event, number in zip(events, NUMBERS)
    ]
    return {
        "export_lines": [
            ("a.csv", line_no, csv_line(event))
            for line_no, event in enumerate(events, 2)
        ],
        "topic_records": [
            (0, offset, START, b"", payload.encode())
            for offset, payload in enumerate(payloads)
        ],
        "inbox_lines": [
            ("a.json", line_no, payload) for line_no, payload in enumerate(payloads, 1)
        ],
    }


@pytest.mark.parametrize(
    "query", [ingest.inbox_to_bronze, ingest.topic_to_inbox, plans.topic_to_gold]
)
def test_json_numbers_are_preserved_verbatim(answer, numbers_as_users, query):
    assert_rows_equal(
        answer(query, **numbers_as_users).select("user_id"),
        [(number,) for number in NUMBERS],
    )


def test_event_with_a_json_number_is_not_reported_as_lost(answer, numbers_as_users):
    assert_rows_equal(answer(ingest.delivery_audit, **numbers_as_users), [])


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (ingest.csv_to_topic, ["msg_key"], [("u",), ("u",)]),
        (
            ingest.csv_resumable_load,
            ["file_name", "events"],
            [(name, 1) for name in FILE_NAMES],
        ),
        (plans.scheduled_ingest_cycle, ["event_date", "events"], [(day(0), 2)]),
        (plans.exports_to_gold, ["user_id", "total_views"], [("u", 1)]),
    ],
)
def test_query_supports_arbitrary_export_file_names(answer, query, columns, expected):
    lines = [(name, 2, csv_line(raw())) for name in FILE_NAMES]
    assert_rows_equal(answer(query, export_lines=lines).select(*columns), expected)


@pytest.mark.parametrize(
    ("limits", "batches"),
    [(IngestLimits(), 1), (IngestLimits(export_events_per_batch=10), 3)],
)
def test_query_batches_input_according_to_ingest_limits(answer, limits, batches):
    lines = [
        (f"{name}.csv", line_no, csv_line(raw()))
        for name in "abc"
        for line_no in range(2, 22)
    ]
    messages_df = answer(ingest.csv_to_topic, limits, export_lines=lines)
    assert (
        messages_df.count(),
        len({file.rpartition("/")[0] for file in messages_df.inputFiles()}),
    ) == (60, batches)
