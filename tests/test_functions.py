"""Edge-case tests for the column expressions. Malformed inputs are synthetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, isnotnull, lit, unix_seconds

from clickmart.functions.csv_lines import field_count
from clickmart.functions.events import split_category_code, normal_brand
from clickmart.functions.json_text import (
    is_json_value,
    member_kinds,
    utf8_text,
    with_json_event,
)
from clickmart.functions.money import cents, parse_price
from clickmart.functions.times import (
    month_label,
    parse_event_time,
    add_seconds,
    utc_date,
    whole_seconds_between,
)
from tests.compare import collect_rows
from tests.rows import at, day, make_df


def assert_maps(
    spark,
    expression: Callable[[Column], Column],
    cases: Mapping,
    input_type: str = "string",
) -> None:
    """Assert that ``expression`` maps each input key in ``cases`` to its expected value."""
    input_df = make_df(spark, [(value,) for value in cases], f"value {input_type}")
    results = [
        row[0] for row in collect_rows(input_df.select(expression(col("value"))))
    ]
    assert dict(zip(cases, results)) == cases


def test_event_time_is_parsed_as_utc_regardless_of_session_timezone(spark):
    assert_maps(
        spark,
        lambda text: unix_seconds(parse_event_time(text)),
        {"2019-10-01 00:00:00 UTC": 1569888000},
    )


def test_event_time_requires_exact_format_and_valid_date(spark):
    invalid_inputs = [
        None,
        "",
        "2023-02-29 00:00:00 UTC",
        "2024-01-01 24:00:00 UTC",
        "2024-01-01 00:00:60 UTC",
        "2024-01-01 00:00:00",
        "2024-01-01 00:00:00 CET",
        "2024-01-01 00:00:00.5 UTC",
        "2024-1-1 00:00:00 UTC",
        " 2024-01-01 00:00:00 UTC",
        "2024-01-01 00:00:00 UTC\n",
    ]
    valid_cases = {"2024-02-29 23:59:59 UTC": dt.datetime(2024, 2, 29, 23, 59, 59)}
    assert_maps(spark, parse_event_time, dict.fromkeys(invalid_inputs) | valid_cases)


def test_dates_and_months_change_at_utc_midnight(spark):
    before_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 500_000)
    dates = {
        at(seconds=-1): day(-1),
        at(): day(0),
        before_epoch: before_epoch.date(),
        None: None,
    }
    assert_maps(spark, utc_date, dates, "timestamp")
    months = {at(seconds=-1): "2023-12", at(): "2024-01"}
    assert_maps(spark, lambda ts: month_label(utc_date(ts)), months, "timestamp")


def test_time_arithmetic_ignores_daylight_saving_and_rounds_down(spark):
    dst_start_day = dt.datetime(2024, 3, 10)
    assert_maps(
        spark,
        lambda ts: add_seconds(ts, 86_400),
        {dst_start_day: dt.datetime(2024, 3, 11)},
        "timestamp",
    )
    start = lit("2024-01-01 00:00:00 UTC").cast("timestamp")
    lags = {at(seconds=1.9): 1, at(seconds=-0.1): -1}
    assert_maps(spark, lambda ts: whole_seconds_between(start, ts), lags, "timestamp")


def test_parse_price_accepts_only_finite_decimal_numbers(spark):
    invalid_inputs = [
        None,
        "",
        " ",
        "n/a",
        "12,50",
        "NaN",
        "Infinity",
        "-inf",
        "1e39",
        "3f",
        "3d",
        "0x1p3",
        ".",
        "1 2",
    ]
    valid_cases = {
        "2.5": 2.5,
        " 2.5 ": 2.5,
        "1.2e1": 12.0,
        "+.5": 0.5,
        "5.": 5.0,
        "0": 0.0,
        "-1": -1.0,
        "1e-60": 0.0,
    }
    assert_maps(spark, parse_price, dict.fromkeys(invalid_inputs) | valid_cases)


def test_cents_round_half_up(spark):
    assert_maps(spark, cents, {0.004: 0, 0.125: 13, 1.1: 110, 19.99: 1999}, "float")


def test_brand_is_lowercased_without_trimming_and_defaults_to_unbranded(spark):
    cases = {
        "AcMe": "acme",
        "ÉCLAT": "éclat",
        " A ": " a ",
        " ": " ",
        "": "unbranded",
        None: "unbranded",
    }
    assert_maps(spark, normal_brand, cases)


def test_split_category_code_returns_first_two_levels(spark):
    cases = {
        "Skin.cream.night": ["Skin", "cream"],
        "skin": ["skin", None],
        "skin.": ["skin", ""],
        "..x": ["", ""],
        "": ["accessories", "other"],
        None: ["accessories", "other"],
    }
    assert_maps(spark, lambda code: array(*split_category_code(code)), cases)


def test_csv_field_count_requires_valid_quoting(spark):
    valid_cases = {
        "a": 1,
        ",": 2,
        '"a,b",c': 2,
        '"say ""hi"", then",': 2,
        '"",""': 2,
        "a\\,b": 2,
        '"a\\",b': 2,
    }
    invalid_inputs = ['"open,b', 'a"b,c', '"a" ,b', ' "a",b', '"a"b"']
    assert_maps(spark, field_count, valid_cases | dict.fromkeys(invalid_inputs))


def test_long_lines_do_not_cause_regex_stack_overflow(spark):
    assert_maps(
        spark,
        field_count,
        {'"' + 'a""' * 100_000 + '",b': 2, '"a",' * 100_000: 100_001},
    )
    escaped_json = '{"brand": "' + '\\"a' * 100_000 + '"}'
    assert_maps(
        spark, member_kinds, {escaped_json: [{"name": "brand", "kind": "string"}]}
    )


def test_utf8_text_decodes_only_valid_utf8(spark):
    assert_maps(
        spark,
        utf8_text,
        {"é".encode(): "é", b"": "", b"\xff": None, b"\xed\xa0\x80": None},
        "binary",
    )


def test_is_json_value_requires_exactly_one_strict_json_value(spark):
    valid_inputs = ["{}", " [1] ", '"text"', "7", "true", "null"]
    invalid_inputs = [
        None,
        "",
        " ",
        "{} {}",
        "{},{}",
        "1,2",
        "{}]",
        "{'a': 1}",
        '{"a": 1,}',
        "NaN",
        "007",
        '{"a": "cut',
    ]
    assert_maps(
        spark,
        is_json_value,
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_json_members_are_extracted_as_strings_by_exact_name(spark):
    cases = {
        '{"brand": "caf\\u00e9"}': (True, "café"),
        '{"brand": ""}': (True, ""),
        '{"brand": 7}': (True, "7"),
        '{"brand": {"a":[1]}}': (True, '{"a":[1]}'),
        '{"price": "\\": 1,", "brand" : -0.10E+2 }': (True, "-0.10E+2"),
        '{"brand": [1.50,{"a":"2.50","b":1e400}]}': (
            True,
            '[1.50,{"a":"2.50","b":1e400}]',
        ),
        '{"price": 1, "brand": "\\": 1.50,"}': (True, '": 1.50,'),
        '{"brand": 007}': (False, None),
        '{"brand": 1.}': (False, None),
        '{"brand": 1, 2: 3}': (False, None),
        '{"brand": "first", "brand": "last"}': (True, "last"),
        '{"brand": "first", "brand": null}': (True, None),
        '{"Brand": "a", "inner": {"brand": "b"}}': (True, None),
        '[{"brand": "a"}]': (False, None),
        '{"brand": "a"} and more': (False, None),
        '{"brand": "a", "price": "cu': (False, None),
        "null": (False, None),
    }
    parsed_df = with_json_event(
        make_df(spark, [(text,) for text in cases], "text string"), col("text")
    )
    results = collect_rows(parsed_df.select("text", isnotnull("event"), "event.brand"))
    assert {text: (is_event, brand) for text, is_event, brand in results} == cases


def test_member_kinds_distinguishes_strings_from_other_json_types(spark):
    text = '{"a": "7", "b": 7, "c": "true", "d": true, "e": "{", "f": {"x": 1}, "g": [], "h": null, "": ""}'
    expected_types = [
        "string",
        "number",
        "string",
        "boolean",
        "string",
        "object",
        "array",
        "null",
        "string",
    ]
    assert_maps(
        spark, lambda value: member_kinds(value)["kind"], {text: expected_types}
    )
