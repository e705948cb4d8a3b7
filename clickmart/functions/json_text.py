"""Strict JSON parsing and serialization of events.

``from_json`` stops after the first value and ignores trailing content. To accept exactly one value, the text is
wrapped in an envelope, as the first element of an array whose second element is a random sentinel that producers
cannot guess. The sentinel is parsed as the second and last element only if the input was one complete value.

``from_json`` also reformats numbers: 12.50 becomes 12.5, and long numbers lose precision. To preserve them, each
number is wrapped in a sentinel-delimited string before parsing and unwrapped afterwards.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from clickmart.schemas import EVENT_FIELDS, RAW_EVENT_SCHEMA

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_SENTINEL = f"seal{secrets.token_hex(8)}"
_MAYBE_NUMBER_PATTERN = r'"\s*+:\s*+[-\d\[]'
# Group 1 captures the text before the next number, skipping string literals. Group 2 captures the number, if valid.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def event_to_json() -> Column:
    """Serialize all nine event columns as a JSON object, including null fields."""
    return to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})


def with_json_event(df: DataFrame, text: Column) -> DataFrame:
    """Add an ``event`` struct column, which is null unless ``text`` is exactly one JSON object.

    Strings are unchanged, and other values become JSON text with the original number formatting preserved. For
    duplicate keys, the last value is used.
    """
    sentinel_field = EVENT_FIELDS[0]
    with_quoted_numbers = when(
        text.rlike(_MAYBE_NUMBER_PATTERN),
        regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"'),
    )
    parsed = _parse_with_sentinel(
        with_quoted_numbers.otherwise(text),
        f"struct<{RAW_EVENT_SCHEMA}>",
        f'{{"{sentinel_field}":"{_SENTINEL}"}}',
    )
    envelope = col("_envelope")
    event, sentinel = (get(envelope[_SENTINEL], index) for index in (0, 1))
    fields = struct(
        *(_unwrap_numbers(event[name]).alias(name) for name in EVENT_FIELDS)
    )
    # Unlike a plain column, a generator is never inlined into downstream filters, so each row is parsed only once.
    return (
        df.withColumn("_envelope", explode(array(parsed)))
        .withColumn(
            "event",
            when(
                _is_valid_envelope(envelope, sentinel[sentinel_field])
                & event.isNotNull(),
                fields,
            ),
        )
        .drop("_envelope")
    )


def is_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one strictly valid JSON value of any type. The result is never null."""
    envelope = _parse_with_sentinel(text, "string", f'"{_SENTINEL}"')
    return _is_valid_envelope(envelope, get(envelope[_SENTINEL], 1))


def member_kinds(json_object: Column) -> Column:
    """Return the top-level members of a valid JSON object as an array of (name, kind), including duplicate keys.

    ``"7"`` and ``7`` are indistinguishable when parsed as strings, so string literals are first prefixed with ``s``.
    """
    prefixed_json = regexp_replace(json_object, _JSON_STRING_PATTERN, '"s$1"')
    return transform(
        map_entries(
            from_json(prefixed_json, "map<string, string>", _STRICT_JSON_OPTIONS)
        ),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("name"),
            _json_type(entry["value"]).alias("kind"),
        ),
    )


def _unwrap_numbers(value: Column) -> Column:
    return when(
        value.contains(_SENTINEL),
        regexp_replace(value, f'"?{_SENTINEL}(.+?){_SENTINEL}"?', "$1"),
    ).otherwise(value)


def _json_type(prefixed_value: Column) -> Column:
    return (
        when(prefixed_value.isNull(), "null")
        .when(prefixed_value.startswith("s"), "string")
        .when(prefixed_value.startswith("{"), "object")
        .when(prefixed_value.startswith("["), "array")
        .when(prefixed_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_with_sentinel(text: Column, element_type: str, sentinel_json: str) -> Column:
    envelope_json = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    return from_json(
        envelope_json,
        f"{_SENTINEL} array<{element_type}>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column, sentinel: Column) -> Column:
    return (
        sentinel.eqNullSafe(_SENTINEL)
        & envelope["fault"].isNull()
        & (array_size(envelope[_SENTINEL]) == 2)
    )
