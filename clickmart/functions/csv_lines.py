"""Strict RFC 4180 parsing of single CSV lines.

``from_csv`` guesses how to repair unescaped and unclosed quotes, converts empty fields to null, and truncates a line
at U+FFFF. To avoid silently altering events, lines are split with a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split ``line`` into an array of fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def field_count(line: Column) -> Column:
    """Return the number of fields in ``line``, or null if the quoting is malformed."""
    return array_size(split_fields(line))


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` element and unescape doubled quotes."""
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
