"""The inbox: a folder of small JSON-lines files, one event per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, replace

from clickmart.functions.json_text import with_json_event
from clickmart.sources.files import Files
from clickmart.sources.tables import MissingTableError, Table


def inbox_table(folder: str, events_per_file: int | None = None) -> Table:
    """Return the inbox as a table with the single column ``line_text``."""
    return Table(
        folder, "line_text string", format="text", max_rows_per_file=events_per_file
    )


def stream_inbox(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the lines of new inbox files. The folder must exist but may be empty."""
    if not Files(spark).exists(folder):
        raise MissingTableError(f"There is no inbox at {folder}")
    return inbox_table(folder).stream(
        spark, maxFilesPerTrigger=files_per_batch, lineSep="\n"
    )


def to_inbox_lines(records: DataFrame) -> DataFrame:
    """Convert valid topic records to single-line JSON, preserving all fields, including unknown ones."""
    # Valid JSON only has line breaks between tokens, so they can safely be replaced with spaces.
    line_text = col("msg_value").cast("string")
    for line_break in "\r\n":
        line_text = replace(line_text, lit(line_break), lit(" "))
    return records.select(line_text.alias("line_text"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add the struct ``event``, which is null unless the line is exactly one JSON object."""
    line = col("line_text")
    return with_json_event(lines.filter(btrim(line, lit(" \t")) != ""), line)
