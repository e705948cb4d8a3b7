"""Read and write the shop's CSV exports: a header line followed by one nine-field event per line.

An export too large for one writer may be stored in chunks, each in a folder
``export=<file name hash>/first_line=<n>``. The adjacent ``_names`` table maps hashes back to file names, so lines
keep their original line numbers and file name, regardless of the name's length or characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    url_decode,
    when,
)

from clickmart.functions.csv_lines import field_count, split_fields, unquote_field
from clickmart.schemas import EVENT_FIELDS
from clickmart.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, Table
from clickmart.workspace import materialize

# Converts an event count limit into the byte limit that Spark's file source expects.
TYPICAL_LINE_BYTES = 130
LINES_PER_CHUNK = 100_000

_CHUNK_PATH_PATTERN = r"/export=([^/]*)/first_line=(-?\d+)/[^/]*$"


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports, or any other text files, under ``folder`` as (file_name, line_no, line_text)."""
    # Materialize because numbering takes two passes, and resizing the cluster in between would change the file splits.
    lines = materialize(_with_read_order(_read_text_blocks(spark.read, folder)))
    return _assign_line_numbers(lines, _compute_block_offsets(lines, folder))


def stream_exports(
    spark: SparkSession, folder: str, events_per_batch: int
) -> DataFrame:
    """Stream the lines of new exports; pass each micro-batch to ``number_lines``.

    A batch holds whole files up to about ``events_per_batch`` events, or one larger file. Each file is read once,
    so it must appear atomically: copy it under a dot-prefixed name, then rename it.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=events_per_batch * TYPICAL_LINE_BYTES,
        **UNLIMITED_FILE_AGE_OPTIONS,
    )
    return _read_text_blocks(reader, folder)


def number_lines(batch_df: DataFrame, folder: str) -> DataFrame:
    """Return a micro-batch of exports from ``folder`` as (file_name, line_no, line_text), relying on its fixed splits."""
    lines = _with_read_order(batch_df)
    # Safe to broadcast: there is one row per file block, and the stream limits the batch size.
    return _assign_line_numbers(lines, broadcast(_compute_block_offsets(lines, folder)))


def export_events(lines: DataFrame) -> DataFrame:
    """Parse lines with exactly nine fields, keeping file_name and line_no. Empty fields are "", never null."""
    event_columns = (
        unquote_field(get("fields", index)).alias(name)
        for index, name in enumerate(EVENT_FIELDS)
    )
    # Unlike a plain column, a generator is not inlined into the following filter, so each line is split only once.
    return (
        _filter_data_lines(lines)
        .withColumn("fields", explode(array(split_fields(col("line_text")))))
        .filter(array_size("fields") == len(EVENT_FIELDS))
        .select("file_name", "line_no", *event_columns)
    )


def export_rejects(lines: DataFrame) -> DataFrame:
    """Return lines with bad quoting or the wrong field count, with their location and rejection reason."""
    num_fields = col("field_count")
    reason = (
        when(num_fields.isNull(), "bad_quoting")
        .when(num_fields < len(EVENT_FIELDS), "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        _filter_data_lines(lines)
        .withColumn("field_count", field_count(col("line_text")))
        .filter(~num_fields.eqNullSafe(len(EVENT_FIELDS)))
        .select(
            "file_name", "line_no", reason.alias("reason"), "field_count", "line_text"
        )
    )


def write_exports(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Append numbered lines to ``folder`` as CSV files, chunked to spread large exports across tasks."""
    line_no = col("line_no")
    name_hash = sha2("file_name", 256)
    _export_names_table(folder).append(
        lines.select("file_name").distinct().withColumn("export", name_hash)
    )
    # The header gets its own chunk so that a headerless file does not lose its first event.
    first_line = when(line_no <= 1, line_no).otherwise(
        line_no - (line_no - 2) % lines_per_piece
    )
    (
        lines.withColumns({"export": name_hash, "first_line": first_line})
        .repartition("export", "first_line")
        .sortWithinPartitions("export", "first_line", "line_no")
        .select("export", "first_line", "line_text")
        .write.mode("append")
        .partitionBy("export", "first_line")
        .text(folder, lineSep="\r\n")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_no") != 1) & (col("line_text") != ""))


def _read_text_blocks(reader, folder: str) -> DataFrame:
    line = col("value")
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def _with_read_order(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("read_no", monotonically_increasing_id())


def _compute_block_offsets(lines: DataFrame, folder: str) -> DataFrame:
    """Compute each file block's offset from ``read_no`` to line number, using the line counts of preceding blocks."""
    block_window = Window.partitionBy("path").orderBy("block_start")
    chunk_start = coalesce(
        regexp_extract("path", _CHUNK_PATH_PATTERN, 2).try_cast("bigint"), lit(1)
    )
    first_line = chunk_start + F.sum("lines").over(block_window) - col("lines")
    return (
        lines.groupBy("path", "block_start")
        .agg(F.min("read_no").alias("first_read"), count("*").alias("lines"))
        .withColumns(
            {
                "export": regexp_extract("path", _CHUNK_PATH_PATTERN, 1),
                "shift": first_line - col("first_read"),
            }
        )
        .join(
            _export_names_table(folder).read(lines.sparkSession).distinct(),
            "export",
            "left",
        )
        .withColumn(
            "file_name", coalesce("file_name", _file_name_from_uri(col("path")))
        )
    )


def _assign_line_numbers(lines: DataFrame, block_offsets: DataFrame) -> DataFrame:
    line_no = (col("read_no") + col("shift")).alias("line_no")
    return lines.join(block_offsets, ["path", "block_start"]).select(
        "file_name", line_no, "line_text"
    )


def _export_names_table(folder: str) -> Table:
    return Table(f"{folder}/_names/exports", "file_name string, export string")


def _file_name_from_uri(uri: Column) -> Column:
    """Extract the percent-decoded file name from a URI, preserving literal plus signs."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))
