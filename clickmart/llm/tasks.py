"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmart.sources.files import Files
from clickmart.workspace import create_temp_folder

# Maximum bytes of text processed at once. A longer text gets its own slice.
SLICE_BYTES = 4 << 20
_ROWS_PER_BATCH = 4096

_distribution_lock = threading.Lock()
_distributed_app_ids: set[str] = set()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Flat-map each row's ``text`` to zero or more rows of ``output_ddl``, passing the other columns through.

    ``func`` takes a batch of texts and returns the source text index of each output row, along with the new columns.
    """
    distribute_library(df.sparkSession)
    added_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*df.drop("text").schema, *added_schema])
    arrow_types = to_arrow_schema(added_schema).types
    column_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                source_indices, new_columns = func(batch["text"][row_slice])
                passthrough = [
                    column.take(source_indices)
                    for column in batch[row_slice].drop_columns("text").columns
                ]
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, new_columns, arrow_types)],
                    names=column_names,
                )

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., Iterable[tuple]], output_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the schema ``output_ddl``.

    ``func`` takes a batch of texts and the matching rows of any additional columns, and yields one tuple per text.
    """
    distribute_library(spark)
    schema = StructType.fromDDL(output_ddl)
    arrow_type = pa.struct(to_arrow_schema(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        )
        return pa.chunked_array(
            [pa.array(list(chunk), arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    # Mark as nondeterministic to prevent filter pushdown from evaluating the UDF twice.
    return arrow_udf(process_batch, schema).asNondeterministic()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group to produce rows of ``output_ddl``. The caller must bound the group size.

    ``func`` takes the group's key tuple and one tuple of values per non-key column. Groups are read from sorted
    batches, which is much cheaper than one batch per group when most groups are tiny.
    """
    distribute_library(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    num_keys = len(keys)
    arrow_type = pa.struct(to_arrow_schema(schema))

    def iter_group_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        for key, group in groupby(records, lambda record: record[:num_keys]):
            yield from func(key, *islice(zip(*group), num_keys, None))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_group_results(batches)
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, arrow_type))

    keys_first_df = df.select(*keys, *df.drop(*keys).columns)
    return (
        keys_first_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_batches, schema)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each holding at most ``SLICE_BYTES`` or a single oversized text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        consumed_bytes = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(
                np.searchsorted(end_offsets, consumed_bytes + SLICE_BYTES, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop
    # Workers are reused across jobs, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not need to be installed on them."""
    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId in _distributed_app_ids:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = (
            f"{create_temp_folder(spark, 'library')}/clickmart-{uuid.uuid4().hex}.zip"
        )
        Files(spark).write_bytes(archive_path, zip_buffer.getvalue())
        filesystem, path = Files(spark).resolve(archive_path)
        sc.addPyFile(filesystem.makeQualified(path).toString())
        _distributed_app_ids.add(sc.applicationId)
