"""Materialized intermediate results for a job, and joins that use their statistics.

Each step is written to the shared workspace, so it survives executor loss. Metrics collected during the write
determine whether it can be broadcast and which of its keys are skewed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from clickmart.llm.tasks import SLICE_BYTES
from clickmart.operators import joins
from clickmart.session import (
    is_broadcast_enabled,
    default_settings,
    get_shuffle_partitions,
)
from clickmart.workspace import materialize, temporary_folder

_ROW_BYTES = 48
_FIELD_BYTES = 8

_STEP_SPARK_CONF = {
    # A step's shuffle files are never read again once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Each batch is held off-heap in the JVM and again in Python, which only processes one slice at a time anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 7 // 8),
}


@dataclass(frozen=True)
class MaterializedResult:
    """Materialized ``rows`` with their ``count``, estimated in-memory ``size`` in bytes, and requested ``measures``."""

    rows: DataFrame
    count: int
    size: int
    measures: Mapping[str, int]

    @property
    def is_small(self) -> bool:
        """Whether the result is small enough to broadcast. Always false if the session disables broadcasts."""
        return (
            is_broadcast_enabled(self.rows.sparkSession)
            and self.size <= joins.BROADCAST_LIMIT_BYTES
        )

    def lookup(self, *columns: Column | str) -> DataFrame:
        """Return the rows for a join, optionally projected to ``columns``, with a broadcast hint if small enough."""
        df = self.rows.select(*columns) if columns else self.rows
        return broadcast(df) if self.is_small else df


@dataclass(frozen=True)
class StepStore:
    """Materializes one job's intermediate results in ``folder``."""

    folder: str

    def store(self, df: DataFrame, **measures: Column) -> MaterializedResult:
        """Materialize ``df`` until the job ends and collect the integer aggregates ``measures`` (0 for empty input)."""
        return _materialize(df, self.folder, measures)

    def store_counts(
        self, counts_df: DataFrame, **measures: Column
    ) -> MaterializedResult:
        """Materialize a lookup table for ``skew_join``. Its ``count`` column holds the row count per key."""
        return self.store(
            counts_df, total=F.sum("count"), largest=F.max("count"), **measures
        )

    def keep(self, df: DataFrame, **measures: Column) -> MaterializedResult:
        """Like ``store``, but retained until the application ends. Use for data that the job's output depends on."""
        return _materialize(df, None, measures)


@contextmanager
def job_steps(spark: SparkSession, label: str) -> Iterator[StepStore]:
    """Yield a ``StepStore`` for one job, backed by a temporary folder that is deleted on exit."""
    with temporary_folder(spark, label) as folder, default_settings(
        spark, _STEP_SPARK_CONF
    ):
        yield StepStore(folder)


def skew_join(
    df: DataFrame, counts: MaterializedResult, join_key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table from ``store_counts``, salting hot keys to avoid skew.

    A hot key is one that would fill half a shuffle partition, so there are at most two per partition. Its rows are
    salted across all tasks, and its lookup row is replicated for each salt value.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_threshold = max(
        joins.HOT_ROWS, counts.measures["total"] // (2 * num_partitions)
    )
    if counts.is_small or counts.measures["largest"] <= hot_threshold:
        return df.join(counts.lookup(), join_key, how)
    is_hot = col("count") > hot_threshold
    hot_keys_df = counts.rows.filter(is_hot).select(
        join_key, lit(num_partitions).alias("salt")
    )
    salt = zeroifnull(pmod(xxhash64(*df.columns), col("salt"))).cast("int")
    salted_df = df.join(broadcast(hot_keys_df), join_key, "left").withColumn(
        "salt", salt
    )
    lookup_salts = explode(
        sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0))
    )
    return salted_df.join(
        counts.rows.withColumn("salt", lookup_salts), [join_key, "salt"], how
    ).drop("salt")


def enrich_from_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_table: MaterializedResult,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_table`` on ``join_key`` and add or replace the columns from ``build_columns(entry)``.

    ``entry`` is the matching lookup row as a struct, or null if unmatched. Column names on the two sides cannot clash.
    """
    entry_col = temp_column_name()
    joined_df = df.join(
        lookup_table.lookup(F.struct("*").alias(entry_col)),
        join_key == col(entry_col)["key"],
        "left",
    )
    return joined_df.withColumns(dict(build_columns(col(entry_col)))).drop(entry_col)


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add the ``fields`` of ``struct`` (all by default) as top-level columns, replacing any with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    field_names = fields or struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def document_key() -> Column:
    """Return a composite key that distinguishes documents with duplicate or null ids. Sorts by id, nulls first."""
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def _materialize(
    df: DataFrame, folder: str | None, measures: Mapping[str, Column]
) -> MaterializedResult:
    row_bytes = sum(
        (
            _estimate_bytes(col(_quote_identifier(field.name)), field.dataType)
            for field in df.schema
        ),
        lit(_ROW_BYTES),
    )
    metric_exprs = {"_count": F.count("*"), "_size": F.sum(row_bytes), **measures}
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        ),
        folder,
    )
    metrics = {name: value or 0 for name, value in observation.get.items()}
    return MaterializedResult(
        materialized_df, metrics.pop("_count"), metrics.pop("_size"), metrics
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of ``value`` in an in-memory row, in bytes."""
    payload_bytes = lit(0)
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(_FIELD_BYTES),
        )
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        payload_bytes = _estimate_bytes(map_keys(value), keys_type) + _estimate_bytes(
            map_values(value), values_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value).cast("bigint") * _FIELD_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
    return zeroifnull(payload_bytes).cast("bigint") + _FIELD_BYTES
