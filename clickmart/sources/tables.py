"""File-based tables stored as plain directories that any Spark reader can load.

Rows are replaced with Spark's dynamic partition overwrite, which writes to a staging directory and swaps partitions
once all tasks succeed, so a failed write preserves existing data. Unpartitioned tables use one synthetic partition.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickmart.session import default_settings
from clickmart.sources.files import Files
from clickmart.workspace import (
    SPLITTABLE_PARQUET_OPTIONS,
    create_temp_folder,
    materialize,
    temporary_folder,
)

# Spark's placeholder for null partition values in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# By default, a file stream skips files over a week older than the newest one, such as files restored from a backup.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Small writes spanning many dates are dominated by per-file overhead, so they still benefit from parallel tasks.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
# Per-column Parquet features that are enabled by default and add overhead for every value written.
_PARQUET_COLUMN_OPTION_KEYS = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
    "parquet.size.statistics.enabled",
)
# Synthetic partition used for unpartitioned tables.
_WHOLE_COLUMN, _WHOLE_VALUE = "table_part", "all"
_UNPARTITIONED_FOLDER = f"{_WHOLE_COLUMN}={_WHOLE_VALUE}"


class MissingTableError(FileNotFoundError):
    """Raised when an input table does not exist or has never been written successfully."""


class ValidationError(RuntimeError):
    """Raised when a stored table does not match the data written to it or violates a constraint."""


@dataclass(frozen=True)
class Table:
    """A table stored in the directory ``path``.

    If ``schema`` is set, a table that was never written reads as empty, which suits job state; use ``required`` for
    job inputs. Partition values are the dates in the first ``partition_by`` column, formatted as ``yyyy-MM-dd``.
    If ``catalog_name`` is set, every write also registers the table under that name for SQL and BI tools.
    ``plain_columns`` skip Parquet dictionary encoding and statistics, which add cost with little benefit for random IDs.
    """

    path: str
    schema: StructType | str | None = None
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    max_rows_per_file: int | None = None
    catalog_name: str | None = None
    plain_columns: tuple[str, ...] = ()

    def required(self, spark: SparkSession) -> Table:
        """Return this table, or raise ``MissingTableError`` if no write (even an empty one) has ever completed."""
        files = Files(spark)
        if not files.exists(f"{self.path}/_SUCCESS") and not files.first_data_entry(
            self.path
        ):
            raise MissingTableError(f"There is no finished table at {self.path}")
        return self

    def declare(self, spark: SparkSession) -> None:
        """Write a ``_SUCCESS`` marker to record that the producing job finished, even if it wrote no rows."""
        if not Files(spark).exists(f"{self.path}/_SUCCESS"):
            Files(spark).write_bytes(f"{self.path}/_SUCCESS", b"")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""
        if self.schema is None:
            return self._configure(spark.read).load(self.path)
        return self._read_paths(
            spark, [self.path] if Files(spark).exists(self.path) else []
        )

    def read_partitions(
        self, spark: SparkSession, values: Iterable[str | None]
    ) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        return self.read_folders(spark, map(self._folder_name, values))

    def read_folders(self, spark: SparkSession, names: Iterable[str]) -> DataFrame:
        """Read the named subdirectories of the table, skipping any that do not exist."""
        existing_names = Files(spark).names_in(self.path).intersection(names)
        return self._read_paths(
            spark, [f"{self.path}/{name}" for name in sorted(existing_names)]
        )

    def stored_partitions(self, spark: SparkSession) -> set[str | None]:
        """Return the values of all existing partition directories."""
        prefix = f"{self.partition_by[0]}="
        values = (
            name.removeprefix(prefix)
            for name in Files(spark).names_in(self.path)
            if name.startswith(prefix)
        )
        return {None if value == NULL_PARTITION else value for value in values}

    def has_loose_files(self, spark: SparkSession) -> bool:
        """Return whether the table root directly contains data files, e.g. from an external writer."""
        return any(is_file for _, is_file in Files(spark).data_entries(self.path))

    def stream(self, spark: SparkSession, **options: object) -> DataFrame:
        """Read the table as a stream that processes each file once. ``options`` are passed to Spark's file source."""
        Files(spark).make_folder(self.path)
        schema = self.schema or self.read(spark).schema
        return (
            self._configure(spark.readStream)
            .schema(schema)
            .load(self.path, **UNLIMITED_FILE_AGE_OPTIONS, **options)
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return its new contents. A failed write preserves the existing rows."""
        spark = df.sparkSession
        typed_table = replace(self, schema=df.schema)
        if self.has_loose_files(spark):
            # Root-level files can only be overwritten in place, so materialize the new rows first.
            with temporary_folder(spark, "overwrite") as folder:
                staged_df = self._gathered(materialize(df, folder))
                self._save_parts(
                    staged_df, "overwrite", partitionOverwriteMode="static"
                )
        else:
            sentinel_files = self.witnesses(spark)
            self.replace_partitions(df)
            typed_table.empty_folders(spark, self.unchanged(spark, sentinel_files))
        return typed_table.read(spark)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table. Not idempotent: repeated calls write duplicates."""
        # Use a unique attempt ID. With the default of 0, this job would also commit files left behind by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._save_parts(self._gathered(df), "append", **attempt_options)

    def append_once(self, df: DataFrame, batch_name: str) -> bool:
        """Idempotently append a named batch to an unpartitioned table, and return whether the batch was new.

        Files are staged, then moved into place and never rewritten, so a downstream stream
        sees each row exactly once even if the writer restarts.
        """
        files = Files(df.sparkSession)
        staging_path = f"{self.path}/_incoming/{batch_name}"
        target_path = f"{self.path}/{batch_name}"
        is_new = not files.exists(target_path)
        if is_new:
            self._save(df, staging_path, "overwrite")
            files.move(staging_path, target_path)
        else:
            # Object stores move directories file by file, so finish any move that was interrupted.
            for name in files.names_in(staging_path) - files.names_in(target_path):
                files.move(f"{staging_path}/{name}", f"{target_path}/{name}")
        self.register(df)
        return is_new

    def replace_partitions(
        self, df: DataFrame, retained_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched.

        ``retained_df`` holds existing rows to carry over. They are already grouped by partition and are not shuffled.
        """
        output_df = (
            self._gathered(df)
            if retained_df is None
            else retained_df.unionByName(self._gathered(df))
        )
        self._save_parts(output_df, "overwrite", partitionOverwriteMode="dynamic")
        self.declare(df.sparkSession)

    def witnesses(
        self, spark: SparkSession, values: Iterable[str | None] | None = None
    ) -> dict[str, str | None]:
        """Map each given partition's directory (all by default) to one of its file names, or None if it has none.

        Spark never reuses file names, so these files act as sentinels for detecting overwritten directories.
        """
        files = Files(spark)
        if values is None:
            folders = [name for name, _ in files.data_entries(self.path)] + [
                _UNPARTITIONED_FOLDER
            ] * (not self.partition_by)
        else:
            folders = map(self._folder_name, values)
        return {
            folder: files.first_data_entry(f"{self.path}/{folder}")
            for folder in folders
        }

    def unchanged(
        self, spark: SparkSession, sentinel_files: Mapping[str, str | None]
    ) -> list[str]:
        """Return the directories that have not been overwritten since ``witnesses`` recorded ``sentinel_files``."""
        files = Files(spark)

        def is_unchanged(folder: str, sentinel: str | None) -> bool:
            return (
                files.exists(f"{folder}/{sentinel}")
                if sentinel
                else not files.first_data_entry(folder)
            )

        return [
            name
            for name, sentinel in sentinel_files.items()
            if is_unchanged(f"{self.path}/{name}", sentinel)
        ]

    def empty_folders(self, spark: SparkSession, folders: Iterable[str]) -> None:
        """Truncate the given directories, since ``replace_partitions`` cannot write an empty partition."""
        for folder in folders:
            self._save(
                self._read_paths(spark, []).drop(*self.partition_by),
                f"{self.path}/{folder}",
                "overwrite",
            )
            if self.catalog_name:
                spark.catalog.refreshTable(self.catalog_name)

    def register(self, df: DataFrame) -> None:
        """Create or refresh the table's catalog entry after writing ``df``. No-op without a ``catalog_name``."""
        if self.catalog_name is None:
            return
        spark = df.sparkSession
        layout_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else "OPTIONS (recursiveFileLookup true)"
        )
        columns_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({columns_ddl}) USING {self.format} {layout_clause} LOCATION :path",
            args={"path": self.path},
        )
        if self.partition_by:
            spark.sql(f"REPAIR TABLE {self.catalog_name} SYNC PARTITIONS")
        spark.catalog.refreshTable(self.catalog_name)

    def _configure(self, reader):
        return reader.format(self.format).option(
            "recursiveFileLookup", not self.partition_by
        )

    def _read_paths(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        reader = self._configure(spark.read).schema(schema)
        if paths and self.partition_by:
            reader = reader.option("basePath", self.path)
        return reader.load(paths).select(*schema.names)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition columns to avoid small files. Large partitions are split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _save_parts(self, df: DataFrame, mode: str, **options: object) -> None:
        if self.partition_by:
            with default_settings(df.sparkSession, _SMALL_WRITE_SETTINGS):
                self._save(
                    df, self.path, mode, partitionBy=list(self.partition_by), **options
                )
        else:
            partitioned_df = df.withColumn(_WHOLE_COLUMN, lit(_WHOLE_VALUE))
            self._save(
                partitioned_df, self.path, mode, partitionBy=_WHOLE_COLUMN, **options
            )
        self.register(df)

    def _save(self, df: DataFrame, folder: str, mode: str, **options: object) -> None:
        if self.max_rows_per_file:
            options["maxRecordsPerFile"] = self.max_rows_per_file
        options |= {
            f"{option_key}#{column}": False
            for option_key in _PARQUET_COLUMN_OPTION_KEYS
            for column in self.plain_columns
        }
        df.write.save(
            folder, self.format, mode, **options, **SPLITTABLE_PARQUET_OPTIONS
        )

    def _folder_name(self, value: str | None) -> str:
        return f"{self.partition_by[0]}={value or NULL_PARTITION}"


@dataclass(frozen=True)
class Lakehouse:
    """The root directory for a deployment's tables and streaming checkpoints.

    If ``database`` names an existing catalog database, the tables are registered in it as they are written.
    """

    root: str
    format: str = "parquet"
    database: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the session's temporary workspace, which lasts until the application ends."""
        return cls(create_temp_folder(spark, "lake"))

    def table(
        self, name: str, schema: StructType | str | None = None, *partition_by: str
    ) -> Table:
        catalog_name = f"{self.database}.{name}" if self.database else None
        return Table(
            self.folder(name),
            schema,
            partition_by,
            self.format,
            catalog_name=catalog_name,
        )

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"

    def claim(self, spark: SparkSession, layer: str, method: str) -> None:
        """Record which ``method`` maintains ``layer``, or raise ``ValueError`` if another is already recorded.

        Each method has its own storage layout and state, so mixing methods would duplicate or lose rows.
        """
        files = Files(spark)
        marker_path = f"{self.root}/_{layer}_method"
        existing_method = files.read_note(marker_path)
        if existing_method is None:
            files.write_note(marker_path, method)
        elif existing_method != method:
            raise ValueError(
                f"{layer.title()} in {self.root} is maintained by method '{existing_method}', not '{method}'"
            )


def collect_partition_values(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct dates in ``column`` as partition value strings. The date range bounds the result size."""
    dates_df = df.select(column).distinct()
    return [
        row[0] for row in dates_df.select(dates_df[column].cast("string")).collect()
    ]


def in_partitions(column: str, values: Collection[str | None]) -> Column:
    """Return a predicate matching the date ``column`` against ``values`` from ``collect_partition_values``."""
    matches_date = col(column).isin(
        [lit(value).cast("date") for value in values if value]
    )
    return matches_date | col(column).isNull() if None in values else matches_date
