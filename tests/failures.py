"""Helpers for injecting failures into a job and tracking which files it changes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped(
    owner: object, step: str, after: bool = False, on_call: int = 1
) -> Iterator[None]:
    """Inject a failure before (or ``after``) call number ``on_call`` to ``owner.step`` and assert the block raises it."""
    original, calls = getattr(owner, step), []

    def inject_failure(*args, **kwargs):
        calls.append(step)
        if len(calls) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, step, inject_failure)
        yield


def with_failing_task(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra final partition whose task fails."""
    error_expr = raise_error(concat(lit(INJECTED_FAILURE_MESSAGE), col("id")))
    single_partition_df = df.sparkSession.range(1, numPartitions=1)
    return df.union(
        single_partition_df.select(*(error_expr.cast(dtype) for _, dtype in df.dtypes))
    )


def list_data_files(folder: str | Path) -> set[Path]:
    """Return the non-hidden files under ``folder``. Spark never reuses a file name, so rewrites appear as new paths."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        path
        for path in files
        if not any(part[0] in "._" for part in path.relative_to(folder).parts)
    }


@contextmanager
def changed_folders(folder: str | Path) -> Iterator[set[str]]:
    """Yield a set, populated on exit with the names of directories under ``folder`` that gained or lost a data file."""
    files_before = list_data_files(folder)
    changed_dirs = set()
    yield changed_dirs
    changed_dirs.update(
        path.parent.name for path in files_before ^ list_data_files(folder)
    )
