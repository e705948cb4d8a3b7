"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import joins
from clickmart.session import build_session
from clickmart.sources.tables import Lakehouse
from tests.archives import write_edge_case_archive, write_empty_archive
from tests.compare import assert_rows_equal
from tests.rows import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a non-UTC time zone with DST. Results must not depend on the session time zone."""
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("clickmart tests", conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory of the sf0.001, sf0.01 and sf0.1 sample archives, or skip if ``TEST_DATA_DIR`` is unset."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case archive with ties, duplicates, nulls and hot keys."""
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to an archive of empty tables."""
    return write_empty_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def answer(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a helper that builds an archive from rows keyed by table name and runs a query on it with any extra args."""

    def run_query(
        query: Callable[..., DataFrame], *args: object, **tables: list
    ) -> DataFrame:
        return query(
            spark, write_archive(tmp_path_factory.mktemp("archive"), **tables), *args
        )

    return run_query


@pytest.fixture
def check(answer: Callable[..., DataFrame]) -> Callable[..., None]:
    """Return a helper that asserts a query produces the expected rows for the given typed events."""
    return lambda query, events, expected: assert_rows_equal(
        answer(query, typed_events=events), expected
    )


@pytest.fixture
def lake(tmp_path) -> Lakehouse:
    """Return an empty lakehouse."""
    return Lakehouse(str(tmp_path / "lake"))


@pytest.fixture
def without_broadcast(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins and lower the hot-key threshold so small inputs exercise the large-data code paths."""
    monkeypatch.setattr(joins, "HOT_ROWS", 20)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
