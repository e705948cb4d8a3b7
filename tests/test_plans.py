"""Test the entry points that span all layers: catalog table loads and inactive user erasure."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from clickmart import cli
from clickmart.gold.star import build_star, read_star
from clickmart.ingest.jobs import bronze_table
from clickmart.plans import catalog, retention
from clickmart.schemas import EVENT_FIELDS
from clickmart.silver.jobs import blacklist_table, rebuild_silver, silver_table
from clickmart.sources.tables import MissingTableError, ValidationError
from tests.compare import assert_rows_equal
from tests.failures import stopped
from tests.rows import at, day, raw, make_raw_df

ERASED_ROWS = [("gone", day(-91), 3, 2, 1, 2.5), ("", day(-91), 101, 0, 0, 0.0)]


@pytest.fixture
def filled(spark, lake):
    """Return a lakehouse built from two Bronze batches, with users on both sides of the retention cutoff."""
    expired = {"loaded_at": at(days=-90, seconds=-1)}
    recent = {"loaded_at": at(days=-90)}
    batches = {
        "first": [
            *(
                raw(kind, user_id="gone", **expired)
                for kind in ("view", "view", "purchase")
            ),
            raw(user_id="stays", **expired),
        ],
        "second": [
            *[raw(user_id="", **expired)] * 101,
            raw("cart", user_id="stays", **recent),
            raw(user_id=None),
        ],
    }
    for batch_id, rows in batches.items():
        bronze_table(lake).append_once(make_raw_df(spark, rows), batch_id)
    build_star(rebuild_silver(bronze_table(lake).read(spark), lake), lake)
    return lake


def test_catalog_tables_load_events_exactly_once_across_restart(spark, tmp_path):
    def write_inbox_file(file_name: str, *rows: dict) -> None:
        lines = (
            json.dumps({field: row[field] for field in EVENT_FIELDS}) for row in rows
        )
        (tmp_path / "inbox" / file_name).write_text("\n".join(lines))

    path_args = f"--inbox {tmp_path}/inbox --checkpoints {tmp_path}/positions --location {tmp_path}/tables"
    command = (
        f"catalog {path_args} --namespaces raw clean star --table-format orc".split()
    )
    (tmp_path / "inbox").mkdir()
    write_inbox_file("1.json", raw("purchase"), raw("purchase"))
    with stopped(DataFrameWriter, "insertInto", after=True):
        cli.main(command, spark)
    write_inbox_file("2.json", raw("purchase"), raw("purchase", user_session="second"))
    cli.main(command, spark)
    assert spark.table("raw.events_bronze").count() == 4
    assert_rows_equal(
        spark.table("clean.events_silver").select("user_session"), [("s",), ("second",)]
    )
    assert_rows_equal(
        spark.table("star.fact_daily_performance"), [(day(0), "acme", "skin", 5.0, 2)]
    )
    assert list((tmp_path / "tables" / "star").rglob("*.orc"))


def test_missing_catalog_input_raises(spark, tmp_path):
    layout = catalog.CatalogLayout(str(tmp_path), "default", "default", "default")
    with pytest.raises(MissingTableError):
        catalog.append_bronze(spark, str(tmp_path / "inbox"), layout)
    for step in (catalog.append_silver, catalog.replace_gold):
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            step(spark, layout)


def test_erasure_is_idempotent_across_failures_and_reruns(spark, filled):
    for after in (False, True):
        with stopped(retention, "rebuild_star", after):
            retention.erase_inactive_users(spark, filled)
    for _ in range(2):
        assert_rows_equal(retention.erase_inactive_users(spark, filled), ERASED_ROWS)
    assert_rows_equal(
        bronze_table(filled).read(spark).select("user_id"),
        [("stays",), ("stays",), (None,)],
    )
    assert_rows_equal(
        silver_table(filled).read(spark).select("user_id", "event_type"),
        [("stays", "view"), ("stays", "cart")],
    )
    tables = read_star(spark, filled)
    assert_rows_equal(tables["fact_user_funnel"], [(day(0), "p", "stays", 1, 1, 0)])
    assert (
        tables["fact_daily_performance"].isEmpty()
        and blacklist_table(filled).read(spark).isEmpty()
    )


def test_erasure_respects_retention_period_and_raises_if_incomplete(
    spark, filled, monkeypatch
):
    assert retention.erase_inactive_users(spark, filled, retention_days=91).isEmpty()
    monkeypatch.setattr(retention, "rebuild_star", lambda *_: None)
    with pytest.raises(
        ValidationError, match="dim_user, fact_rfm_segmentation, fact_user_funnel"
    ):
        retention.erase_inactive_users(spark, filled)
