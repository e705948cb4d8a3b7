"""End-to-end tests for the CLI commands, invoked on real directories as a scheduler would run them."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from clickmart import cli
from clickmart.config import BlacklistRules
from clickmart.silver.jobs import silver_table
from clickmart.sources.tables import MissingTableError
from tests.compare import assert_rows_equal
from tests.rows import (
    at,
    csv_line,
    day,
    event,
    raw,
    write_archive,
    write_export,
    format_event_time,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding arguments like @lake to paths under ``tmp_path``."""

    def run_command(command: str) -> None:
        cli.main(
            [
                str(tmp_path / arg[1:]) if arg.startswith("@") else arg
                for arg in command.split()
            ],
            spark,
        )

    return run_command


@pytest.fixture
def deliver(run, tmp_path):
    """Return a function that writes a CSV export and ingests it into Bronze."""

    def ingest_export(file_name: str, *rows: dict) -> None:
        write_export(tmp_path / "exports" / file_name, map(csv_line, rows))
        run(
            "ingest --lake @lake --exports @exports --topic @topic --inbox @inbox --delay-seconds 0"
        )
        run("bronze --lake @lake --inbox @inbox")

    return ingest_export


@pytest.fixture
def report(run, spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its output as a DataFrame."""

    def run_report(command: str):
        output_path = str(tmp_path_factory.mktemp("report") / "rows")
        run(f"{command} --output {output_path}")
        return spark.read.parquet(output_path)

    return run_report


def test_streaming_deployment_from_exports_to_reports(
    spark, lake, run, deliver, report
):
    order = raw("purchase")
    loads = {
        "1.csv": [order, raw(), *[raw(user_id="bot", user_session="b")] * 4],
        "2.csv": [
            order,
            raw(
                "purchase",
                event_time=format_event_time(at(days=31)),
                user_session="second",
                price="7.5",
            ),
        ],
    }
    for file_name, rows in loads.items():
        deliver(file_name, *rows)
        run("silver-stream --lake @lake --running-counts --max-clicks-per-session 3")
        run("gold-refresh --lake @lake")
        run("follow hourly_sales --lake @lake")
    assert_rows_equal(
        report("reconcile --lake @lake"), [("2024-01", 7, 2, 5), ("2024-02", 1, 1, 0)]
    )
    assert_rows_equal(report("aov --lake @lake"), [(10.0, 2, 5.0)])
    funnel_df = report("funnel --lake @lake --by month brand").select(
        "month", "brand", "purchases", "view_to_order"
    )
    assert_rows_equal(funnel_df, [(1, "acme", 1, 1.0), (2, "acme", 1, None)])
    assert_rows_equal(
        report("conversion --lake @lake").select("customer_segment", "view_to_order"),
        [("Regular", 2.0)],
    )
    assert_rows_equal(
        spark.read.parquet(lake.folder("hourly_sales")).select("gmv"), [(2.5,), (7.5,)]
    )
    assert_rows_equal(
        report("query stream_user_visits --data @lake").select("events"), [(2,), (1,)]
    )
    with pytest.raises(ValueError, match="maintained by"):
        run("follow fact_user_funnel --lake @lake")


def test_batch_deployment_and_direct_lake_queries(
    spark, lake, run, deliver, report, tmp_path
):
    deliver(
        "1.csv",
        raw("purchase"),
        raw("purchase"),
        raw("purchase", brand="Other", price="4"),
    )
    run("silver-rebuild --lake @lake")
    run("gold-rebuild --lake @lake")
    run("compact --lake @lake")
    run("dedup --lake @lake")
    assert_rows_equal(
        report("aov --lake @lake --by month brand"),
        [(1, "acme", 2.5, 1, 2.5), (1, "other", 4.0, 1, 4.0)],
    )
    assert_rows_equal(
        report("query dim_user_upsert --data @lake").select(
            "user_id", "first_purchase_date"
        ),
        [("u", day(0))],
    )
    assert_rows_equal(
        report("query duplicate_deliveries --data @lake").select("copies"), [(2,)]
    )
    assert [
        spark.read.parquet(lake.folder(name)).count()
        for name in ("bronze_by_date", "untimely_events")
    ] == [3, 3]
    write_export(
        tmp_path / "exports" / "unsent.csv", [csv_line(raw(user_id="waiting"))]
    )
    run("archive --lake @lake --exports @exports --topic @topic --inbox @inbox")
    audit_df = report("query delivery_audit --data @lake")
    assert_rows_equal(
        audit_df.select("user_id", "export_copies", "topic_copies", "inbox_copies"),
        [("waiting", 1, 0, 0)],
    )


def test_silver_repair_removes_blacklisted_users_after_load(spark, lake, run, deliver):
    deliver("1.csv", raw(), raw("cart"), raw(user_id="calm"))
    run("silver-load --lake @lake")
    run("silver-repair --lake @lake --max-clicks-per-session 1")
    assert_rows_equal(silver_table(lake).read(spark).select("user_id"), [("calm",)])


def test_platform_writes_catalog_tables_idempotently(spark, run, tmp_path):
    write_export(tmp_path / "exports" / "1.csv", [csv_line(raw("purchase"))])
    run(
        "ingest --lake @lake --format orc --exports @exports --topic @topic --inbox @inbox --delay-seconds 0"
    )
    spark.sql("CREATE DATABASE platform")
    for _ in range(2):
        run("platform --lake @lake --format orc --database platform --topic @topic")
        assert_rows_equal(
            spark.table("platform.monthly_reconciliation"), [("2024-01", 1, 1, 0)]
        )
        assert_rows_equal(
            spark.table("platform.fact_rfm_segmentation"),
            [("u", 0, 1, 2.5, day(0), "Newbie")],
        )


def test_incremental_platform_processes_each_event_once(run, report, tmp_path):
    for file_name, session in [("1.csv", "first"), ("2.csv", "second")]:
        rows = [raw("purchase"), raw("purchase", user_session=session)]
        write_export(tmp_path / "exports" / file_name, map(csv_line, rows))
        run(
            "ingest --lake @lake --exports @exports --topic @topic --inbox @inbox --delay-seconds 0"
        )
        run("platform --lake @lake --topic @topic --incremental")
    assert_rows_equal(report("aov --lake @lake"), [(7.5, 3, 2.5)])


@pytest.mark.parametrize(
    "command",
    ["bronze --inbox @inbox", "silver-rebuild", "silver-stream", "gold-rebuild", "aov"],
)
def test_missing_input_raises(run, command):
    with pytest.raises(MissingTableError):
        run(f"{command} --lake @lake")


def test_model_uses_configured_training_end_date(report, tmp_path):
    carts = [
        event("cart", at(days=400 + n % 2), user_session=str(n), price=n + 1.0)
        for n in range(40)
    ]
    write_archive(
        tmp_path,
        typed_events=[
            *carts,
            *(cart | {"event_type": "purchase"} for cart in carts[20:]),
        ],
    )
    scored_df = report(
        f"query cart_purchase_propensity --data {tmp_path} --set training_end={day(401)}"
    )
    assert [row.purchased for row in scored_df.orderBy("probability").collect()] == [
        False
    ] * 10 + [True] * 10


def test_settings_are_parsed_into_query_arguments_and_rule_fields():
    query = cli.discover_queries()["silver_incremental_runs"]
    settings = [
        "load_starts=2024-01-01,2024-01-03",
        "max_blind_carts=7",
        "max_clicks_per_session=1.5",
    ]
    assert cli.parse_query_arguments(query, settings) == {
        "load_starts": [day(0), day(2)],
        "rules": BlacklistRules(1.5, 7),
    }
    with pytest.raises(ValueError, match="no setting 'speed'"):
        cli.parse_query_arguments(query, ["speed=1"])


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(cli.discover_queries())


def test_docs_list_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"\*\*`(\w+)`\*\*", query_docs)) == sorted(
        cli.discover_queries()
    )
