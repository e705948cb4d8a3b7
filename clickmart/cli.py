"""Command-line interface with one subcommand per job, for use by a scheduler. Failed jobs exit non-zero."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields, is_dataclass, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from clickmart.bronze.compaction import ROWS_PER_FILE, compact
from clickmart.config import BlacklistRules, IngestLimits, RetryPolicy, SegmentRules
from clickmart.gold.star import (
    compute_control_totals,
    rebuild_star,
    start_star_refresh,
    read_star,
)
from clickmart.ingest.jobs import bronze_table, load_inbox
from clickmart.measures.funnel import compute_rates_by_dimensions
from clickmart.measures.order_value import DRILLDOWN_LEVELS, compute_dashboard_aov
from clickmart.measures.segments import conversion
from clickmart.plans.catalog import CatalogLayout, load_catalog, table_totals
from clickmart.plans.ingest_cycle import run_ingest_cycle
from clickmart.plans.platform import run_platform
from clickmart.plans.retention import RETENTION_DAYS, erase_inactive_users
from clickmart.session import build_session
from clickmart.silver.incremental import (
    load_silver,
    get_next_run_no,
    repair_silver,
    start_continuous_load,
)
from clickmart.silver.jobs import (
    read_silver_stream,
    rebuild_silver,
    refresh_blacklists,
    silver_table,
    stream_silver,
)
from clickmart.silver.reports import reconcile
from clickmart.sources.archive import archive_ingest
from clickmart.sources.streams import drain
from clickmart.sources.tables import Lakehouse, Table
from clickmart.sources.topic import FolderTopic, KafkaTopic, Topic
from clickmart.streaming.blacklists import update_blacklists
from clickmart.streaming.dedup import start_bounded_dedup
from clickmart.streaming.funnel import start_cart_conversion, start_funnel_upsert
from clickmart.streaming.sales import start_hourly_sales, start_trending_products
from clickmart.streaming.visits import start_user_visits

Settings = TypeVar("Settings")

QUERY_PACKAGES = "ingest bronze silver gold measures analytics streaming sketches models plans".split()
# Maps each live table downstream of Silver to the function that starts its streaming query.
LIVE_TABLES = {
    "hourly_sales": start_hourly_sales,
    "trending_products": start_trending_products,
    "cart_conversions": start_cart_conversion,
    "user_visits": start_user_visits,
    "fact_user_funnel": start_funnel_upsert,
}
# Options shared by multiple subcommands.
SHARED_OPTIONS = {
    "--lake": {
        "required": True,
        "help": "the folder of the tables and stream positions",
    },
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "orc"],
        "help": "the tables' file format",
    },
    "--database": {"help": "a catalog database to register the tables in"},
    "--exports": {
        "required": True,
        "help": "the folder that CSV exports are dropped into",
    },
    "--topic": {
        "required": True,
        "help": "a folder, or with --kafka the name of a topic",
    },
    "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "--kafka-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
    },
    "--inbox": {"required": True, "help": "the folder of the JSON-lines files"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look for new rows this often, such as '1 minute'",
    },
    "--output": {
        "help": "a new folder for the whole result; without it, the first rows are printed"
    },
}
TOPIC_OPTIONS = ("--topic", "--kafka", "--kafka-option")
MAX_DISPLAY_ROWS = 100
# Parsers for query argument values, keyed by type annotation.
ARGUMENT_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "dt.date": dt.date.fromisoformat,
    "Sequence[dt.date]": lambda text: [
        dt.date.fromisoformat(date) for date in text.split(",") if date
    ],
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"clickmart.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_query_arguments(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into kwargs. Each name is a query parameter or a field of a dataclass parameter."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    kwargs = {}
    settings = {}
    for parameter in parameters:
        if is_dataclass(parameter.default):
            settings |= {
                field.name: (parameter, field.type)
                for field in fields(parameter.default)
            }
        else:
            settings[parameter.name] = parameter, parameter.annotation
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in settings:
            raise ValueError(
                f"{query.__name__} has no setting '{name}'. It has: {', '.join(settings) or 'none'}"
            )
        parameter, type_name = settings[name]
        value = ARGUMENT_PARSERS[type_name.removesuffix(" | None")](raw_value)
        if is_dataclass(parameter.default):
            value = replace(
                kwargs.get(parameter.name, parameter.default), **{name: value}
            )
        kwargs[parameter.name] = value
    return kwargs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand in ``argv`` (default: ``sys.argv``), creating a session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickmart").setLevel(logging.INFO)
    with (
        nullcontext(spark) if spark else build_session(f"clickmart {args.command}")
    ) as session:
        args.run(session, args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish new CSV exports to the topic, then drain the topic into the inbox."""
    limits = _settings_from_args(IngestLimits, args)
    retry_policy = _settings_from_args(RetryPolicy, args)
    run_ingest_cycle(
        spark,
        args.exports,
        _topic_from_args(args),
        args.inbox,
        _lakehouse_from_args(args),
        limits,
        retry_policy,
    )


def _bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new inbox files to Bronze."""
    load_inbox(
        spark,
        args.inbox,
        _lakehouse_from_args(args),
        _settings_from_args(IngestLimits, args),
    )


def _silver_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild Silver by cleaning the full Bronze table."""
    lake = _lakehouse_from_args(args)
    rebuild_silver(
        _require_bronze_table(spark, lake).read(spark),
        lake,
        _settings_from_args(BlacklistRules, args),
    )


def _silver_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new Bronze rows to Silver, using streaming state to deduplicate events."""
    lake = _lakehouse_from_args(args)
    rules = _settings_from_args(BlacklistRules, args)
    bronze_stream = _require_bronze_table(spark, lake).stream(spark)
    bronze_df = _require_bronze_table(spark, lake).read(spark)
    blacklists = (
        update_blacklists(bronze_stream, lake, rules)
        if args.running_counts
        else refresh_blacklists(bronze_df, lake, rules)
    )
    stream_silver(bronze_stream, blacklists, bronze_df, lake)


def _silver_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new Bronze rows to a date-partitioned Silver table that needs no streaming state and supports repair."""
    lake = _lakehouse_from_args(args)
    rules = _settings_from_args(BlacklistRules, args)
    if args.every:
        drain(
            start_continuous_load(
                _require_bronze_table(spark, lake).stream(spark),
                lake,
                rules,
                args.every,
            )
        )
    else:
        load_silver(
            spark,
            _require_bronze_table(spark, lake),
            lake,
            get_next_run_no(spark, lake),
            rules,
        )


def _silver_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reapply the current blacklists to the table written by silver-load."""
    lake = _lakehouse_from_args(args)
    rules = _settings_from_args(BlacklistRules, args)
    changes = repair_silver(
        _require_bronze_table(spark, lake).read(spark),
        lake,
        get_next_run_no(spark, lake),
        rules,
    )
    changes.groupBy("change_kind").count().show()


def _gold_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star schema from the full Silver table and print its control totals."""
    lake = _lakehouse_from_args(args)
    compute_control_totals(
        rebuild_star(
            spark, silver_table(lake), lake, _settings_from_args(SegmentRules, args)
        )
    ).show(truncate=False)


def _gold_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge what silver-stream has appended into the star schema, and print its control totals."""
    lake = _lakehouse_from_args(args)
    drain(
        start_star_refresh(
            read_silver_stream(spark, lake),
            lake,
            _settings_from_args(SegmentRules, args),
            args.every,
        )
    )
    compute_control_totals(read_star(spark, lake)).show(truncate=False)


def _platform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drain the topic into Bronze, refresh all downstream layers, and print the control totals."""
    settings = (
        _settings_from_args(cls, args)
        for cls in (IngestLimits, BlacklistRules, SegmentRules)
    )
    star = run_platform(
        spark,
        _topic_from_args(args),
        _lakehouse_from_args(args),
        *settings,
        incremental=args.incremental,
    )
    compute_control_totals(star).show(truncate=False)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new inbox files into Bronze, Silver and Gold catalog tables of any format, and print their totals."""
    layout = CatalogLayout(
        args.checkpoints, *args.namespaces, args.table_format, args.location
    )
    settings = (
        _settings_from_args(cls, args)
        for cls in (IngestLimits, BlacklistRules, SegmentRules)
    )
    load_catalog(spark, args.inbox, layout, *settings)
    table_totals(spark, layout).show(truncate=False)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase long-inactive users from Bronze, Silver and the star schema, and report the erasure log."""
    _output_result(
        erase_inactive_users(
            spark,
            _lakehouse_from_args(args),
            args.retention_days,
            _settings_from_args(SegmentRules, args),
        ),
        args,
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a live table up to date with what silver-stream has appended."""
    lake = _lakehouse_from_args(args)
    drain(
        LIVE_TABLES[args.table](read_silver_stream(spark, lake), lake, every=args.every)
    )


def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate raw events that reached Bronze within a day, and quarantine the other rows."""
    lake = _lakehouse_from_args(args)
    drain(
        *start_bounded_dedup(
            _require_bronze_table(spark, lake).stream(spark), lake, every=args.every
        )
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted copy of Bronze with few files per event date."""
    lake = _lakehouse_from_args(args)
    compact(_require_bronze_table(spark, lake).read(spark), lake, args.rows_per_file)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store snapshots of the exports, the topic and the inbox in the lakehouse, for the ingest audits."""
    archive_ingest(spark, args.exports, _topic_from_args(args), args.inbox, args.lake)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report Bronze and Silver row counts by month."""
    lake = _lakehouse_from_args(args)
    bronze = _require_bronze_table(spark, lake)
    silver = silver_table(lake).required(spark)
    _output_result(reconcile(bronze.read(spark), silver.read(spark)), args)


def _aov(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report GMV, orders and average order value from the daily sales fact table."""
    daily_sales = read_star(spark, _lakehouse_from_args(args))["fact_daily_performance"]
    _output_result(
        compute_dashboard_aov(daily_sales, args.by).orderBy("gmv", ascending=False),
        args,
    )


def _funnel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report views, carts, purchases and conversion rates from the funnel fact table."""
    star = read_star(spark, _lakehouse_from_args(args))
    _output_result(
        compute_rates_by_dimensions(star["fact_user_funnel"], star, args.by).orderBy(
            "views", ascending=False
        ),
        args,
    )


def _conversion(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report funnel conversion by customer segment from the fact tables."""
    star = read_star(spark, _lakehouse_from_args(args))
    _output_result(
        conversion(star["fact_user_funnel"], star["fact_rfm_segmentation"]), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the listed queries against a lakehouse or an archive."""
    query = discover_queries()[args.name]
    _output_result(
        query(spark, args.data, **parse_query_arguments(query, args.set)), args
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickmart", description="Clickstream jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str, settings: Sequence[type] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **SHARED_OPTIONS[option])
        for field in (field for cls in settings for field in fields(cls)):
            flag = f"--{field.name.replace('_', '-')}"
            arg_type = int if field.type == "int" else float
            subparser.add_argument(
                flag,
                type=arg_type,
                default=field.default,
                metavar="N",
                help="default: %(default)s",
            )
        return subparser

    def add_job(
        name: str, handler: Callable, *options: str, settings: Sequence[type] = ()
    ) -> argparse.ArgumentParser:
        return add_command(
            name,
            handler,
            "--lake",
            "--format",
            "--database",
            *options,
            settings=settings,
        )

    add_job(
        "ingest",
        _ingest,
        "--exports",
        *TOPIC_OPTIONS,
        "--inbox",
        settings=[IngestLimits, RetryPolicy],
    )
    add_job("bronze", _bronze, "--inbox", settings=[IngestLimits])
    add_job("silver-rebuild", _silver_rebuild, settings=[BlacklistRules])
    stream_parser = add_job("silver-stream", _silver_stream, settings=[BlacklistRules])
    stream_parser.add_argument(
        "--running-counts",
        action="store_true",
        help="update the blacklists from the new rows alone",
    )
    add_job("silver-load", _silver_load, "--every", settings=[BlacklistRules])
    add_job("silver-repair", _silver_repair, settings=[BlacklistRules])
    add_job("gold-rebuild", _gold_rebuild, settings=[SegmentRules])
    add_job("gold-refresh", _gold_refresh, "--every", settings=[SegmentRules])
    platform_parser = add_job(
        "platform",
        _platform,
        *TOPIC_OPTIONS,
        settings=[IngestLimits, BlacklistRules, SegmentRules],
    )
    platform_parser.add_argument(
        "--incremental",
        action="store_true",
        help="take only new rows instead of rebuilding",
    )
    catalog_parser = add_command(
        "catalog",
        _catalog,
        "--inbox",
        settings=[IngestLimits, BlacklistRules, SegmentRules],
    )
    catalog_parser.add_argument(
        "--checkpoints", required=True, help="the folder of the stream positions"
    )
    catalog_parser.add_argument(
        "--namespaces",
        nargs=3,
        default=["bronze", "silver", "gold"],
        help="one for each layer",
    )
    catalog_parser.add_argument(
        "--table-format",
        default="parquet",
        help="any format that the session can create tables in",
    )
    catalog_parser.add_argument(
        "--location", help="the folder under which new namespaces are created"
    )
    erase_parser = add_job("erase", _erase, "--output", settings=[SegmentRules])
    erase_parser.add_argument(
        "--retention-days",
        type=int,
        default=RETENTION_DAYS,
        metavar="N",
        help="default: %(default)s",
    )
    add_job("follow", _follow, "--every").add_argument("table", choices=LIVE_TABLES)
    add_job("dedup", _dedup, "--every")
    add_job("compact", _compact).add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, metavar="N"
    )
    add_command("archive", _archive, "--lake", "--exports", *TOPIC_OPTIONS, "--inbox")
    add_job("reconcile", _reconcile, "--output")
    add_job("aov", _aov, "--output").add_argument(
        "--by", nargs="+", default=[], choices=[*DRILLDOWN_LEVELS, "date_key"]
    )
    add_job("funnel", _funnel, "--output").add_argument(
        "--by", nargs="+", default=[], help="columns of any dimensions"
    )
    add_job("conversion", _conversion, "--output")

    subparsers.add_parser("list", help="List the queries.")
    query_parser = add_command("query", _query, "--output")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data",
        required=True,
        help="the folder of a Parquet lakehouse or of an archive",
    )
    query_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="such as training_end=2025-02-01",
    )
    return parser


def _settings_from_args(
    settings_cls: type[Settings], args: argparse.Namespace
) -> Settings:
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _lakehouse_from_args(args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(args.lake, args.format, args.database)


def _require_bronze_table(spark: SparkSession, lake: Lakehouse) -> Table:
    return bronze_table(lake).required(spark)


def _topic_from_args(args: argparse.Namespace) -> Topic:
    return (
        KafkaTopic(args.kafka, args.topic, dict(args.kafka_option))
        if args.kafka
        else FolderTopic(args.topic)
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
