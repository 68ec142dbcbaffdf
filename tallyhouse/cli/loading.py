"""Commands that modify the warehouse."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.cli.common import (
    EXIT_BAD_DATA,
    Commands,
    UsageError,
    add_command,
    add_warehouse_args,
    day,
    moment,
    open_warehouse,
)
from tallyhouse.functions.rules import LOOKBACK_DAYS
from tallyhouse.jobs import landing, refresh
from tallyhouse.jobs.build import BuildOptions, BuildReport, Checks, ChecksFailed, build
from tallyhouse.plans.models import MODELS
from tallyhouse.quality.loads import exposed_partitions
from tallyhouse.sources.schemas import DAILY_TABLES, INGESTION_DATE, RAW_TABLES


def register(subparsers: Commands) -> None:
    parser = add_command(subparsers, "land", _land)
    _add_source_args(parser)
    parser.add_argument(
        "--bootstrap",
        action="store_true",
        help="land products, sellers and geolocation whole",
    )
    parser.add_argument(
        "--date", type=day, help="the purchase day to land, as YYYY-MM-DD"
    )
    parser.add_argument(
        "--through",
        type=day,
        metavar="DATE",
        help="land every day from --date through this one",
    )

    parser = add_command(subparsers, "sync", _sync_catalog)
    add_warehouse_args(parser)
    parser.add_argument(
        "--all",
        action="store_true",
        help="sync the static tables as well as the daily ones",
    )
    parser.add_argument(
        "--models",
        action="store_true",
        help="also expose the models, such as marts.fct_orders",
    )
    parser.add_argument(
        "--confirm",
        type=day,
        metavar="DATE",
        help="print this partition's row count in each table",
    )

    parser = add_command(subparsers, "build", _build)
    add_warehouse_args(parser)
    _add_build_options(parser, needs_time=True)

    parser = add_command(subparsers, "refresh", _refresh)
    _add_source_args(parser)
    parser.add_argument(
        "--date", type=day, required=True, help="the purchase day, as YYYY-MM-DD"
    )
    _add_build_options(parser, needs_time=False)

    parser = add_command(subparsers, "backfill", _backfill)
    _add_source_args(parser)
    parser.add_argument(
        "--start",
        type=day,
        required=True,
        metavar="DATE",
        help="the first purchase day",
    )
    parser.add_argument(
        "--end",
        type=day,
        required=True,
        metavar="DATE",
        help="the last purchase day, included",
    )
    _add_build_options(parser, needs_time=False)

    add_warehouse_args(add_command(subparsers, "rebuild-history", _rebuild_history))


def _add_source_args(parser: ArgumentParser) -> None:
    add_warehouse_args(parser)
    parser.add_argument(
        "--source",
        required=True,
        help="a folder of <table>.csv, or a path pattern with {table}",
    )


def _add_build_options(parser: ArgumentParser, needs_time: bool) -> None:
    parser.add_argument(
        "--as-of",
        type=moment,
        required=needs_time,
        metavar="TIME",
        help="when customers are snapshot",
    )
    parser.add_argument(
        "--seed",
        metavar="CSV",
        help="the category translation; needed for the first build",
    )
    parser.add_argument(
        "--checks",
        choices=[mode.value for mode in Checks],
        default=Checks.BLOCK.value,
        help="whether failed checks block dependent models (default), are only reported, or are not run",
    )
    parser.add_argument(
        "--lookback-days",
        type=int,
        default=LOOKBACK_DAYS,
        metavar="N",
        help="days of purchases to recompute",
    )
    parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="recompute both facts from all raw data",
    )
    parser.add_argument(
        "--check-recent-only",
        action="store_true",
        help="check the merged days instead of all history",
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV exports into the raw zone: the static tables, one purchase date or a date range."""
    if not args.date and (args.through or not args.bootstrap):
        raise UsageError(
            "--through needs --date"
            if args.through
            else "land needs --date or --bootstrap"
        )
    _validate_date_range(args.date, args.through)
    raw_zone = open_warehouse(spark, args).raw
    row_counts = {}
    if args.bootstrap:
        row_counts |= landing.bootstrap(raw_zone, args.source)
    if args.date:
        row_counts |= landing.land_days(
            raw_zone, args.source, args.date, args.through or args.date
        )
    for table, row_count in row_counts.items():
        print(f"{table}: {row_count} rows")
    print(f"{len(row_counts)} tables written")


def _sync_catalog(spark: SparkSession, args: Namespace) -> None:
    """Register missing raw tables in the catalog and sync their partitions.

    The other commands keep the catalog they run against up to date. Use this to sync a different catalog.
    """
    warehouse = open_warehouse(spark, args)
    tables = RAW_TABLES if args.all else DAILY_TABLES
    warehouse.raw.declare()
    warehouse.raw.sync(tables)
    if args.models:
        warehouse.expose_models()
    if args.confirm:
        counts_df = exposed_partitions(warehouse.raw, tables).where(
            F.col(INGESTION_DATE) == args.confirm.isoformat()
        )
        counts_df.orderBy("source_table").show()


def _build(spark: SparkSession, args: Namespace) -> int:
    """Update all models from the raw zone and run the checks."""
    return _run_and_report(
        lambda: build(open_warehouse(spark, args), args.as_of, _get_build_options(args))
    )


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Run the daily job: ingest one purchase date, register its partitions, then build. Safe to retry."""
    warehouse = open_warehouse(spark, args)
    return _run_and_report(
        lambda: refresh.refresh_day(
            warehouse, args.source, args.date, _get_build_options(args), args.as_of
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> int:
    """Ingest a historical date range and merge it into the fact tables, regardless of the lookback window."""
    _validate_date_range(args.start, args.end)
    warehouse = open_warehouse(spark, args)
    return _run_and_report(
        lambda: refresh.backfill(
            warehouse,
            args.source,
            args.start,
            args.end,
            _get_build_options(args),
            args.as_of,
        )
    )


def _rebuild_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and overwrite the customer history as if a snapshot had been taken every midnight."""
    refresh.rebuild_history(open_warehouse(spark, args))


def _validate_date_range(start_date: date | None, end_date: date | None) -> None:
    if start_date and end_date and start_date > end_date:
        raise UsageError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )


def _get_build_options(args: Namespace) -> BuildOptions:
    return BuildOptions(
        args.seed,
        Checks(args.checks),
        args.lookback_days,
        args.full_refresh,
        args.check_recent_only,
    )


def _run_and_report(job: Callable[[], BuildReport]) -> int:
    """Run a build and print each model's status, even if blocking checks fail."""
    try:
        report, exit_code = job(), 0
    except ChecksFailed as error:
        report, exit_code = error.report, EXIT_BAD_DATA
    for name in MODELS:
        print(
            f"{report.status(name):8} {name} ({len(report.results.get(name, []))} checks)"
        )
        for result in report.failed_checks(name):
            print(
                f"{'':8}   {result.check_name} on {result.column_name}: {result.failures} failures"
            )
    for alert in report.alerts:
        change = f"{alert.previous_failures or 0} -> {alert.failures} failures"
        print(
            f"{'ALERT':8} {alert.check_name} on {alert.model_name}.{alert.column_name}: {change}"
        )
    return exit_code
