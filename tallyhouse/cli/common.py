"""Shared argument parsing and output helpers for CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import parse_day
from tallyhouse.plans.warehouse import Warehouse

EXIT_BAD_DATA = 3

Command = Callable[[SparkSession, Namespace], int | None]


class Commands(Protocol):
    """Interface of the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs) -> ArgumentParser: ...


class UsageError(Exception):
    """Raised when individually valid arguments form an invalid combination."""


def add_command(subparsers: Commands, name: str, handler: Command) -> ArgumentParser:
    """Add a subcommand, using the docstring of ``handler`` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo:
        raise ArgumentTypeError(f"the warehouse's times have no zone, got {text!r}")
    return parsed


def setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def add_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, metavar="DIR", help="the warehouse's root folder"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the names of its catalog databases"
    )


def open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, prefix=args.prefix)


def add_data_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="a built warehouse or a folder of Parquet exports",
    )


def add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="write the whole result to this new folder as Parquet",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="rows to print without --output (default 50)",
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame as Parquet if ``--output`` is set; otherwise print its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
