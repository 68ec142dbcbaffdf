"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit code is 0 on success, 1 if the job failed, 2 for invalid arguments and 3 if the job ran but found invalid or
stale data. A scheduler should retry only on 1.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import tallyhouse
from tallyhouse.cli import asking, learning, loading, streams
from tallyhouse.cli.common import UsageError, setting
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import scratch_scope


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=tallyhouse.__doc__)
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may repeat",
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    for module in (loading, asking, streams, learning):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Create a session if ``spark`` is not provided."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        with scratch_scope():
            return args.run(spark or build_session(dict(args.conf)), args) or 0
    except UsageError as error:
        parser.error(str(error))
