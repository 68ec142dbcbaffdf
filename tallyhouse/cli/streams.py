"""Command for running streaming jobs."""

from __future__ import annotations

from argparse import Namespace, RawDescriptionHelpFormatter
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.common import (
    Commands,
    UsageError,
    add_command,
    add_warehouse_args,
    open_warehouse,
)
from tallyhouse.plans.models import HISTORY
from tallyhouse.sources.feeds import FILES_PER_BATCH, read_feed
from tallyhouse.sources.schemas import FEED_TABLE
from tallyhouse.streaming.landing import FeedLanding
from tallyhouse.streaming.models import CustomerHistory, FactRefresh
from tallyhouse.streaming.monitor import QualityMonitor
from tallyhouse.streaming.reviews import ReviewMatch
from tallyhouse.streaming.totals import HourlyOrders, MonthlyGmv, SellerSales
from tallyhouse.streaming.tracker import OrderTracker

_FACT_TABLE = "fct_orders"

# Job name -> (job class, function that builds its ``start`` arguments from a feed reader and the warehouse).
STREAMS = {
    "raw_landing": (
        FeedLanding,
        lambda open_feed, warehouse: (open_feed(FEED_TABLE), warehouse.raw),
    ),
    "fact_refresh": (
        FactRefresh,
        lambda open_feed, warehouse: (
            open_feed(FEED_TABLE),
            warehouse.star(),
            warehouse.table(_FACT_TABLE),
            partial(warehouse.expose, _FACT_TABLE),
        ),
    ),
    "customer_history": (
        CustomerHistory,
        lambda open_feed, warehouse: (
            open_feed("customers"),
            warehouse.table(HISTORY),
            warehouse.star()["stg_customers"],
            partial(warehouse.expose, HISTORY),
        ),
    ),
    "monthly_gmv": (
        MonthlyGmv,
        lambda open_feed, warehouse: (open_feed(FEED_TABLE), warehouse.star()),
    ),
    "hourly_orders": (
        HourlyOrders,
        lambda open_feed, warehouse: (open_feed("orders"), warehouse.star()),
    ),
    "seller_sales": (
        SellerSales,
        lambda open_feed, warehouse: (open_feed("order_items"), warehouse.star()),
    ),
    "quality_monitor": (
        QualityMonitor,
        lambda open_feed, warehouse: (open_feed(FEED_TABLE), warehouse.star()),
    ),
    "order_review_match": (
        ReviewMatch,
        lambda open_feed, warehouse: (open_feed("orders"), open_feed("order_reviews")),
    ),
    "order_tracker": (
        OrderTracker,
        lambda open_feed, warehouse: (open_feed(FEED_TABLE),),
    ),
}


def register(subparsers: Commands) -> None:
    parser = add_command(subparsers, "stream", _run_stream)
    parser.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="one of the jobs listed below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {job_class.__doc__.splitlines()[0]}"
        for name, (job_class, _) in STREAMS.items()
    )
    add_warehouse_args(parser)
    parser.add_argument(
        "--feeds",
        required=True,
        metavar="DIR",
        help="holds a folder of arriving files per table",
    )
    parser.add_argument(
        "--state",
        required=True,
        metavar="DIR",
        help="the job's checkpoint and own tables",
    )
    parser.add_argument(
        "--interval", help='keep running with this trigger, such as "1 minute"'
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    parser.add_argument(
        "--spread",
        type=int,
        metavar="N",
        help="order_review_match: buckets of the arrival log",
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job. Without --interval, stop after processing all available data."""

    def open_feed(table: str) -> DataFrame:
        return read_feed(spark, f"{args.feeds}/{table}", table, args.files_per_batch)

    job_class, build_inputs = STREAMS[args.name]
    if args.spread is not None and (job_class is not ReviewMatch or args.spread < 1):
        raise UsageError(
            "--spread takes a positive number, and only for order_review_match"
        )
    options = {"spread": args.spread} if args.spread else {}
    query = job_class(spark, args.state, args.interval).start(
        *build_inputs(open_feed, open_warehouse(spark, args)), **options
    )
    query.awaitTermination()
