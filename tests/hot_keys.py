"""Run queries on synthetic tables whose hot keys hold a third of the rows, and measure task skew.

This needs an event log, so it runs in its own session: ``python -m tests.hot_keys <new folder>`` prints the result as
JSON. Broadcast joins are disabled and the partition split thresholds are scaled down, so that Spark plans the small
tables as it would large ones.
"""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyhouse.learning.recommendations import product_recommendations
from tallyhouse.plans.queries import (
    dim_geolocation,
    orders_address_as_of,
    scd_customers,
)
from tallyhouse.plans.star import Star
from tallyhouse.plans.warehouse import open_star
from tallyhouse.quality.check_reports import dq_staging_report
from tallyhouse.reports.bundles import linked_order_groups
from tallyhouse.reports.customers import customer_order_sequence
from tallyhouse.reports.sellers import seller_sales_ledger
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.schemas import COLUMNS, SEED
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.reviews import ReviewMatch
from tallyhouse.streaming.totals import HourlyOrders
from tests.marketplace import frame

ROWS = 90_000
HOT_ROWS = ROWS // 3
PARTITIONS = 16

MONTH_ROWS = 10_000
UNTOUCHED_MONTHS = (1, 20)

# Property that tags each stage with its query. Streaming queries overwrite Spark's built-in job group.
_JOB_GROUP = "measured.query"


def _run_stream_job(
    job_class: type[StreamJob],
    spark: SparkSession,
    folder: str,
    feeds: list[str],
    *static_inputs: Star,
) -> DataFrame:
    job = job_class(spark, f"{folder}/{job_class.__name__}")
    streams = (
        read_feed(spark, Exports(spark, folder).path(table), table) for table in feeds
    )
    job.start(*streams, *static_inputs).awaitTermination()
    return job.read()


def _review_match(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order-review stream join with all hot reviews pointing to a single order."""
    exports = Exports(spark, folder)
    skewed_exports = Exports(spark, f"{folder}/hot_order")
    skewed_exports.create("orders", exports.read("orders"))
    reviews = exports.read("order_reviews").withColumn(
        "review_creation_date", F.lit("2017-01-09")
    )
    skewed_exports.create(
        "order_reviews",
        reviews.withColumns(
            {"order_id": F.col("review_id"), "review_id": F.col("order_id")}
        ),
    )
    return _run_stream_job(
        ReviewMatch, spark, skewed_exports.folder, ["orders", "order_reviews"]
    )


QUERIES = {
    "dq_staging_report": dq_staging_report,
    "orders_address_as_of": orders_address_as_of,
    "customer_order_sequence": customer_order_sequence,
    "seller_sales_ledger": seller_sales_ledger,
    "dim_geolocation": dim_geolocation,
    "linked_order_groups": linked_order_groups,
    "product_recommendations": product_recommendations,
    "review_match": _review_match,
    "hourly_orders": lambda spark, folder: _run_stream_job(
        HourlyOrders, spark, folder, ["orders"], open_star(spark, folder)
    ),
    "snapshots": scd_customers,
}

# SQL expressions for each table's populated columns, in terms of the row number n. A third of the rows are
# duplicates of row 0, and another third share the hot keys.
_TIME = "string(timestamp_ntz'2017-01-01' + make_dt_interval(0, 0, int(n), 0))"
_TABLES = {
    "orders": {
        "order_id": "n",
        "customer_id": "n",
        "order_status": "'delivered'",
        "order_purchase_timestamp": _TIME,
    },
    "customers": {
        "customer_id": "n",
        "customer_unique_id": "if(hot, 1, n)",
        "customer_city": "n % 7",
    },
    "order_items": {
        "order_id": "if(hot, 1, n)",
        "order_item_id": "n",
        "product_id": "if(hot, n, 0)",
        "seller_id": "if(hot, 1, n)",
        "price": "n",
        "freight_value": "1",
    },
    "order_payments": {"order_id": "if(hot, 1, n)", "payment_value": "n"},
    "order_reviews": {"review_id": "if(hot, 1, n)", "order_id": "n"},
    "geolocation": {
        "geolocation_zip_code_prefix": "if(hot, 1, n)",
        "geolocation_lat": "1",
        "geolocation_lng": "lng",
    },
    "products": {"product_id": "id"},
    "sellers": {"seller_id": "id"},
}

_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "3g",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.shuffle.compress": "false",
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.files.minPartitionNum": str(PARTITIONS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def _plain_window(spark: SparkSession, folder: str) -> DataFrame:
    """Build a control query that sends a hot key to a single task, to verify that skew is detected."""
    return open_star(spark, folder)["raw_order_items"].selectExpr(
        "count(*) OVER (PARTITION BY seller_id)"
    )


def write_tables(spark: SparkSession, folder: str) -> None:
    base_df = spark.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) AS n",
        "id % 3 = 1 AS hot",
        "concat('1.', n, '1') AS lng",
    )
    for table, column_exprs in _TABLES.items():
        select_exprs = (
            f"string({column_exprs.get(column, 'NULL')}) AS {column}"
            for column in COLUMNS[table]
        )
        Exports(spark, folder).create(table, base_df.selectExpr(*select_exprs))
    frame(spark, [("livros", "books")], SEED).write.parquet(f"{folder}/{SEED}.parquet")


def parse_query_metrics(event_log: Path) -> dict[str, dict[str, float]]:
    """Return per-query rows ``shuffled`` and ``written``, and the largest ``excess`` of a task over an even split."""
    query_by_stage = {}
    reads_by_stage = defaultdict(list)
    query_metrics = defaultdict(Counter)
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                query_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get(_JOB_GROUP)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                stage, task_metrics = event["Stage ID"], event["Task Metrics"]
                reads_by_stage[stage].append(
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
                query_metrics["written"][query_by_stage[stage]] += task_metrics[
                    "Output Metrics"
                ]["Records Written"]
    for stage, row_counts in reads_by_stage.items():
        query_metrics["shuffled"][query_by_stage[stage]] += sum(row_counts)
        query_metrics["excess"][query_by_stage[stage]] = max(
            query_metrics["excess"][query_by_stage[stage]],
            max(row_counts) - sum(row_counts) / PARTITIONS,
        )
    return query_metrics
