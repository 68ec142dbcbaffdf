"""Measure each step's shuffle bytes on synthetic tables, relative to a single shuffle of its input.

This requires an event log, so it runs in its own session: ``python -m tests.shuffles <new folder>`` prints the ratios
as JSON. Automatic broadcast joins are disabled so that the small tables get the same query plans as large ones.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL
from tallyhouse.learning.recommendations import fit_product_scores, recommend_top_n
from tallyhouse.operators.baskets import basket_memberships, pagerank
from tallyhouse.operators.history import HistoryTable, snapshot
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming.keyed import cache_static_table, lookup_batch_keys

ROWS = 20_000

# (input DataFrame, callable to measure)
Step = tuple[DataFrame, Callable[[], object]]

_JOB_GROUP = "measured.step"
_SETTINGS = {
    "spark.master": "local[2]",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _table(spark: SparkSession, *exprs: str) -> DataFrame:
    return materialize(spark.range(ROWS).toDF("n").selectExpr(*exprs))


def _snapshot(spark: SparkSession, folder: str) -> Step:
    df = _table(spark, "md5(string(n)) AS id", "n")
    table = HistoryTable(spark, folder, "id")
    snapshot(table, df, ["n"], datetime(2017, 1, 1))
    updates_df = df.where("n < 100").withColumn("n", F.col("n") + 1)
    return df, lambda: snapshot(table, updates_df, ["n"], datetime(2017, 1, 2))


def _batch_lookup(spark: SparkSession, folder: str) -> Step:
    df = _table(spark, "md5(string(n)) AS id", "n")
    table = cache_static_table(df, folder, "id")
    return df, lambda: lookup_batch_keys(table, df.where("n < 100")).collect()


def _pagerank(spark: SparkSession, folder: str) -> Step:
    memberships_df = basket_memberships(
        _table(spark, "n DIV 2 AS cart", "pmod(hash(n), 2000) AS thing"),
        "cart",
        "thing",
    )
    return memberships_df, lambda: pagerank(memberships_df, iterations=8).collect()


def _suggestions(spark: SparkSession, folder: str) -> Step:
    product_exprs = (
        "md5(string(n % 200)) AS product_id",
        "'toys' AS product_category",
        "1 AS price",
    )
    df = _table(
        spark,
        f"md5(string(n)) AS {CUSTOMER_UNIQUE_ID_COL}",
        f"timestamp_ntz'2017-01-01' AS {PURCHASED_AT_COL}",
        *product_exprs,
    )
    scores_df = materialize(fit_product_scores(df))
    return (
        df,
        lambda: recommend_top_n(df, scores_df, 10)
        .write.format("noop")
        .mode("append")
        .save(),
    )


def parse_shuffle_bytes(event_log: Path) -> Counter:
    """Return the total shuffle bytes written per job group in the event log."""
    group_by_stage, shuffle_bytes = {}, Counter()
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                group_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get(_JOB_GROUP)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                write_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
                shuffle_bytes[group_by_stage[event["Stage ID"]]] += write_metrics[
                    "Shuffle Bytes Written"
                ]
    return shuffle_bytes
