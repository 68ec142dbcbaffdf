"""Streaming join of reviews to their orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.rules import PURCHASED_AT_COL, is_late_delivery
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import staging
from tallyhouse.plans.views import filter_dated
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.stored import BucketedTable, PartitionedTable
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.keyed import KeyedLog

REVIEW_PERIOD = timedelta(days=60)

_WRITTEN = "review_creation_date"
_LATE = "is_late_delivery"
_BATCH = "batch_id"
_REVIEW_COLUMNS = ["order_id", "review_id", "review_score", _WRITTEN]


class ReviewMatch(StreamJob):
    """Stores distinct reviews created within ``REVIEW_PERIOD`` of purchase, regardless of arrival order.

    Orders and reviews are logged with their batch ID. Each micro-batch joins the new and logged rows for its order IDs
    and writes only the matches first completed in that batch, so replaying a batch is idempotent.
    Adaptive query execution splits skewed orders with many reviews across tasks, at no cost to the other orders.
    """

    def start(
        self, orders: DataFrame, reviews: DataFrame, spread: int | None = None
    ) -> StreamingQuery:
        """Start the streaming join.

        ``spread`` is the log's bucket count (default: one per shuffle partition) and is fixed by the first batch.
        """
        if Folder(self.spark, self.folder).has("checkpoint/state"):
            raise ValueError(
                f"{self.folder} keeps its rows in a state store; replay the feeds into a new folder"
            )
        arrival_log = KeyedLog(
            BucketedTable(self.spark, f"{self.folder}/arrivals", "order_id", spread),
            _deduplicate_across_batches,
        )
        matches_table = self._matches()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            incoming_df = batch_df.withColumn(_BATCH, F.lit(batch_id).cast("long"))
            matched_df = _pairs(
                _deduplicate_across_batches(
                    arrival_log.about(incoming_df).unionByName(incoming_df)
                )
            )
            matches_table.recover()
            matches_table.replace_partitions(
                matched_df.where(F.col(_BATCH) == batch_id), [str(batch_id)]
            )
            arrival_log.add(incoming_df, batch_id)

        reviews_df = (
            staging.order_reviews(reviews)
            .select(*_REVIEW_COLUMNS)
            .dropna(subset=["order_id", _WRITTEN])
        )
        orders_df = filter_dated(staging.orders(orders)).select(
            "order_id", PURCHASED_AT_COL, is_late_delivery().alias(_LATE)
        )
        return self._each_batch(
            reviews_df.unionByName(orders_df, allowMissingColumns=True), process_batch
        )

    def read(self) -> DataFrame:
        return self._matches().read().drop(_BATCH)

    def _matches(self) -> PartitionedTable:
        return _BatchPartitionedTable(self.spark, f"{self.folder}/matches")


class _BatchPartitionedTable(PartitionedTable):
    partition = "batch"
    spare = "0"

    def label(self) -> Column:
        return F.col(_BATCH).cast("string")


def _deduplicate_across_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the earliest batch ID for each."""
    return rows.groupBy(*_REVIEW_COLUMNS, PURCHASED_AT_COL, _LATE).agg(
        F.min(_BATCH).alias(_BATCH)
    )


def _pairs(arrivals_df: DataFrame) -> DataFrame:
    """Join reviews to orders within ``REVIEW_PERIOD``, tagging each match with the later of the two batch IDs."""
    reviews_df = arrivals_df.where(F.col(_WRITTEN).isNotNull()).select(
        *_REVIEW_COLUMNS, _BATCH
    )
    orders_df = filter_dated(arrivals_df).select(
        "order_id", PURCHASED_AT_COL, _LATE, F.col(_BATCH).alias("order_batch")
    )
    in_review_period = seconds_between(PURCHASED_AT_COL, _WRITTEN).between(
        0, REVIEW_PERIOD.total_seconds()
    )
    matched_df = lookup_join(reviews_df, orders_df, "order_id", "inner").where(
        in_review_period
    )
    return matched_df.select(
        *_REVIEW_COLUMNS,
        PURCHASED_AT_COL,
        _LATE,
        F.greatest(_BATCH, "order_batch").alias(_BATCH),
    )
