"""Order status tracking from the update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import as_date
from tallyhouse.operators.picks import greatest_per_key
from tallyhouse.operators.windows import Lag, with_window_measures
from tallyhouse.sources.schemas import INGESTION_DATE
from tallyhouse.sources.stored import BucketedTable
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.keyed import KeyedLog


class OrderTracker(StreamJob):
    """Maintains ``status_summary`` for every order in the feed.

    Updates can arrive out of order, so the full history is retained. It is stored in a log rather than in
    per-key state, where all updates for a hot key would have to fit in one task's memory. Each batch writes only
    its own updates and the new summaries of the affected orders.
    """

    def start(self, updates: DataFrame) -> StreamingQuery:
        update_log = KeyedLog(
            BucketedTable(self.spark, f"{self.folder}/log", "order_id"),
            lambda df: df.distinct(),
        )
        summary_log = self._tracked()

        def update_summaries(batch_df: DataFrame, batch_id: int) -> None:
            update_log.add(batch_df.distinct(), batch_id)
            summary_log.add(status_summary(update_log.about(batch_df)), batch_id)

        return self._each_batch(
            updates.select("order_id", "update_id", "order_status", INGESTION_DATE),
            update_summaries,
        )

    def read(self) -> DataFrame:
        return _latest_summaries(self._tracked().table.read())

    def _tracked(self) -> KeyedLog:
        return KeyedLog(
            BucketedTable(self.spark, f"{self.folder}/summaries", "order_id"),
            _latest_summaries,
        )


def _latest_summaries(summaries: DataFrame) -> DataFrame:
    """Return the latest summary for each order, which is the one with the highest update count."""
    return greatest_per_key(summaries, ["order_id"], ["update_count"])


def status_summary(updates: DataFrame) -> DataFrame:
    """Return each order's first and current status, status change count, and the date its current status began.

    ``updates`` must already be deduplicated.
    """
    states = updates.select(
        "order_id", "update_id", "order_status", as_date(INGESTION_DATE).alias("day")
    )
    lagged_df = with_window_measures(
        states, ["order_id"], ["update_id"], previous=Lag("order_status")
    )
    is_new_status = ~F.col("previous").eqNullSafe(F.struct("order_status"))
    return lagged_df.groupBy("order_id").agg(
        F.count("*").alias("update_count"),
        F.min_by("order_status", "update_id").alias("first_status"),
        F.max_by("order_status", "update_id").alias("current_status"),
        (F.count_if(is_new_status) - 1).alias("status_changes"),
        F.max("update_id").alias("last_update_id"),
        F.min("day").alias("first_seen"),
        F.max_by("day", F.when(is_new_status, F.col("update_id"))).alias(
            "status_since"
        ),
    )
