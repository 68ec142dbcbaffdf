"""Ingestion of the order feed into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.raw_zone import RawZone
from tallyhouse.sources.schemas import FEED_TABLE, INGESTION_DATE
from tallyhouse.streaming.job import StreamJob


class FeedLanding(StreamJob):
    """Writes each update once, unchanged, to its ingestion date partition, and syncs partitions after every batch."""

    def start(self, updates: DataFrame, zone: RawZone) -> StreamingQuery:
        zone.declare([FEED_TABLE])

        def land_batch(batch_df: DataFrame, batch_id: int) -> None:
            land_updates(zone, batch_df)
            zone.sync([FEED_TABLE])

        return self._each_batch(updates, land_batch)


def land_updates(zone: RawZone, updates: DataFrame) -> None:
    """Append the updates that are not yet in the raw zone.

    A duplicate has the same ingestion date as its original, so only that date's IDs are checked and no state is kept.
    """
    ingestion_dates = [
        day for (day,) in updates.select(INGESTION_DATE).distinct().collect()
    ]
    existing_updates = zone.order_updates().where(
        F.col(INGESTION_DATE).isin(ingestion_dates)
    )
    new_updates = updates.dropDuplicates(["update_id"]).join(
        existing_updates, "update_id", "left_anti"
    )
    zone.append(FEED_TABLE, new_updates.hint("rebalance", INGESTION_DATE))
