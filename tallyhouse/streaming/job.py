"""Base class for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import apply_defaults
from tallyhouse.sources.scratch import materialize, scratch_scope


class StreamJob:
    """A job that stores its checkpoint and tables in ``folder`` and resumes from there on restart.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it processes all available
    data and terminates. Each subclass defines a ``start`` method that takes streams of raw rows, from ``read_feed`` or
    any other source, and returns the running query.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = apply_defaults(spark)
        self.folder = folder
        self.interval = interval

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)

    def _each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` for each micro-batch. A batch is replayed after a failure.

        Each batch is materialized to a scratch table, so it is computed once, has a known size, and belongs to the
        main session. Adaptive query execution is available there, but disabled in a stateful stream's own session.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(materialize(batch_df, self.spark), batch_id)

        return self._writer(stream).outputMode(mode).foreachBatch(process_batch).start()
