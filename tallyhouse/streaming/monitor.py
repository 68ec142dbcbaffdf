"""Data quality checks on the streaming order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.rules import LOOKBACK_DAYS, ORDER_STATUSES, PURCHASED_AT_COL
from tallyhouse.functions.times import as_date
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.plans import staging
from tallyhouse.plans.facts import with_customer
from tallyhouse.plans.star import Star
from tallyhouse.sources.schemas import INGESTION_DATE
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.copies import deduplicate_stream
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.running_totals import RunningTotals


class QualityMonitor(StreamJob):
    """Counts total, duplicate, invalid and late order updates per ingestion date, ahead of the daily checks."""

    def start(self, updates: DataFrame, star: Star) -> StreamingQuery:
        """Start or resume the job, looking up customers in ``star``."""
        totals = self._totals()

        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            totals.add(_count_quality_issues(batch_df, star["stg_customers"]), batch_id)

        checked_cols = [
            "update_id",
            INGESTION_DATE,
            "customer_id",
            "order_status",
            PURCHASED_AT_COL,
        ]
        distinct_updates = deduplicate_stream(
            staging.cast_columns(updates, "orders").select(*checked_cols)
        )
        raw_dates = updates.select(INGESTION_DATE)
        return self._each_batch(
            distinct_updates.unionByName(raw_dates, allowMissingColumns=True),
            update_counts,
            "update",
        )

    def read(self) -> DataFrame:
        return self._totals().read()

    def _totals(self) -> RunningTotals:
        return RunningTotals(
            StoredTable(self.spark, f"{self.folder}/totals"), [INGESTION_DATE]
        )


def _count_quality_issues(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Count rows, duplicates and rule violations per ingestion date.

    ``df`` contains one full row per new update, plus a date-only row for every row received, including duplicates.
    """
    customer_id = F.col("customer_id")
    is_new_update = F.col("update_id").isNotNull()
    violations = {
        "null_customer": customer_id.isNull(),
        "unknown_customer": customer_id.isNotNull() & F.col("is_known").isNull(),
        "bad_status": ~F.col("order_status").isin(*ORDER_STATUSES),
        "undated": F.col(PURCHASED_AT_COL).isNull(),
        "beyond_lookback": F.datediff(
            as_date(INGESTION_DATE), as_date(PURCHASED_AT_COL)
        )
        > LOOKBACK_DAYS,
    }
    known_customers = filter_by_keys(customers, df, "customer_id").withColumn(
        "is_known", F.lit(True)
    )
    row_count = F.count_if(~is_new_update)
    return (
        with_customer(df, known_customers)
        .groupBy(INGESTION_DATE)
        .agg(
            row_count.alias("row_count"),
            (row_count - F.count_if(is_new_update)).alias("repeated_rows"),
            *(
                F.count_if(is_new_update & condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )
