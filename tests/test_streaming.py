"""Test streaming recovery: jobs get three out-of-order batches, fail after writing the second, and are restarted."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.functions.rules import ORDER_STATUSES, CUSTOMER_UNIQUE_ID_COL
from tallyhouse.operators.history import HistoryTable
from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.customers import with_version_counts
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.raw_zone import RawZone
from tallyhouse.sources.schemas import FEED_TABLE
from tallyhouse.sources.stored import BucketedTable
from tallyhouse.streaming import keyed
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.landing import FeedLanding
from tallyhouse.streaming.models import CustomerHistory
from tallyhouse.streaming.monitor import QualityMonitor
from tallyhouse.streaming.reviews import ReviewMatch
from tallyhouse.streaming.totals import HourlyOrders, MonthlyGmv, SellerSales
from tallyhouse.streaming.tracker import OrderTracker
from tests.compare import assert_matches_sql, assert_same_rows, fetch
from tests.helpers import Stopped, data_files
from tests.marketplace import (
    SCHEMAS,
    arrow_table,
    customer,
    frame,
    item,
    order,
    update,
    write_exports,
)

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, awkward, tmp_path):
    def create_stream(table, batches=range(NUM_BATCHES), rows=None):
        folder = tmp_path / "feeds" / table
        folder.mkdir(parents=True, exist_ok=True)
        for batch in batches:
            batch_rows = (rows or awkward[table])[batch::NUM_BATCHES]
            pq.write_table(
                arrow_table(batch_rows, SCHEMAS[table]), folder / f"{batch}.parquet"
            )
        return read_feed(spark, str(folder), table, files_per_batch=1)

    return create_stream


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a runner that fails the second batch between write and commit, then replays it in a new job instance."""
    original_each_batch = StreamJob._each_batch

    def failing_each_batch(job, stream, handler, *mode):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1:
                raise Stopped

        return original_each_batch(job, stream, process_then_fail, *mode)

    def run_job(job_cls, *inputs):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(StreamJob, "_each_batch", failing_each_batch)
            job_cls(spark, str(tmp_path / "job")).start(*inputs).awaitTermination()
        job = job_cls(spark, str(tmp_path / "job"))
        job.start(*inputs).awaitTermination()
        return job

    return run_job


@pytest.fixture
def star(spark, awkward_dir):
    return open_star(spark, awkward_dir)


@pytest.fixture
def updates(awkward):
    """Return the deduplicated feed updates, oldest first."""
    return sorted(set(awkward[FEED_TABLE]), key=lambda row: row[0])


@pytest.fixture
def final_dir(awkward, updates, tmp_path):
    """Write the exports with all updates applied and return their directory."""
    orders = {
        row[0]: row for row in [*awkward["orders"], *(row[1:-1] for row in updates)]
    }
    return write_exports(
        tmp_path / "final", {**awkward, "orders": list(orders.values())}
    )


def test_updates_are_ingested_exactly_once(spark, run, feed, updates, tmp_path):
    zone = RawZone(spark, str(tmp_path / "raw"), tmp_path.name)
    run(FeedLanding, feed(FEED_TABLE), zone)
    assert_same_rows(zone.database.read(FEED_TABLE).collect(), updates)


def test_monthly_totals_use_latest_order_state(run, feed, star, final_dir):
    assert_matches_sql(
        run(MonthlyGmv, feed(FEED_TABLE), star).read(),
        plain_sql("monthly_totals"),
        final_dir,
    )


def test_monthly_totals_drop_month_with_no_remaining_orders(spark, feed, tmp_path):
    star = open_star(
        spark,
        write_exports(
            tmp_path / "in", {"orders": [order("o")], "order_items": [item("o")]}
        ),
    )
    job = MonthlyGmv(spark, str(tmp_path / "job"))
    job.start(
        feed(FEED_TABLE, [0], [update(1, order("o", "2017-06-01"))]), star
    ).awaitTermination()
    assert job.read().collect() == [("2017-06", 11, 1, 0, 0)]


def test_hourly_counts_ignore_duplicates(run, feed, star, awkward_dir):
    sql = """SELECT date_trunc('hour', order_purchase_timestamp) AS hour, customer_state, count(*),
                    count(*) FILTER (order_status = 'canceled')
             FROM fct_orders WHERE hour IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        run(HourlyOrders, feed("orders"), star).read().collect(),
        fetch(sql, awkward_dir),
    )


def test_seller_sales_ignore_duplicates(run, feed, star, awkward_dir):
    sql = """SELECT seller_id, year_month, count(*), ifnull(sum(item_total_value), 0), max(order_purchase_timestamp)
             FROM sold_items WHERE year_month IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        run(SellerSales, feed("order_items"), star).read().collect(),
        fetch(sql, awkward_dir),
    )


def test_quality_monitor_counts_violations_once_and_duplicates_separately(
    run, feed, star, awkward
):
    known_customer_ids = {row[0] for row in awkward["customers"]}
    metrics_by_day = defaultdict(list)
    for (_, _, customer_id, status, purchased_at, *_, day), row_count in Counter(
        awkward[FEED_TABLE]
    ).items():
        is_late = (
            bool(purchased_at)
            and (date.fromisoformat(day) - date.fromisoformat(purchased_at[:10])).days
            > 3
        )
        violations = (
            customer_id is None,
            customer_id not in {None, *known_customer_ids},
            status not in {None, *ORDER_STATUSES},
        )
        metrics_by_day[day].append(
            (row_count, row_count - 1, *violations, not purchased_at, is_late)
        )
    expected = [(day, *map(sum, zip(*rows))) for day, rows in metrics_by_day.items()]
    assert_same_rows(
        run(QualityMonitor, feed(FEED_TABLE), star).read().collect(), expected
    )


def test_order_tracker_sorts_by_update_id_not_arrival_order(run, feed, updates):
    expected = []
    for order_id in {row[1] for row in updates}:
        order_updates = [
            (row[0], row[3], date.fromisoformat(row[-1]))
            for row in updates
            if row[1] == order_id
        ]
        status_starts = [
            next(rows) for _, rows in groupby(order_updates, key=lambda row: row[1])
        ]
        first_seen = min(day for _, _, day in order_updates)
        expected.append(
            (
                order_id,
                len(order_updates),
                order_updates[0][1],
                order_updates[-1][1],
                len(status_starts) - 1,
                order_updates[-1][0],
                first_seen,
                status_starts[-1][2],
            )
        )
    assert_same_rows(run(OrderTracker, feed(FEED_TABLE)).read().collect(), expected)


def test_customer_history_is_contiguous_with_correct_current_address(
    spark, run, feed, awkward_dir, tmp_path
):
    table = HistoryTable(spark, str(tmp_path / "history"), CUSTOMER_UNIQUE_ID_COL)
    run(CustomerHistory, feed("customers"), table)
    versions_by_customer = defaultdict(list)
    for version in table.read().orderBy("valid_from").collect():
        versions_by_customer[version.customer_unique_id].append(version)
    for versions in versions_by_customer.values():
        assert [version.valid_to for version in versions] == [
            *(later.valid_from for later in versions[1:]),
            None,
        ]
        assert all(earlier[2:5] != later[2:5] for earlier, later in pairwise(versions))

    representatives = fetch("FROM customer_representative", awkward_dir)
    expected = [
        (unique_id, *address, len(versions_by_customer[unique_id]))
        for unique_id, _, *address in representatives
    ]
    assert_same_rows(
        with_version_counts(table.read()).drop("customer_id").collect(), expected
    )
    assert max(map(len, versions_by_customer.values())) > 1


def test_existing_row_with_lower_customer_id_remains_representative(
    spark, feed, tmp_path
):
    table = HistoryTable(spark, str(tmp_path / "history"), CUSTOMER_UNIQUE_ID_COL)
    existing_df = frame(spark, [customer("c1", "u", "old")], "customers")
    stream_df = feed("customers", [0], [customer("c2", "u", "new")])
    CustomerHistory(spark, str(tmp_path / "job")).start(
        stream_df, table, existing_df
    ).awaitTermination()
    assert [version.customer_city for version in table.read().collect()] == ["old"]


def test_review_join_handles_any_arrival_order_and_keeps_initial_bucketing(
    spark, feed, awkward_dir, tmp_path
):
    for order_batches, review_batches, num_buckets in (
        ([0], [0, 1], None),
        ([1, 2], [2], 7),
    ):
        job = ReviewMatch(spark, str(tmp_path / "job"))
        job.start(
            feed("orders", order_batches),
            feed("order_reviews", review_batches),
            num_buckets,
        ).awaitTermination()
    sql = """SELECT order_id, review_id, r.review_score, review_creation_date, order_purchase_timestamp,
                    is_late_delivery
             FROM stg_order_reviews r JOIN fct_orders USING (order_id)"""

    def is_within_join_window(
        reviewed_at: datetime | None, purchased_at: datetime | None
    ) -> bool:
        return bool(
            reviewed_at and purchased_at
        ) and purchased_at <= reviewed_at <= purchased_at + timedelta(hours=1440)

    expected = {
        row for row in fetch(sql, awkward_dir) if is_within_join_window(*row[3:5])
    }
    assert expected
    assert_same_rows(job.read().collect(), expected)


def test_keyed_log_appends_prunes_buckets_and_compacts(spark, tmp_path):
    log = keyed.KeyedLog(
        BucketedTable(spark, str(tmp_path / "log"), "id"), lambda df: df.distinct()
    )
    log.add(spark.range(0), 0)
    log.add(spark.range(100), 1)
    initial_files = data_files(tmp_path / "log")
    log.add(spark.range(200), 2)
    log.add(spark.range(0), 3)
    assert (
        initial_files < data_files(tmp_path / "log") and log.table.read().count() == 300
    )

    matched_df = log.about(spark.range(7, 8))
    assert (
        matched_df.collect() == [(7,)]
        and len({file.split("/")[-2] for file in matched_df.inputFiles()}) == 1
    )
    log.add(spark.range(5), keyed.BATCHES_PER_COMPACTION - 1)
    assert log.table.read().count() == 200


def test_static_table_cache_refreshes_only_when_source_changes(spark, tmp_path):
    def cache_and_list_files():
        keyed.cache_static_table(
            spark.read.parquet(f"{tmp_path}/static"), f"{tmp_path}/prepared", "id"
        )
        return data_files(tmp_path / "prepared")

    spark.range(10).write.parquet(f"{tmp_path}/static")
    assert cache_and_list_files() == cache_and_list_files()
    spark.range(10, 20).write.parquet(f"{tmp_path}/static", mode="append")
    assert (
        cache_and_list_files()
        and spark.read.parquet(f"{tmp_path}/prepared").count() == 20
    )


def test_review_join_deduplicates_repeated_rows_and_replayed_batches(run, feed):
    orders = [
        order(order_id, "2017-05-01") for order_id in ("a", "b", "c", "a", "a", "b")
    ]
    reviews = [
        (None, order_id, "1", None, None, "2017-05-02", None)
        for order_id in ("c", "a", "a", "b", "b", "unknown")
    ]
    job = run(
        ReviewMatch, feed("orders", rows=orders), feed("order_reviews", rows=reviews)
    )
    assert_same_rows(
        [row[:3] for row in job.read().collect()],
        [(order_id, None, 1) for order_id in "abc"],
    )


def test_review_join_rejects_checkpoint_with_state_store(spark, feed, tmp_path):
    (tmp_path / "job/checkpoint/state").mkdir(parents=True)
    with pytest.raises(ValueError, match="state store"):
        ReviewMatch(spark, str(tmp_path / "job")).start(
            feed("orders"), feed("order_reviews")
        )
