import pytest
from tallyhouse.plans import queries
from tallyhouse.quality.drift import order_fact_drift
from tallyhouse.sources.schemas import FEED_TABLE
from tests.compare import assert_same_rows, fetch
from tests.marketplace import clean_tables, frame, order, update, write_exports


def test_only_updates_outside_lookback_window_cause_drift(spark, tmp_path):
    within_lookback = [
        order("o4", "2017-06-20 23:59:59", "canceled"),
        order("o8", "2017-06-19"),
    ]
    outside_lookback = [
        order("o1", "2017-05-01 09:00:00", "canceled"),
        order("o9", "2017-04-02"),
    ]
    feed = [
        update(update_id, row)
        for update_id, row in enumerate(within_lookback + outside_lookback)
    ]
    drift_df = order_fact_drift(
        spark, write_exports(tmp_path, {**clean_tables(), FEED_TABLE: feed})
    )
    drifted_months_df = drift_df.where("missing_orders + stale_orders > 0").select(
        "year_month", "missing_orders", "stale_orders"
    )
    assert_same_rows(
        drifted_months_df.collect(), [("2017-04", 1, 0), ("2017-05", 0, 1)]
    )
