"""Test approximate reports and order sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.jobs.sampling import is_sampled, order_sample_extract
from tallyhouse.reports import estimates
from tallyhouse.sources.schemas import DAILY_TABLES, RELATED_KEYS
from tests.compare import assert_same_rows, fetch
from tests.marketplace import frame


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root):
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_active_customers_are_within_five_percent(spark, folder):
    customers_by_month = defaultdict(set)
    for unique_id, purchased_at in fetch(
        "SELECT customer_unique_id, order_purchase_timestamp FROM dated_purchases",
        folder,
    ):
        customers_by_month[purchased_at.year * 12 + purchased_at.month].add(unique_id)
    actual = estimates.approx_active_customers(spark, folder).collect()
    assert len(actual) == len(customers_by_month)
    for label, *counts in actual:
        month = int(label[:4]) * 12 + int(label[5:])
        for estimate, start_month in zip(counts, (month, month - 2, 0), strict=True):
            exact = len(
                set().union(
                    *(
                        ids
                        for m, ids in customers_by_month.items()
                        if start_month <= m <= month
                    )
                )
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    sql = """SELECT product_category, list(price ORDER BY price) FROM distinct_items
             LEFT JOIN dim_products USING (product_id) WHERE price IS NOT NULL GROUP BY 1"""
    prices_by_category = dict(fetch(sql, folder))
    actual = estimates.approx_price_quantiles(spark, folder).collect()
    assert len(actual) == len(prices_by_category)
    for category, count, *quantiles in actual:
        prices = prices_by_category[category]
        tolerance = 0.005 * count + 1
        assert count == len(prices) and quantiles == sorted(quantiles)
        for price, q in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - tolerance
                <= q * count
                <= bisect_right(prices, price) + tolerance
            )


def test_heavy_hitters_match_exact_counts(spark, folder):
    expected = []
    for column in ("seller_id", "product_id"):
        counts = Counter(
            key
            for (key,) in fetch(f"SELECT {column} FROM raw_order_items", folder)
            if key is not None
        )
        expected += [
            (column, key, count)
            for key, count in counts.items()
            if count * 200 >= counts.total()
        ]
    assert_same_rows(estimates.approx_heavy_hitters(spark, folder).collect(), expected)


def test_sample_contains_exactly_the_rows_of_sampled_orders(spark, folder, tmp_path):
    output_dir = str(tmp_path / "sample")
    sampled_orders = order_sample_extract(spark, folder, output_dir).collect()
    customer_by_order = dict(
        fetch("SELECT order_id, customer_id FROM raw_orders", folder)
    )
    assert (
        abs(len(sampled_orders) - len(customer_by_order) / 10)
        <= 1.5 * math.sqrt(len(customer_by_order)) + 1
    )
    for position, table in enumerate(DAILY_TABLES, start=1):
        key_col = RELATED_KEYS.get(table, "order_id")
        keys = [
            row.order_id if key_col == "order_id" else customer_by_order[row.order_id]
            for row in sampled_orders
        ]
        sampled_keys, sql = set(keys) - {None}, f"SELECT {key_col}, * FROM raw_{table}"
        expected = [row for row in fetch(sql, folder) if row[0] in sampled_keys]
        assert_same_rows(fetch(sql, output_dir), expected)
        counts = Counter(row[0] for row in expected)
        assert [row[position] for row in sampled_orders] == [
            counts[key] for key in keys
        ]


def test_sampling_is_stable_as_table_grows(spark):
    def sample_numbers(numbers):
        orders_df = frame(
            spark,
            [(f"o{number}", number) for number in numbers],
            "order_id string, number int",
        )
        return {row.number for row in orders_df.where(is_sampled(0.1)).collect()}

    assert (
        sample_numbers(range(500))
        == {number for number in sample_numbers(reversed(range(900))) if number < 500}
        != set()
    )
