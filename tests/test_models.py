"""Test business rule edge cases against manually calculated results."""

from datetime import date, datetime
from itertools import count

import pytest

from tallyhouse.plans import queries
from tallyhouse.plans.incremental import refresh_fact
from tallyhouse.plans.models import MODELS
from tallyhouse.plans.warehouse import open_star
from tallyhouse.quality.freshness import dq_source_freshness
from tallyhouse.reports.adhoc import adhoc_sql
from tests.compare import assert_same_rows
from tests.helpers import collect_as_dict
from tests.marketplace import item, order, payment, review, write_exports


@pytest.fixture
def exports(tmp_path):
    counter = count()
    return lambda **tables: write_exports(tmp_path / f"exports{next(counter)}", tables)


@pytest.fixture
def star(spark, exports):
    return lambda **tables: open_star(spark, exports(**tables))


def test_primary_payment_type_uses_largest_single_payment(star):
    payments = [
        payment("split", "30", "voucher"),
        payment("split", "30", "voucher"),
        payment("split", "40"),
    ]
    payments += [
        payment("tie", "5", "boleto"),
        payment("tie", "5.00", "voucher"),
        payment("tie", "5", None),
    ]
    payments += [
        payment("no amount", None),
        payment("untyped", "9", None),
        payment("untyped", "8"),
    ]
    primary_types = collect_as_dict(
        star(order_payments=payments)["int_order_payments_agg"],
        "order_id",
        "primary_payment_type",
    )
    assert primary_types == {
        "split": "credit_card",
        "tie": "voucher",
        "no amount": None,
        "untyped": None,
    }


def test_deduplication_keeps_latest_review_even_with_null_score(star):
    reviews = [
        review("r1", "o", None, "2017-05-20", "2017-05-22 10:00:00"),
        review("r2", "o", "4", "2017-05-20 00:00:00", "2017-05-21 10:00:00"),
        review("r3", "o", "5", "", "2018-01-01"),
    ]
    latest_df = star(order_reviews=reviews)["int_order_reviews_dedup"]
    assert latest_df.collect() == [("o", "r1", None, datetime(2017, 5, 20))]


def test_freshness_thresholds_are_exclusive(spark, exports):
    expected = {
        datetime(2017, 12, 31): "pass",
        datetime(2018, 1, 2, 12): "pass",
        datetime(2018, 1, 2, 12, 0, 1): "warn",
        datetime(2018, 1, 4): "warn",
        datetime(2018, 1, 4, 0, 0, 1): "error",
    }
    freshness_df = dq_source_freshness(
        spark,
        exports(orders=[order("a", "2018-01-01"), order("b", "")]),
        list(expected),
    )
    assert collect_as_dict(freshness_df, "as_of", "status") == expected


def test_adhoc_sql_can_join_raw_tables_and_models(spark, exports):
    folder = exports(
        orders=[order("a"), order("a"), order("b")], order_items=[item("a")]
    )
    sql = "SELECT order_id, count(*), max(gmv) FROM RAW_ORDERS JOIN fct_orders USING (order_id) GROUP BY 1"
    assert_same_rows(
        adhoc_sql(spark, folder, sql).collect(), [("a", 2, 11), ("b", 1, 0)]
    )


def test_models_are_in_topological_order():
    seen = set()
    for name, model in MODELS.items():
        parents = {check.parent for check in model.checks if hasattr(check, "parent")}
        assert ({*model.inputs} & MODELS.keys()) | parents <= seen
        seen.add(name)
