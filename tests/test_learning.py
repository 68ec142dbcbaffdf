"""Evaluate the ML models on holdout orders."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.rules import CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL
from tallyhouse.learning import clusters, delivery, demand, recommendations, reviews
from tallyhouse.learning.linear import TRAINING_CUTOFF
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.scratch import materialize
from tests.compare import assert_same_rows, fetch
from tests.helpers import collect_as_dict
from tests.marketplace import customer, frame, order, write_exports

MODELS = [
    delivery.late_delivery_model,
    delivery.delivery_days_model,
    reviews.low_review_model,
    clusters.customer_clusters,
    demand.category_demand_forecast,
    recommendations.product_recommendations,
]


def area_under_roc(rows) -> float:
    _, labels, scores = map(np.array, zip(*rows))
    assert ((scores >= 0) & (scores <= 1)).all()
    positives = labels.sum()
    return (pd.Series(scores).rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def fetch_holdout_labels(label: str, condition: str, folder: str) -> list[tuple]:
    return fetch(
        f"SELECT order_id, {label} FROM fct_orders WHERE {PURCHASED_AT_COL} >= '2018-01-01' AND {condition}",
        folder,
    )


@pytest.mark.parametrize(("size", "bar"), [("sf0.01", 0.72), ("sf0.1", 0.80)])
def test_late_delivery_model_meets_auc_threshold(
    spark, data_root, size, bar, record_property
):
    folder = str(data_root / size)
    scored = delivery.late_delivery_model(spark, folder).collect()
    valid_filter = (
        "is_late_delivery IS NOT NULL AND order_estimated_delivery_date IS NOT NULL"
    )
    assert_same_rows(
        [row[:2] for row in scored],
        fetch_holdout_labels("is_late_delivery", valid_filter, folder),
    )
    record_property("area_under_roc", area_under_roc(scored))
    assert area_under_roc(scored) >= bar


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_delivery_days_model_beats_median_baseline(
    spark, data_root, size, record_property
):
    folder = str(data_root / size)
    valid_filter = f"order_delivered_customer_date >= {PURCHASED_AT_COL}"
    scored = delivery.delivery_days_model(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in scored],
        fetch_holdout_labels("delivery_days", valid_filter, folder),
    )
    training_filter = f"{valid_filter} AND order_delivered_customer_date < '2018-01-01'"
    [(median,)] = fetch(
        f"SELECT median(delivery_days) FROM fct_orders WHERE {training_filter}", folder
    )
    _, actual, predicted = map(np.array, zip(*scored))
    error_ratio = np.abs(actual - predicted).mean() / np.abs(actual - median).mean()
    record_property("error_ratio", error_ratio)
    assert predicted.min() >= 0 and error_ratio <= 0.87


@pytest.mark.parametrize(("size", "bar"), [("sf0.01", 0.65), ("sf0.1", 0.72)])
def test_low_review_model_meets_auc_threshold(
    spark, data_root, size, bar, record_property
):
    folder = str(data_root / size)
    scored = reviews.low_review_model(spark, folder).collect()
    expected = fetch_holdout_labels(
        "review_score <= 2", "review_score BETWEEN 1 AND 5", folder
    )
    assert_same_rows([row[:2] for row in scored], expected)
    record_property("area_under_roc", area_under_roc(scored))
    assert area_under_roc(scored) >= bar


@pytest.mark.parametrize(
    "train", [delivery.late_delivery_model, delivery.delivery_days_model]
)
def test_saved_delivery_model_uses_only_purchase_time_features(
    spark, awkward, awkward_dir, tmp_path, train
):
    model_path = str(tmp_path / "model")
    expected = {
        row[0]: row[2] for row in train(spark, awkward_dir, model_path).collect()
    }
    purchase_time_tables = {
        **awkward,
        "orders": [
            (*row[:2], "created", row[3], None, None, None, row[7])
            for row in awkward["orders"]
        ],
        "order_items": [(*row[:4], None, *row[5:]) for row in awkward["order_items"]],
        "order_reviews": [],
    }
    scored_df = delivery.score_deliveries(
        spark,
        write_exports(tmp_path / "new", purchase_time_tables),
        model_path,
        TRAINING_CUTOFF,
    )
    actual = collect_as_dict(scored_df, "order_id", "prediction")
    assert expected and {key: actual[key] for key in expected} == pytest.approx(
        expected
    )
    assert np.isfinite(list(actual.values())).all()


def test_saved_review_model_scores_orders_without_reviews(
    spark, awkward, awkward_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    no_reviews_dir = write_exports(tmp_path / "new", {**awkward, "order_reviews": []})
    expected = collect_as_dict(
        reviews.low_review_model(spark, awkward_dir, model_path),
        "order_id",
        "low_score_probability",
    )
    actual = collect_as_dict(
        reviews.score_reviews(spark, no_reviews_dir, model_path, TRAINING_CUTOFF),
        "order_id",
        "low_score_probability",
    )
    assert expected and {key: actual[key] for key in expected} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_five_clusters_explain_most_variance(
    spark, data_root, tmp_path, size, record_property
):
    folder = str(data_root / size)
    model_path = str(tmp_path / "model")
    rows = clusters.customer_clusters(spark, folder, model_path).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [row[:4] for row in fetch("FROM customer_rfm", folder)],
    )
    features = pd.DataFrame(
        [
            (r.recency_days, np.log(r.frequency), np.log1p(max(float(r.monetary), 0)))
            for r in rows
        ]
    )
    features = (features - features.mean()) / features.std()
    labels = np.array([row.cluster_id for row in rows])
    unexplained_ratio = (
        (features - features.groupby(labels).transform("mean")) ** 2
    ).values.sum() / (features**2).values.sum()
    record_property("unexplained", unexplained_ratio)
    assert set(labels) == set(range(5)) and unexplained_ratio <= 0.35
    assert_same_rows(
        clusters.assign_clusters(spark, folder, model_path, date(2018, 4, 1)).collect(),
        rows,
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_seasonal_naive_baseline(
    spark, data_root, size, record_property
):
    folder = str(data_root / size)
    start = date(2018, 3, 1)
    sql = f"SELECT product_category, {PURCHASED_AT_COL}::DATE, count(*) FROM sold_items WHERE year_month > '' GROUP BY ALL"
    daily_sales = {
        (category, day): item_count for category, day, item_count in fetch(sql, folder)
    }
    rows = demand.category_demand_forecast(spark, folder).collect()
    keys = {
        (category, start + timedelta(offset))
        for category, day in daily_sales
        if day < start
        for offset in range(28)
    }
    assert_same_rows(
        [row[:3] for row in rows], [(*key, daily_sales.get(key, 0)) for key in keys]
    )

    actual, forecast = np.array([row[2:] for row in rows]).T
    baseline = np.array(
        [
            daily_sales.get(
                (row[0], start + timedelta((row[1] - start).days % 7 - 7)), 0
            )
            for row in rows
        ]
    )
    error_ratio = np.linalg.norm(forecast - actual) / np.linalg.norm(baseline - actual)
    record_property("error_ratio", error_ratio)
    record_property("total_ratio", forecast.sum() / actual.sum())
    assert (
        forecast.min() >= 0
        and forecast.sum() == pytest.approx(actual.sum(), rel=0.3)
        and error_ratio < 1
    )


def create_purchases_df(spark, sequences: dict[str, list[str]]):
    rows = [
        (customer_unique_id, product, datetime(2017, 1, 1) + timedelta(day), 1, None)
        for customer_unique_id, products in sequences.items()
        for day, product in enumerate(products)
    ]
    schema = f"{CUSTOMER_UNIQUE_ID_COL} string, product_id string, {PURCHASED_AT_COL} timestamp_ntz, price int, product_category string"
    return frame(spark, rows, schema)


def test_frequent_next_purchase_outranks_bestseller(spark):
    sequences = {f"a{n}": ["printer", "ink"] for n in range(20)} | {
        f"b{n}": ["novel"] for n in range(30)
    }
    sequences |= {f"c{n}": [f"rare{n}"] for n in range(60)} | {
        "once": ["rare0", "rare1"],
        "new": ["printer"],
    }
    purchases_df = create_purchases_df(spark, sequences)
    top_products = collect_as_dict(
        recommendations.recommend_top_n(
            purchases_df, recommendations.fit_product_scores(purchases_df), 1
        ),
        CUSTOMER_UNIQUE_ID_COL,
        "product_id",
    )
    assert (top_products["new"], top_products["c0"]) == ("ink", "novel")


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    catalogue = [f"p{i:02}" for i in range(70)]
    purchases_df = create_purchases_df(
        spark, {"all": catalogue, "most": catalogue[:67], "none left": catalogue}
    )
    actual_df = recommendations.recommend_top_n(
        purchases_df, recommendations.fit_product_scores(purchases_df), 2
    )
    assert_same_rows(
        [row[:3] for row in actual_df.collect()],
        [("most", 1, "p67"), ("most", 2, "p68")],
    )


def test_shared_and_per_customer_candidate_lists_give_same_recommendations(
    spark, monkeypatch
):
    sequences = {
        f"a{n}": [*(f"p{(n + step) % 9}" for step in range(n % 6)), "printer", "ink"]
        for n in range(30)
    }
    sequences |= {
        f"b{n}": [*(f"p{step}" for step in range(n)), "printer"] for n in range(9)
    }
    category = F.when(F.col("product_id") != "ink", "office")
    purchases_df = materialize(
        create_purchases_df(spark, sequences).withColumn("product_category", category)
    )
    scores_df = materialize(recommendations.fit_product_scores(purchases_df))

    def recommend_with_threshold(threshold: int) -> list:
        monkeypatch.setattr(recommendations, "FEW_PRODUCTS", threshold)
        return recommendations.recommend_top_n(purchases_df, scores_df, 3).collect()

    per_customer_rows = recommend_with_threshold(0)
    assert {row[CUSTOMER_UNIQUE_ID_COL] for row in per_customer_rows} == set(sequences)
    assert_same_rows(recommend_with_threshold(4), per_customer_rows)
    assert_same_rows(recommend_with_threshold(100), per_customer_rows)


def test_holdout_hit_rate_is_comparable_to_bestseller_baseline(
    spark, data_root, record_property
):
    purchases_df = materialize(
        recommendations.get_purchased_products(
            open_star(spark, str(data_root / "sf0.1"))
        )
    )
    rates = recommendations.hit_rates(purchases_df, TRAINING_CUTOFF)
    record_property("hit_rates", rates)
    assert rates["model"] >= 0.98 * rates["bestsellers"] > 0.05


def test_recommendations_exclude_purchased_products_and_match_saved_model(
    spark, awkward_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    rows = recommendations.product_recommendations(
        spark, awkward_dir, model_path
    ).collect()
    purchases = fetch(
        f"SELECT {CUSTOMER_UNIQUE_ID_COL}, product_id FROM sold_items JOIN fct_orders USING (order_id)",
        awkward_dir,
    )
    assert rows and not {
        (row[CUSTOMER_UNIQUE_ID_COL], row.product_id) for row in rows
    } & set(purchases)
    assert_same_rows(
        recommendations.recommend_again(spark, awkward_dir, model_path).collect(), rows
    )


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "model", [clusters.customer_clusters, demand.category_demand_forecast]
)
def test_edge_case_input_returns_finite_non_negative_predictions(
    spark, awkward_dir, model
):
    values = [row[-1] for row in model(spark, awkward_dir).collect()]
    assert values and np.isfinite(values).all() and min(values) >= 0


def test_delivery_days_model_predicts_long_delivery_times(spark, tmp_path):
    def make_order(index: int, start: datetime) -> tuple:
        days = 90 if index % 2 else 5
        timestamps = {
            "handed_over": start,
            "delivered": start + timedelta(days),
            "estimated": start + timedelta(days + 5),
        }
        return order(
            f"o{index}",
            str(start),
            **{name: str(timestamp) for name, timestamp in timestamps.items()},
        )

    tables = {
        "orders": [
            make_order(i, datetime(2017 if i < 200 else 2018, 2, 1)) for i in range(202)
        ],
        "customers": [
            customer(f"co{i}", "u", state="FAR" if i % 2 else "AA") for i in range(202)
        ],
    }
    scored_df = delivery.delivery_days_model(spark, write_exports(tmp_path, tables))
    assert collect_as_dict(
        scored_df, "delivery_days", "predicted_days"
    ) == pytest.approx({5: 5, 90: 90}, rel=0.1)
