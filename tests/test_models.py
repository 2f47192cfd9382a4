"""Tests that the ML models are accurate on held-out orders and free of data leakage."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, when

from tests.support import (
    assert_data_equal,
    data_dir,
    make_df,
    order,
    orders,
    get_physical_plan,
    collect_sorted_rows,
)
from tillhouse import session
from tillhouse.models import CUTOFF_DATE
from tillhouse.models.categories import predict_categories
from tillhouse.models.customers import repeat_purchases, segment_customers
from tillhouse.models.demand import category_forecast
from tillhouse.models.orders import return_risk
from tillhouse.models.recommendations import recommend
from tillhouse.plans.star import build_product_dimension
from tillhouse.reports.customers import rfm_measures
from tillhouse.rules import ORDERS
from tillhouse.scratch import materialize
from tillhouse.sources.dataset import Dataset


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def clean(request, spark):
    return materialize(Dataset(spark, data_dir(request.param)).clean_orders())


@pytest.fixture(scope="module")
def few(spark):
    return materialize(Dataset(spark, data_dir("sf0.001")).clean_orders())


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def products_by_customer(df: DataFrame) -> dict[str, set[str]]:
    products = defaultdict(set)
    for customer, product in collect_sorted_rows(
        df.select("customer_id", "product_id").dropna()
    ):
        products[customer].add(product)
    return products


def test_segmentation_converges_to_compact_clusters(clean):
    segments = as_pandas(
        segment_customers(clean).join(rfm_measures(clean), "customer_id")
    )
    features = segments[["z_recency", "z_frequency", "z_monetary"]]
    log_rfm = np.log1p(
        segments[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    assert np.allclose(features, (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0))

    centroids = features.groupby(segments.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        squared_distances[segments.index, segments.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


def test_identical_customers_share_a_segment(spark):
    orders_df = ORDERS.clean(
        orders(spark, order("O1", customer_id="C1"), order("O2", customer_id="C2"))
    )
    assert collect_sorted_rows(segment_customers(orders_df)) == [
        ("C1", 0.0, 0.0, 0.0, 0),
        ("C2", 0.0, 0.0, 0.0, 0),
    ]


def test_repeat_purchases_meets_auc_and_calibration_thresholds(clean):
    predictions = as_pandas(repeat_purchases(clean))
    next_quarter_df = clean.where(
        col("order_date").between(CUTOFF_DATE, CUTOFF_DATE + timedelta(days=91))
    )
    assert predictions.bought_again.equals(
        predictions.customer_id.isin(as_pandas(next_quarter_df).customer_id)
    )

    recency_baseline_auc = roc_auc(
        predictions.bought_again, predictions.last_order_date
    )
    assert (
        roc_auc(predictions.bought_again, predictions.probability)
        >= recency_baseline_auc - 0.03
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.bought_again.mean(), abs=0.1
    )


def test_return_risk_meets_auc_and_calibration_thresholds(clean):
    predictions = as_pandas(return_risk(clean))
    assert roc_auc(predictions.was_returned, predictions.probability) >= 0.63
    assert predictions.probability.mean() == pytest.approx(
        predictions.was_returned.mean(), abs=0.03
    )


def test_return_risk_has_no_target_leakage(few):
    masked_status = when(
        col("order_date") < CUTOFF_DATE, col("order_status")
    ).otherwise("Returned")
    scores = dict(collect_sorted_rows(return_risk(few), "order_id", "probability"))
    masked_scores = dict(
        collect_sorted_rows(
            return_risk(few.withColumn("order_status", masked_status)),
            "order_id",
            "probability",
        )
    )
    assert scores == pytest.approx(
        {order_id: masked_scores[order_id] for order_id in scores}
    )


@pytest.mark.parametrize("model", [repeat_purchases, return_risk])
def test_probabilities_are_valid_for_edge_case_rows(hostile, model):
    probabilities = as_pandas(model(hostile.clean_orders())).probability
    assert len(probabilities) and probabilities.between(0, 1).all()


def test_forecast_beats_flat_baseline_given_enough_data(clean):
    forecast = as_pandas(category_forecast(clean))
    assert set(forecast.groupby("category").forecast_date.nunique()) == {28}
    assert (forecast.forecast_orders >= 0).all()
    errors = (
        forecast[["forecast_orders", "baseline_orders"]]
        .sub(forecast.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert (
        errors.forecast_orders
        <= (0.9 if forecast.actual_orders.sum() >= 5000 else 1.1)
        * errors.baseline_orders
    )


def test_forecast_reports_correct_actual_and_baseline_counts(spark):
    order_dates = [
        CUTOFF_DATE + timedelta(days=offset) for offset in (-29, -28, -1, 0, 0, 27, 28)
    ]
    rows = [
        order(f"O{n}", order_date=str(order_date))
        for n, order_date in enumerate(order_dates)
    ]
    forecast_df = category_forecast(
        ORDERS.clean(
            orders(
                spark, *rows, order("new", order_date=str(CUTOFF_DATE), category="New")
            )
        )
    )
    counts = [
        row[1:]
        for row in collect_sorted_rows(
            forecast_df, "forecast_date", "actual_orders", "baseline_orders"
        )
    ]
    assert counts == [(actual, 2 / 28) for actual in (2, *[0] * 26, 1)]


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (repeat_purchases, "bought_again"),
        (category_forecast, "actual_orders"),
        (recommend, ""),
    ],
)
def test_orders_on_or_after_cutoff_do_not_leak_into_predictions(few, model, outcome):
    assert_data_equal(
        model(few).drop(outcome),
        model(few.where(col("order_date") < CUTOFF_DATE)).drop(outcome),
    )


def test_categories_are_predicted_from_product_names(clean):
    predictions = as_pandas(predict_categories(build_product_dimension(clean)))
    held_out = predictions[predictions.role == "test"]
    assert len(held_out) >= 50
    assert (held_out.predicted_category == held_out.known_category).mean() >= 0.7
    assert set(predictions.predicted_category) <= set(
        predictions[predictions.role == "train"].known_category
    )


def test_held_out_labels_do_not_leak_and_every_product_gets_a_category(spark):
    products = [
        ("P1", "Soft Shirt", "CLOTHING"),
        ("P2", "Steel Kettle", "HOME"),
        ("P3", "Steel Pan", "HOME"),
        ("P10", " SOFT SHIRT ", "SECRET"),
        ("P11", None, ""),
    ]
    result_df = predict_categories(
        make_df(
            spark, products, "product_id string, product_name string, category string"
        )
    )
    assert collect_sorted_rows(result_df.where("role != 'train'")) == [
        ("P10", "test", "SECRET", "CLOTHING"),
        ("P11", "unlabelled", None, "HOME"),
    ]


def test_recommendation_hit_rate_beats_popularity_baseline(clean):
    train_purchases = products_by_customer(clean.where(col("order_date") < CUTOFF_DATE))
    held_out_purchases = products_by_customer(
        clean.where(col("order_date") >= CUTOFF_DATE)
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def count_hits(recommended: dict) -> int:
        return sum(
            not held_out_purchases[customer].isdisjoint(products)
            for customer, products in recommended.items()
        )

    popularity_baseline = {
        customer: [
            product
            for product in bestsellers[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        for customer, purchased in train_purchases.items()
    }
    assert count_hits(products_by_customer(recommend(clean))) > 1.5 * count_hits(
        popularity_baseline
    )


def test_every_customer_gets_ten_unpurchased_products_or_all_remaining(
    any_size, hostile_dir
):
    orders_df = Dataset(any_size, hostile_dir).clean_orders()
    train_purchases = products_by_customer(
        orders_df.where(col("order_date") < CUTOFF_DATE)
    )
    catalog = set().union(*train_purchases.values())
    recommendations = defaultdict(dict)
    for customer, rank, product in collect_sorted_rows(recommend(orders_df)):
        recommendations[customer][rank] = product

    assert recommendations.keys() <= train_purchases.keys()
    assert any(len(catalog - purchased) < 10 for purchased in train_purchases.values())
    for customer, purchased in train_purchases.items():
        expected_count = min(10, len(catalog - purchased))
        assert list(recommendations[customer]) == list(range(1, expected_count + 1))
        assert (
            len(set(recommendations[customer].values()) & (catalog - purchased))
            == expected_count
        )


def test_partitions_scale_with_candidate_count_and_only_short_rankings_are_padded(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "TASK_BYTES", 2, raising=False)
    baskets = {"C1": "AAB", "C2": "AAC", "C3": "AAC", "C4": "XXY"}
    sales = [
        (customer, product)
        for customer, products in baskets.items()
        for product in products
    ]
    rows = [
        order(f"O{n}", customer_id=customer, product_id=product)
        for n, (customer, product) in enumerate(sales)
    ]
    result_df = recommend(
        orders(spark, *rows).withColumn("order_date", to_date("order_date")), count=1
    )

    num_candidates = 3 * (len(baskets) + 1)
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(customer_id#\d+, product_id#\d+, (\d+)\)",
        get_physical_plan(result_df),
    )
    assert int(num_partitions) == max(
        8 * num_candidates, spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_rows(result_df) == [
        ("C1", 1, "C"),
        ("C2", 1, "B"),
        ("C3", 1, "B"),
        ("C4", 1, "A"),
    ]
