"""Tests for the ML jobs: model quality on held-out data and absence of data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cartwright.model.raw import PRODUCT_INTAKE
from cartwright.model.shop import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.plans.insights.cancellations import predict_order_cancellation
from cartwright.plans.insights.categories import classify_product_category
from cartwright.plans.insights.forecast import forecast_category_demand
from cartwright.plans.insights.metrics import MODEL_METRICS
from cartwright.plans.insights.recommendations import recommend_products
from cartwright.plans.insights.segments import segment_customers
from tests.support.comparison import collect_sorted_rows, read_stored_rows
from tests.support.shop_builder import read_export

MAY = datetime(2026, 5, 1)
JUNE = datetime(2026, 6, 1)


def non_cancelled_lines(data_dir):
    """Yield ``(order, product)`` for each line item of a non-cancelled order."""
    orders = {row["id"]: row for row in read_export(data_dir, ORDERS)}
    products = {row["id"]: row for row in read_export(data_dir, PRODUCTS)}
    for line in read_export(data_dir, ORDER_ITEMS):
        order = orders.get(line["order_id"])
        product = products.get(line["product_id"])
        if order and product and order["status"] != "cancelled":
            yield order, product


def reported(spark, out_dir):
    ((value,),) = read_stored_rows(spark, out_dir, MODEL_METRICS, "value")
    return value


def test_recommendations_are_complete_exclude_purchases_and_beat_popularity_baseline(
    spark, data_dir, out_dir
):
    customer_ids = {row["id"] for row in read_export(data_dir, CUSTOMERS)}
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for order, product in non_cancelled_lines(data_dir):
        if order["customer_id"] in customer_ids:
            purchases = (
                train_purchases if order["created_at"] < JUNE else holdout_purchases
            )
            purchases[order["customer_id"]].add(product["id"])
    buyer_counts = Counter(
        product_id
        for product_ids in train_purchases.values()
        for product_id in product_ids
    )

    recs_by_customer = defaultdict(list)
    for customer_id, *rec in collect_sorted_rows(
        recommend_products(spark, data_dir, out_dir)
    ):
        recs_by_customer[customer_id].append(rec)
    assert recs_by_customer.keys() == {
        buyer_id
        for buyer_id in train_purchases
        if buyer_counts.keys() - train_purchases[buyer_id]
    }

    hits, baseline_hits = [], []
    for customer_id, recs in recs_by_customer.items():
        candidates = [
            product_id
            for product_id, _ in buyer_counts.most_common()
            if product_id not in train_purchases[customer_id]
        ]
        ranks, product_ids, scores = zip(*recs)
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(product_ids) & set(candidates)) == len(product_ids)
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
        if (
            new_purchases := holdout_purchases[customer_id]
            - train_purchases[customer_id]
        ):
            hits.append(not new_purchases.isdisjoint(product_ids))
            baseline_hits.append(not new_purchases.isdisjoint(candidates[:10]))

    assert reported(spark, out_dir) == (pytest.approx(np.mean(hits)) if hits else None)
    if len(buyer_counts) >= 500:
        assert np.mean(hits) > np.mean(baseline_hits)


def test_recommendations_backfill_small_clusters_and_ignore_holdout_orders(spark, shop):
    for customer_id in (1, 2):
        shop.customer(customer_id)
        shop.order(customer_id, customer_id)
    for product_id in range(1, 16):
        shop.product(product_id)
        shop.line(1 if product_id == 1 else 2, product_id)
    recs = collect_sorted_rows(recommend_products(spark, shop.write()))
    assert [(row[0], row[2]) for row in recs] == [
        *((1, n) for n in range(2, 12)),
        (2, 1),
    ]

    shop.order(3, 1, created_at=JUNE)
    shop.line(3, 15)
    assert collect_sorted_rows(recommend_products(spark, shop.write())) == recs


def test_category_classifier_scores_every_row_and_meets_accuracy_threshold(
    spark, data_dir, out_dir
):
    batch = sorted(read_export(data_dir, PRODUCT_INTAKE), key=lambda row: row["row_id"])
    known_skus = {row["sku"].lower() for row in read_export(data_dir, PRODUCTS)}
    predictions = collect_sorted_rows(
        classify_product_category(spark, data_dir, out_dir)
    )

    is_correct = []
    for row, (row_id, category, confidence) in zip(batch, predictions, strict=True):
        assert (
            row_id == row["row_id"] and category in CATEGORIES and 0 <= confidence <= 1
        )
        label = (row["category"] or "").lower()
        if label in CATEGORIES and (row["sku"] or "").lower() not in known_skus:
            is_correct.append(category == label)
    if len(known_skus) >= 500:
        assert np.mean(is_correct) > 0.8
        assert reported(spark, out_dir) == pytest.approx(np.mean(is_correct), abs=0.01)


def test_predicted_category_depends_only_on_text_features(spark, shop):
    shop.product(1, title="Poetry anthology", category="books")
    shop.product(2, title="Rye bread", category="food")
    shop.product_intake(1, title="Fresh bread", category="books", tags="new")
    shop.product_intake(2, title="FRESH BREAD", description="", category="home")
    first, second = collect_sorted_rows(classify_product_category(spark, shop.write()))
    assert first[1:] == second[1:] and first[1] == "food"


def test_cancellation_model_meets_auc_threshold_on_holdout_orders(
    spark, data_dir, out_dir
):
    holdout_orders = [
        row for row in read_export(data_dir, ORDERS) if row["created_at"] >= MAY
    ]
    predictions = collect_sorted_rows(
        predict_order_cancellation(spark, data_dir, out_dir)
    )
    labels = sorted((row["id"], row["status"] == "cancelled") for row in holdout_orders)
    assert [row[:2] for row in predictions] == labels
    assert all(0 <= risk <= 1 for _, _, risk in predictions)

    if len(holdout_orders) >= 500:
        positive_scores, negative_scores = (
            [row[2] for row in predictions if row[1] == label]
            for label in (True, False)
        )
        auc = np.greater.outer(positive_scores, negative_scores).mean()
        assert auc > 0.65
        assert reported(spark, out_dir) == pytest.approx(auc, abs=0.01)


def test_cancellation_risk_has_no_target_leakage(spark, shop):
    for order_id in range(20):
        status = "cancelled" if order_id in (9, 15, 17, 19) else "paid"
        shop.order(
            order_id,
            created_at=MAY - timedelta(1),
            total_amount=order_id,
            status=status,
        )
    shop.order(100, status="cancelled", payment_status="refunded", paid_at=None)
    shop.order(101, status="completed", delivery_date=date(2026, 5, 9))
    first, second = collect_sorted_rows(predict_order_cancellation(spark, shop.write()))
    assert first[2] == second[2] < 0.2


def test_segments_are_compact_and_non_empty(spark, data_dir):
    paid_orders = defaultdict(list)
    for order in read_export(data_dir, ORDERS):
        if order["payment_status"] == "paid" and order["paid_at"]:
            paid_orders[order["customer_id"]].append(
                (order["paid_at"].date(), order["total_amount"])
            )
    last_paid_dates = {
        customer_id: max(orders)[0] for customer_id, orders in paid_orders.items()
    }
    as_of_date = max(last_paid_dates.values(), default=None)
    expected_rfm = [
        (
            customer_id,
            (as_of_date - last_paid_dates[customer_id]).days,
            len(paid_orders[customer_id]),
            sum(total for _, total in paid_orders[customer_id]),
        )
        for customer_id in sorted(
            paid_orders.keys() & {row["id"] for row in read_export(data_dir, CUSTOMERS)}
        )
    ]

    rows = collect_sorted_rows(segment_customers(spark, data_dir))
    num_distinct_points = len({row[1:4] for row in rows})
    assert [row[:4] for row in rows] == expected_rfm
    assert len({row[1:] for row in rows}) == num_distinct_points
    assert {row[4] for row in rows} == set(range(min(5, num_distinct_points)))
    if rows:
        features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        segments = np.array([row[4] for row in rows])
        clusters = (features[segments == segment] for segment in set(segments))
        inertia = sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        assert inertia <= 0.4 * (features**2).sum()


def test_forecast_beats_historical_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    order_ids = defaultdict(set)
    for order, product in non_cancelled_lines(data_dir):
        order_ids[product["category"], order["created_at"].date()].add(order["id"])
    start_date = min(row["created_at"] for row in read_export(data_dir, ORDERS)).date()
    train_dates = [
        start_date + timedelta(day) for day in range((JUNE.date() - start_date).days)
    ]
    historical_means = {
        category: np.mean([len(order_ids[category, day]) for day in train_dates])
        for category in CATEGORIES
    }

    rows = collect_sorted_rows(forecast_category_demand(spark, data_dir))
    holdout_dates = [JUNE.date() + timedelta(day) for day in range(30)]
    actual_demand = [
        (category, day, len(order_ids[category, day]))
        for category in sorted(CATEGORIES)
        for day in holdout_dates
    ]
    assert [row[:3] for row in rows] == actual_demand
    total_abs_error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert total_abs_error < 0.7 * sum(
        abs(historical_means[category] - actual) for category, _, actual, _ in rows
    )


def test_forecast_is_constant_with_single_day_of_history(spark, shop):
    assert forecast_category_demand(spark, shop.write()).isEmpty()
    shop.product(1)
    shop.product(2, category="food")
    shop.order(1, created_at=JUNE - timedelta(hours=1))
    shop.line(1, 1)
    for order_id in (2, 3, 4):
        shop.order(order_id, created_at=JUNE)
        shop.line(order_id, 1)
        shop.line(order_id, 2)
    assert collect_sorted_rows(
        forecast_category_demand(spark, shop.write(), days=2)
    ) == [
        ("electronics", date(2026, 6, 1), 3, pytest.approx(1)),
        ("electronics", date(2026, 6, 2), 0, pytest.approx(1)),
    ]
