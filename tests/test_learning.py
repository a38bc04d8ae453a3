"""Tests that compare the ML models with simple baselines on holdout periods and check for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tests.support import assert_same_rows, create_session, fetch_sql_rows
from tillhouse.entities import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, STORES
from tillhouse.learning import clusters, forecast, queries, recommend, repeat_purchase
from tillhouse.learning.queries import LAST_FOUR_WEEKS, LAST_QUARTER
from tillhouse.sources.deliveries import read_latest_tables


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def get_order_dates(data_dir, entity_name):
    """Return the order dates for each known customer or store, keyed by ID."""
    known_ids = {row[0] for row in fetch_sql_rows(data_dir, f"bronze_{entity_name}s")}
    order_dates = defaultdict(list)
    for key, ordered_at in fetch_sql_rows(
        data_dir, "bronze_orders", f"SELECT {entity_name}_id, ordered_at FROM result"
    ):
        if key in known_ids and ordered_at:
            order_dates[key].append(ordered_at.date())
    return order_dates


def get_train_test_purchases(data_dir):
    """Return each customer's SKUs purchased before the last quarter (train) and from then on (test)."""
    known_skus = {row[0] for row in fetch_sql_rows(data_dir, "bronze_products")}
    train, test = defaultdict(set), defaultdict(set)
    query = "SELECT customer_id, product_sku, ordered_at FROM result"
    for customer_id, sku, ordered_at in fetch_sql_rows(
        data_dir, "silver_customer_order_items", query
    ):
        if sku in known_skus and ordered_at:
            (train if ordered_at.date() < LAST_QUARTER else test)[customer_id].add(sku)
    return train, test


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for customer_id, position, sku in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        recommendations[customer_id].append(sku)
        assert position == len(recommendations[customer_id])
    return recommendations


def area_under_curve(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_clusters_have_lower_inertia_than_spend_quintiles(spark, data_dir):
    rows = (
        queries.customer_clusters(spark, data_dir)
        .orderBy("total_purchase_amount", "customer_id")
        .collect()
    )
    order_dates = get_order_dates(data_dir, "customer")
    latest_date = max(map(max, order_dates.values()))
    expected = {
        customer_id: (len(dates), (latest_date - max(dates)).days)
        for customer_id, dates in order_dates.items()
    }
    assert {
        row.customer_id: (row.total_orders, row.recency_days) for row in rows
    } == expected

    features = np.array(
        [
            (row.total_orders, max(row.total_purchase_amount, 0), row.recency_days)
            for row in rows
        ],
        float,
    )
    features[:, :2] = np.log1p(features[:, :2])
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(rows))
    cluster_labels = np.array([row.cluster for row in rows])
    quintiles = indices * 5 // len(rows)
    assert set(cluster_labels) == set(range(5))
    assert (
        compute_squared_distances(cluster_labels).argmin(axis=1) == cluster_labels
    ).mean() >= 0.95
    assert (
        compute_squared_distances(cluster_labels)[indices, cluster_labels].sum()
        <= 0.8 * compute_squared_distances(quintiles)[indices, quintiles].sum()
    )


def test_clusters_are_independent_of_partitioning(spark, data_root):
    other_session = create_session(
        spark,
        {"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": "false"},
    )
    assert_same_rows(
        *(
            queries.customer_clusters(session, f"{data_root}/sf0.01")
            for session in (spark, other_session)
        )
    )


def test_repeat_purchase_scores_are_calibrated_and_competitive_with_recency_baseline(
    spark, data_dir
):
    rows, order_dates = queries.repeat_purchase_score(
        spark, data_dir
    ).collect(), get_order_dates(data_dir, "customer")
    order_dates = {
        key: dates for key, dates in order_dates.items() if min(dates) < LAST_QUARTER
    }
    train_dates = {
        key: [day for day in dates if day < LAST_QUARTER]
        for key, dates in order_dates.items()
    }
    ordered_again = {
        key: any(LAST_QUARTER <= day < date(2025, 1, 1) for day in order_dates[key])
        for key in train_dates
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(key, len(train_dates[key]), ordered_again[key]) for key in train_dates],
    )

    scores = [row.score for row in rows]
    labels = [row.ordered_again for row in rows]
    recency_auc = area_under_curve(
        [max(train_dates[row.customer_id]).toordinal() for row in rows], labels
    )
    assert all(0 <= score <= 1 for score in scores)
    assert area_under_curve(scores, labels) >= recency_auc - 0.05
    assert abs(np.mean(scores) - np.mean(labels)) <= 0.15


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    order_dates = get_order_dates(data_dir, "store")
    daily_counts = {
        store: Counter(dates)
        for store, dates in order_dates.items()
        if min(dates) < LAST_FOUR_WEEKS
    }
    forecast_dates = [LAST_FOUR_WEEKS + timedelta(n) for n in range(28)]
    rows = queries.store_order_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (store, day, daily_counts[store][day])
            for store in daily_counts
            for day in forecast_dates
        ],
    )

    baseline_dates = {
        day: LAST_FOUR_WEEKS + timedelta(n % 7 - 7)
        for n, day in enumerate(forecast_dates)
    }
    actual, predicted = np.array(
        [(row.actual_orders, row.predicted_orders) for row in rows]
    ).T
    baseline = np.array(
        [daily_counts[row.store_id][baseline_dates[row.order_date]] for row in rows]
    )
    assert predicted.min() >= 0
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        baseline - actual
    )
    assert abs(predicted.sum() - actual.sum()) <= 0.35 * actual.sum()


@pytest.mark.parametrize("daily_change", [1, -3])
def test_forecast_beats_seasonal_naive_baseline_for_high_volume_store_with_trend(
    spark, daily_change
):
    days_df = spark.range(228).selectExpr(
        "date_add(DATE '2024-01-01', int(id)) AS ordered_at", "'busy' AS store_id", "id"
    )
    orders_df = days_df.selectExpr(
        "*", f"explode(sequence(1, 1000 + {daily_change} * id))"
    )
    rows = forecast.store_order_forecast(
        orders_df, days_df.select("store_id"), date(2024, 1, 1) + timedelta(200)
    ).collect()
    baseline_errors = [7 * (day // 7 + 1) * daily_change for day in range(28)]
    errors = [row.predicted_orders - row.actual_orders for row in rows]
    assert len(errors) == 28 and np.linalg.norm(errors) <= 0.5 * np.linalg.norm(
        baseline_errors
    )


@pytest.mark.parametrize(
    ("total", "groups"),
    [
        ("IF(id % 2 = 0, 500, 50000) + id / 100", 5),
        ("500 * pow(10, id % 3) + id / 100", 5),
        ("id % 2", 2),
    ],
)
def test_near_identical_customers_populate_all_possible_clusters(spark, total, groups):
    orders_df = spark.range(1000).selectExpr(
        "id AS customer_id", "DATE '2024-01-01' ordered_at", f"{total} order_total"
    )
    clusters_df = clusters.customer_clusters(orders_df.select("customer_id"), orders_df)
    assert {row.cluster for row in clusters_df.collect()} == set(range(groups))


def test_recommendations_are_personalized_and_beat_popularity_baseline(spark, data_dir):
    (train, test), recommendations = get_train_test_purchases(
        data_dir
    ), collect_recommendations(spark, data_dir)
    buyer_counts = Counter(sku for purchased in train.values() for sku in purchased)
    ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        key: set(islice((sku for sku in ranked_skus if sku not in purchased), 5))
        for key, purchased in train.items()
    }
    hits, baseline_hits = (
        sum(len(test[key].intersection(skus[key])) for key in train)
        for skus in (recommendations, baseline)
    )
    assert hits > baseline_hits
    assert (
        sum(set(recommendations[key]) != baseline[key] for key in train)
        >= len(train) / 2
    )


def test_recommends_up_to_five_unpurchased_products(spark, odd_dir):
    (train, _), recommendations = get_train_test_purchases(
        odd_dir
    ), collect_recommendations(spark, odd_dir)
    candidate_skus = set().union(*train.values())
    assert set(recommendations) <= set(train)
    for customer_id, purchased in train.items():
        assert (
            len(recommendations[customer_id])
            == len(set(recommendations[customer_id]) & (candidate_skus - purchased))
            == min(5, len(candidate_skus - purchased))
        )


@pytest.mark.parametrize("model", ["score", "forecast", "suggestions"])
def test_holdout_orders_do_not_leak_into_predictions(spark, data_root, model):
    entities = ORDERS, CUSTOMERS, STORES, ITEMS, PRODUCTS
    orders_df, customers_df, stores_df, items_df, products_df = read_latest_tables(
        spark, f"{data_root}/sf0.01", *entities
    )
    predict = {
        "score": lambda df: repeat_purchase.repeat_purchase_scores(
            customers_df, df, LAST_QUARTER
        ),
        "forecast": lambda df: forecast.store_order_forecast(
            df, stores_df, LAST_QUARTER
        ),
        "suggestions": lambda df: recommend.recommend(
            items_df, df, customers_df, products_df, LAST_QUARTER
        ),
    }[model]
    train_df = orders_df.filter(f"date(ordered_at) < DATE '{LAST_QUARTER}'")
    assert_same_rows(
        *(
            predict(df).drop("ordered_again", "actual_orders")
            for df in (orders_df, train_df)
        )
    )


def test_clustering_recovers_synthetic_customer_segments(spark):
    # Segment g has 3**g orders per customer, the latest 100 * g days ago. Null dates and unknown customers are noise.
    orders_df = spark.range(100).selectExpr(
        "id AS customer_id",
        "explode(sequence(0, int(pow(3, id % 5)))) AS number",
        "IF(number = 0, NULL, date_sub(DATE '2024-12-31', int(id % 5 * 100 + id % 7))) AS ordered_at",
        "IF(number = 2, NULL, 10 + id % 3) AS order_total",
    )
    rows = clusters.customer_clusters(
        spark.range(95).toDF("customer_id"), orders_df
    ).collect()
    assert sorted((row.customer_id, row.cluster) for row in rows) == [
        (n, n % 5) for n in range(95)
    ]


def test_active_customers_score_high_and_churned_customers_score_low(spark):
    orders_df = spark.range(60).selectExpr(
        "id AS customer_id",
        "explode(sequence(DATE '2023-06-01' + int(id), date(IF(id % 2 = 0, '2024-12-31', '2024-03-01')), "
        "INTERVAL 20 DAYS)) AS ordered_at",
    )
    scores = repeat_purchase.repeat_purchase_scores(
        spark.range(60).toDF("customer_id"), orders_df, LAST_QUARTER
    ).collect()
    assert len(scores) == 60 and all(
        abs(row.score - row.ordered_again) < 0.1 for row in scores
    )


def test_top_recommendation_is_unpurchased_product_from_customer_segment(spark):
    # Each customer buys five of their segment's six products; the third segment has few customers.
    purchases_df = spark.range(70).selectExpr(
        "id AS customer_id",
        "explode(array_remove(sequence(0L, 5L), id % 6)) AS choice",
        "id div 30 * 6 AS taste",
    )
    items_df = purchases_df.selectExpr(
        "customer_id * 6 + choice", "customer_id", "taste + choice"
    ).toDF(*ITEMS.columns)
    orders_df = spark.range(70).selectExpr(
        "id AS order_id", "id AS customer_id", "DATE '2024-01-01' AS ordered_at"
    )
    dimension_dfs = spark.range(70).toDF("customer_id"), spark.range(18).toDF(
        "product_sku"
    )
    top_ranked_df = recommend.recommend(
        items_df, orders_df, *dimension_dfs, LAST_QUARTER
    ).filter("position = 1")
    assert_same_rows(top_ranked_df, [(n, 1, n // 30 * 6 + n % 6) for n in range(70)])


def test_purchase_vectors_are_sparse_and_normalized(spark):
    purchases_df = spark.range(30).selectExpr(
        "id % 10 AS customer_id", "id % 7 AS product_sku", "1 + id % 2 AS units"
    )
    popularity_df = spark.range(7).selectExpr(
        "id AS product_sku", "4 AS buyers", "0.4D AS share"
    )
    vectors = [
        row.features
        for row in recommend._build_purchase_vectors(
            purchases_df, popularity_df
        ).collect()
    ]
    assert all(len(vector.values) <= 3 for vector in vectors)
    assert [vector.norm(2) for vector in vectors] == pytest.approx([1] * 10)


def test_single_customer_gets_cluster_and_score(spark):
    orders_df = spark.sql(
        "SELECT 'a' AS customer_id, TIMESTAMP_NTZ '2024-01-01' AS ordered_at, 1.0 AS order_total"
    )
    customers_df = orders_df.select("customer_id")
    assert clusters.customer_clusters(customers_df, orders_df).collect() == [
        ("a", 1, 1, 0, 0)
    ]
    assert (
        0
        < repeat_purchase.repeat_purchase_scores(customers_df, orders_df, LAST_QUARTER)
        .first()
        .score
        < 1
    )
