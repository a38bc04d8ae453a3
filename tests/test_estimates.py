"""Tests that sketch-based estimates stay within their error bounds, even when the input exceeds sketch capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_distinct, sort_array

from tillhouse.analytics import estimates
from tillhouse.entities import ITEMS, ORDERS
from tillhouse.functions.times import month_start
from tillhouse.sources.deliveries import read_latest_records


@pytest.fixture(scope="module", params=["odd", "many"])
def orders(request, spark, odd_dir):
    if request.param == "odd":
        return read_latest_records(spark, odd_dir, ORDERS)
    return spark.range(200_000).selectExpr(
        "string(pmod(hash(id), 90000)) AS customer_id",
        "string(least(id % 10, 3)) AS store_id",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-01') AS ordered_at",
        "CAST(hash(id, 1) / 1000 AS decimal(18,2)) AS order_total",
    )


def test_distinct_customer_estimates_are_within_five_percent(orders):
    exact_df = (
        orders.dropna(subset=["customer_id", "store_id", "ordered_at"])
        .withColumn("month", month_start("ordered_at"))
        .rollup("store_id", "month")
        .agg(F.count("*"), count_distinct("customer_id"))
        .dropna(subset="store_id")
    )
    estimates_by_group = {
        row[:2]: row[2:] for row in estimates.estimate_store_customers(orders).collect()
    }
    for store_id, month, order_count, customer_count in exact_df.collect():
        reported_order_count, estimate = estimates_by_group.pop((store_id, month))
        assert (
            reported_order_count == order_count
            and abs(estimate - customer_count) <= 0.05 * customer_count
        )
    assert not estimates_by_group


def test_quantiles_are_observed_values_within_rank_error(orders):
    orders_by_store = orders.dropna(subset="order_total").groupBy("store_id")
    totals_by_store = dict(
        orders_by_store.agg(sort_array(collect_list("order_total"))).collect()
    )
    for row in estimates.estimate_order_total_quantiles(orders).collect():
        values = totals_by_store.pop(row.store_id)
        assert row.order_count == len(values) and row.p50 <= row.p90 <= row.p99
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )
    assert not totals_by_store


@pytest.mark.parametrize("kind", ["odd", "long tail"])
def test_best_sellers_include_frequent_and_exclude_rare_products(spark, odd_dir, kind):
    # Product n accounts for 2n + 1 of the first 90,000 items; every other item has a unique SKU.
    sku = "string(IF(id * 7919 % 250000 < 90000, floor(sqrt(id * 7919 % 250000)), -id)) AS product_sku"
    long_tail_df = spark.range(250_000, numPartitions=4).selectExpr(sku)
    items_df = (
        read_latest_records(spark, odd_dir, ITEMS) if kind == "odd" else long_tail_df
    )
    exact_counts = dict(
        items_df.dropna(subset="product_sku").groupBy("product_sku").count().collect()
    )
    total = sum(exact_counts.values())
    best_sellers = estimates.estimate_best_sellers(items_df).collect()
    assert {sku for sku, count in exact_counts.items() if count >= 0.002 * total} <= {
        row.product_sku for row in best_sellers
    }
    for sku, estimate, total_items in best_sellers:
        assert (
            total_items == total
            and exact_counts[sku] >= 0.001 * total
            and abs(estimate - exact_counts[sku]) <= 0.0005 * total
        )
