"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    xxhash64,
)

from tillhouse.functions import money, times
from tillhouse.storage.scratch import materialize

# 2**14 HyperLogLog registers give a relative standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# This KLL sketch size keeps the normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The error of the frequent-items sketch is bounded by this factor * item count / sketch capacity.
_FREQUENCY_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 64


def estimate_store_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, plus an all-time rollup per store (with a null month).

    Each order is added to one monthly HyperLogLog sketch; the all-time estimate comes from their union.
    """
    monthly_sketches = (
        orders.dropna(subset=["customer_id", "store_id", "ordered_at"])
        .groupBy("store_id", times.month_start("ordered_at").alias("month_start"))
        .agg(
            count("*").alias("orders"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("customer_id"), _DISTINCT_SKETCH_BITS).alias(
                "customers"
            ),
        )
    )
    return monthly_sketches.groupingSets(
        [["store_id", "month_start"], ["store_id"]], "store_id", "month_start"
    ).agg(
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )


def estimate_order_total_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each store's order totals.

    The KLL sketch stores integer cents, so every estimate is an order total present in the input.
    """
    total_cents = (col("order_total") * 100).cast("bigint")
    store_sketches = (
        orders.dropna(subset="order_total")
        .groupBy("store_id")
        .agg(
            count("*").alias("order_count"),
            kll_sketch_agg_bigint(total_cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
            / 100
        ).cast(money.AMOUNT_TYPE)
        for name, rank in _QUANTILES.items()
    }
    return store_sketches.withColumns(quantiles).drop("sketch")


def estimate_best_sellers(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every product with at least ``min_share`` of all items sold, and none below half that share.

    The count error is less than ``min_share / 4`` times the total item count. Per-partition sketches are merged
    in groups to avoid a single-task bottleneck, then the top-k counts are summed across groups.
    """
    error_budget = min_share / 4
    # Split the error budget evenly between per-group top-k truncation and sketch error.
    top_k = math.ceil(2 / error_budget)
    sketch_capacity = math.ceil(_FREQUENCY_ERROR_FACTOR * top_k)
    top_k_by_group = materialize(
        items.dropna(subset="product_sku")
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("*").alias("items"),
            expr(f"approx_top_k(product_sku, {top_k}, {sketch_capacity}) AS leaders"),
        )
    )
    return (
        top_k_by_group.select(inline("leaders").alias("product_sku", "items"))
        .groupBy("product_sku")
        .agg(F.sum("items").alias("items_estimate"))
        .withColumn("total_items", top_k_by_group.agg(F.sum("items")).scalar())
        .filter(
            col("items_estimate") >= (min_share - error_budget) * col("total_items")
        )
    )
