"""Product revenue, margin, supply usage and market basket reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lag,
    size,
    when,
    zeroifnull,
)

from tillhouse.entities import ITEMS, PRODUCTS
from tillhouse.functions import money, times
from tillhouse.operators import windows
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.joins import adaptive_join
from tillhouse.operators.skew import materialize_if_large
from tillhouse.operators.windows import with_window
from tillhouse.plans.gold import type_label
from tillhouse.plans.parents import with_order
from tillhouse.storage.scratch import materialize


def monthly_type_revenue(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute revenue, share of monthly revenue and previous-month revenue per month and product type."""
    revenue_by_type = (
        _count_monthly_units(items, orders)
        .join(products, "product_sku")
        .groupBy("month_start", type_label().alias("product_type"))
        .agg(
            F.sum("units").alias("items_sold"),
            money.sum_or_zero(col("units") * col("price")).alias("revenue"),
        )
    )
    # The window partitions have only one row per product type and one row per month, respectively.
    monthly_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    type_window = Window.partitionBy("product_type").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(type_window) == add_months(
        "month_start", -1
    )
    return revenue_by_type.withColumns(
        {
            "revenue_share": money.share(col("revenue"), monthly_total),
            "previous_month_revenue": when(
                is_consecutive_month, lag("revenue").over(type_window)
            ),
        }
    )


def supply_usage_by_month(
    items: DataFrame, orders: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Compute the monthly units and cost of each supply consumed by items sold."""
    supply_usage = adaptive_join(
        supplies, _count_monthly_units(items, orders), "product_sku", "inner"
    )
    return supply_usage.groupBy("supply_id", "month_start").agg(
        F.sum("units").alias("units_used"),
        count("*").alias("product_count"),
        money.sum_or_zero(col("units") * col("cost")).alias("total_cost"),
        F.sum(when(col("is_perishable"), col("units")).otherwise(0)).alias(
            "perishable_units"
        ),
    )


def product_margin(
    products: DataFrame, items: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Rank products by total margin, (price - supply cost) * units sold. Unpriced products get a null rank."""
    units_sold = items.groupBy("product_sku").agg(count("*").alias("sold"))
    supply_costs = supplies.groupBy("product_sku").agg(
        F.sum("cost").alias("cost"),
        F.sum(when(col("is_perishable"), col("cost"))).alias("perishable"),
    )
    unit_margin = (col("price") - money.zero_if_null("cost")).cast(money.TOTAL_TYPE)
    margins = (
        products.join(units_sold, "product_sku", "left")
        .join(supply_costs, "product_sku", "left")
        .select(
            "product_sku",
            "price",
            money.zero_if_null("cost").alias("total_supply_cost"),
            money.zero_if_null("perishable").alias("perishable_cost"),
            unit_margin.alias("unit_margin"),
            zeroifnull("sold").alias("total_items_sold"),
            (unit_margin * zeroifnull("sold"))
            .cast(money.TOTAL_TYPE)
            .alias("total_margin"),
        )
        .withColumn("is_priced", col("price").isNotNull())
    )
    margin_desc_expr = "-zeroifnull(total_margin)"
    ranked_products = with_window(
        materialize_if_large(margins),
        {"rank": windows.dense_rank(margin_desc_expr)},
        group=["is_priced"],
        order=[margin_desc_expr],
        key=PRODUCTS.key,
    )
    return ranked_products.withColumn(
        "margin_rank", when(col("is_priced"), col("rank"))
    ).drop("is_priced", "rank")


def supply_linked_products(products: DataFrame, supplies: DataFrame) -> DataFrame:
    """Group products into connected components linked by shared perishable supplies.

    A spoiled supply can affect an entire component. Each component is identified by its minimum SKU.
    """
    skus = materialize(products.select("product_sku"))
    perishables = supplies.filter("is_perishable").select("supply_id", "product_sku")
    supply_skus = materialize(
        adaptive_join(perishables, skus, "product_sku", "left_semi")
    )
    # Linking a supply's products to its minimum SKU yields the same components as adding an edge for every pair.
    min_skus = supply_skus.groupBy("supply_id").agg(F.min("product_sku").alias("b"))
    edges = adaptive_join(supply_skus, min_skus, "supply_id", "inner").select(
        col("product_sku").alias("a"), "b"
    )
    labels = connected_components(edges).withColumnRenamed("node", "product_sku")
    sku_components = materialize(
        skus.join(labels, "product_sku", "left").withColumn(
            "component", coalesce("component", "product_sku")
        )
    )
    component_stats = sku_components.groupBy("component").agg(
        F.min("product_sku").alias("group_sku"), count("*").alias("group_size")
    )
    return adaptive_join(sku_components, component_stats, "component", "inner").drop(
        "component"
    )


def basket_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    A lift above 1 means the products are bought together more often than expected if they were independent.
    """
    baskets = _build_baskets(items, min_orders)
    pairs = baskets.frequent_pairs().toDF("sku_a", "sku_b", "pair_orders")
    for suffix in "ab":
        pairs = adaptive_join(
            pairs,
            baskets.frequent_items.toDF(f"sku_{suffix}", f"orders_{suffix}"),
            f"sku_{suffix}",
        )
    return pairs.selectExpr(
        "*",
        f"double(pair_orders) * {baskets.count} / (double(orders_a) * orders_b) AS lift",
    )


def frequent_product_sets(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Return all frequent itemsets, of any size, that occur in at least ``min_orders`` orders."""
    itemsets = _build_baskets(items, min_orders).frequent_sets()
    return itemsets.select("items", size("items"), "baskets").toDF(
        "skus", "set_size", "order_count"
    )


def _build_baskets(items: DataFrame, min_orders: int) -> Baskets:
    return Baskets(
        items.select("order_id", "product_sku")
        .toDF("basket", "item")
        .dropna()
        .distinct(),
        min_orders,
    )


def _count_monthly_units(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Pre-aggregate units sold by product and month so that best sellers do not skew downstream joins."""
    order_months = orders.select(
        "order_id", times.month_start("ordered_at").alias("month_start")
    ).dropna()
    items_with_month = with_order(items.select(*ITEMS.columns), order_months)
    return items_with_month.groupBy("product_sku", "month_start").agg(
        count("*").alias("units")
    )
