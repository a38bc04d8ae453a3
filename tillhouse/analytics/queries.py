"""Analytics queries over the latest records in a directory of source deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, estimates, products, restatements, sales
from tillhouse.entities import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, STORES, SUPPLIES
from tillhouse.plans.silver import order_sequence
from tillhouse.sources.deliveries import (
    read_latest_records,
    read_latest_tables,
    standardize_lines,
    read_raw,
)
from tillhouse.storage.scratch import materialize


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, customer count, sales and cumulative sales per store and day."""
    return sales.daily_store_sales(*read_latest_tables(spark, data_dir, ORDERS, STORES))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store metrics before and after each load that restated them with late or corrected orders."""
    return restatements.sales_restatements(
        standardize_lines(read_raw(spark, data_dir, ORDERS), ORDERS)
    )


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and average daily sales by quarter and weekday."""
    return sales.weekday_sales(read_latest_records(spark, data_dir, ORDERS))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in each store's top five revenue ranks, including ties."""
    return sales.top_products_per_store(
        *read_latest_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS, STORES)
    )


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose subtotal, tax or total fails reconciliation."""
    return sales.order_amount_audit(
        *read_latest_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS, STORES)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first order month."""
    return customers.cohort_retention(
        *read_latest_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between each customer's consecutive orders."""
    return customers.reorder_gaps(read_latest_records(spark, data_dir, ORDERS))


def high_value_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order at which each customer first reached the high-value threshold."""
    orders, known_customers = read_latest_tables(spark, data_dir, ORDERS, CUSTOMERS)
    sequenced_orders = order_sequence(
        materialize(
            orders.select("order_id", "customer_id", "ordered_at", "order_total")
        )
    )
    return customers.high_value_crossing(sequenced_orders, known_customers)


def segment_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by customer segment and product type."""
    known_customers, orders, *items_and_products = read_latest_tables(
        spark, data_dir, CUSTOMERS, ORDERS, ITEMS, PRODUCTS
    )
    materialized_orders = materialize(
        orders.select("order_id", "customer_id", "order_total")
    )
    return customers.segment_product_mix(
        known_customers, materialized_orders, *items_and_products
    )


def monthly_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item revenue per product type and month."""
    return products.monthly_type_revenue(
        *read_latest_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS)
    )


def supply_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly units and cost of each supply consumed by items sold."""
    return products.supply_usage_by_month(
        *read_latest_tables(spark, data_dir, ITEMS, ORDERS, SUPPLIES)
    )


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by total margin."""
    return products.product_margin(
        *read_latest_tables(spark, data_dir, PRODUCTS, ITEMS, SUPPLIES)
    )


def supply_linked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by shared perishable supplies."""
    return products.supply_linked_products(
        *read_latest_tables(spark, data_dir, PRODUCTS, SUPPLIES)
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least three orders, with their lift."""
    return products.basket_pairs(read_latest_records(spark, data_dir, ITEMS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of products bought together in at least twenty orders."""
    return products.frequent_product_sets(read_latest_records(spark, data_dir, ITEMS))


def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store, by month and over all time."""
    return estimates.estimate_store_customers(
        read_latest_records(spark, data_dir, ORDERS)
    )


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each store's order totals."""
    return estimates.estimate_order_total_quantiles(
        read_latest_records(spark, data_dir, ORDERS)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products accounting for at least 0.2% of all items sold, with estimated counts."""
    return estimates.estimate_best_sellers(read_latest_records(spark, data_dir, ITEMS))
