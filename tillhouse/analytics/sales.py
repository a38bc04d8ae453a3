"""Sales reports by store and calendar period. Inputs can be bronze tables or their gold counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    some,
    to_date,
    when,
    zeroifnull,
)

from tillhouse.entities import ITEMS
from tillhouse.functions import money
from tillhouse.operators.joins import adaptive_join
from tillhouse.plans.gold import calendar_columns
from tillhouse.plans.parents import with_order, with_product, with_store


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null ``ordered_at`` and add an ``order_date`` column."""
    return orders.filter("ordered_at IS NOT NULL").withColumn(
        "order_date", to_date("ordered_at")
    )


def daily_store_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute order count, distinct customers, sales, tax and cumulative sales per store and day."""
    daily_sales = (
        filter_dated_orders(orders)
        .groupBy("store_id", "order_date")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            money.sum_or_zero("order_total").alias("sales_amount"),
            money.sum_or_zero("tax_paid").alias("tax_amount"),
        )
    )
    # Each window partition has one row per day, regardless of the store's order volume.
    running_sales = F.sum("sales_amount").over(
        Window.partitionBy("store_id").orderBy("order_date")
    )
    return adaptive_join(
        daily_sales.withColumn("running_sales_amount", running_sales),
        stores,
        "store_id",
    ).select(
        "store_id",
        "order_date",
        "store_name",
        *daily_sales.columns[2:],
        "running_sales_amount",
    )


def weekday_sales(orders: DataFrame) -> DataFrame:
    """Compute order count and average daily sales per quarter and weekday, excluding days without orders."""
    daily_sales = (
        filter_dated_orders(orders)
        .groupBy("order_date")
        .agg(count("*").alias("orders"), F.sum("order_total").alias("sales"))
    )
    return (
        daily_sales.withColumns(calendar_columns("order_date"))
        .groupBy("year_number", "quarter_number", "day_of_week", "day_name")
        .agg(
            count("*").alias("trading_days"),
            F.sum("orders").alias("order_count"),
            money.sum_or_zero("sales").alias("sales_amount"),
        )
        .withColumn(
            "avg_daily_sales", money.mean(col("sales_amount"), col("trading_days"))
        )
    )


def top_products_per_store(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    max_rank: int = 5,
) -> DataFrame:
    """Return each store's top products by revenue, up to dense rank ``max_rank``. Ties can produce extra rows."""
    units_sold = (
        with_order(items.select(*ITEMS.columns), orders.select("order_id", "store_id"))
        .groupBy("store_id", "product_sku")
        .agg(count("*").alias("items_sold"))
    )
    product_sales = adaptive_join(
        units_sold, products.filter(col("price").isNotNull()), "product_sku", "inner"
    )
    # The rank limit is pushed down before the shuffle, so each task shuffles only its top products per store.
    revenue_rank = dense_rank().over(
        Window.partitionBy("store_id").orderBy(desc("revenue"))
    )
    top_products = (
        product_sales.withColumn(
            "revenue", (col("items_sold") * col("price")).cast(money.TOTAL_TYPE)
        )
        .withColumn("rank", revenue_rank)
        .filter(col("rank") <= max_rank)
    )
    return adaptive_join(
        top_products, stores.select("store_id", "store_name"), "store_id", "inner"
    ).select(
        "store_id",
        "product_sku",
        "store_name",
        "product_name",
        "items_sold",
        "revenue",
        col("rank").cast("bigint").alias("revenue_rank"),
    )


def order_amount_audit(
    orders: DataFrame, items: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return orders whose amounts do not reconcile with item prices, the store's tax rate or each other.

    A mismatch flag is null if any of its inputs is null. Only orders with at least one true flag are returned.
    """
    priced_items = with_product(
        items.select(*ITEMS.columns), products.select("product_sku", "price"), "left"
    )
    item_totals = priced_items.groupBy("order_id").agg(
        F.sum("price").alias("priced_amount"),
        some(col("price").isNull()).alias("has_unpriced"),
    )
    expected_subtotal = when(
        ~col("has_unpriced").eqNullSafe(True), money.zero_if_null("priced_amount")
    )
    expected_tax = F.round(col("subtotal") * col("tax_rate"), 2).cast(money.TOTAL_TYPE)
    audit_results = with_store(
        orders.join(item_totals, "order_id", "left"), stores, "left", source=orders
    ).select(
        "order_id",
        expected_subtotal.alias("item_amount"),
        expected_tax.alias("expected_tax"),
        (col("subtotal") != expected_subtotal).alias("subtotal_differs"),
        (col("tax_paid") != expected_tax).alias("tax_differs"),
        (col("order_total") != col("subtotal") + col("tax_paid")).alias(
            "total_differs"
        ),
    )
    return audit_results.filter(
        audit_results.subtotal_differs
        | audit_results.tax_differs
        | audit_results.total_differs
    )


def store_report(
    dim_stores: DataFrame,
    dim_customers: DataFrame,
    fact_orders: DataFrame,
    fact_order_items: DataFrame,
) -> DataFrame:
    """Summarize orders, known customers, items sold and sales rank for every store in the star schema."""
    store_customers = fact_orders.select("store_id", "customer_id").distinct()
    customer_counts = (
        adaptive_join(store_customers, dim_customers, "customer_id", "left_semi")
        .groupBy("store_id")
        .count()
    )
    item_totals = (
        with_order(fact_order_items, fact_orders.select("order_id", "store_id"))
        .groupBy("store_id")
        .agg(count("*").alias("items"), F.sum("item_revenue").alias("revenue"))
    )
    return (
        dim_stores.join(customer_counts, "store_id", "left")
        .join(item_totals, "store_id", "left")
        .select(
            "store_id",
            "store_name",
            "total_orders",
            "total_sales_amount",
            zeroifnull("count").alias("customer_count"),
            zeroifnull("items").alias("items_sold"),
            money.zero_if_null("revenue").alias("item_revenue"),
            "store_sales_rank",
        )
    )
