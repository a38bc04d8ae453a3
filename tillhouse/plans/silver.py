"""The silver layer: bronze rows enriched with related attributes, aggregates, sequence numbers and ranks.

Every function takes bronze tables, which are unique by key, or the ``sales`` DataFrame joined from them. Totals are
aggregated before they are joined.
Joins on non-unique keys and all windows go through ``tillhouse.operators``, so a skewed customer,
order or product key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from tillhouse.entities import ITEMS, ORDERS, PRODUCTS, SUPPLIES
from tillhouse.functions import money
from tillhouse.operators import windows
from tillhouse.operators.skew import materialize_if_large, will_be_broadcast
from tillhouse.operators.windows import with_window
from tillhouse.plans.parents import with_customer, with_product, with_store

HIGH_VALUE_THRESHOLD = 5000

_ORDER_ITEM_MEASURES = {
    "item_number_in_order": windows.position(),
    "items_in_order": windows.group_count(),
}


def customer_segment(amount: Column, threshold: int = HIGH_VALUE_THRESHOLD) -> Column:
    """Segment a customer by lifetime purchase amount. A total of zero or less is labelled ``no_orders``."""
    return (
        when(amount >= threshold, "high_value")
        .when(amount > 0, "active")
        .otherwise("no_orders")
    )


def silver_customers(
    customers: DataFrame, orders: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return every customer with order totals, a global rank by purchase amount and a segment."""
    totals = _with_order_totals(
        customers, orders, "customer_id", "total_purchase_amount"
    )
    ranked = _with_rank(
        totals, "customer_id", "total_purchase_amount", "customer_value_rank"
    )
    return ranked.withColumn(
        "customer_segment", customer_segment(col("total_purchase_amount"), threshold)
    )


def silver_stores(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every store with order totals and a global rank by sales amount."""
    totals = _with_order_totals(stores, orders, "store_id", "total_sales_amount")
    return _with_rank(totals, "store_id", "total_sales_amount", "store_sales_rank")


def silver_products(
    products: DataFrame, items: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Return every product with sales and supply totals, its type's average price and its revenue rank in the type."""
    item_counts = items.groupBy("product_sku").agg(count("*").alias("sold"))
    supply_totals = supplies.groupBy("product_sku").agg(
        count("*").alias("supplies"), F.sum("cost").alias("cost")
    )
    totals = (
        products.join(item_counts, "product_sku", "left")
        .join(supply_totals, "product_sku", "left")
        .select(
            *products.columns,
            zeroifnull("sold").alias("total_items_sold"),
            money.zero_if_null(col("sold") * col("price")).alias("total_item_revenue"),
            zeroifnull("supplies").alias("supply_count"),
            money.zero_if_null("cost").alias("total_supply_cost"),
        )
    )
    measures = {
        "type_prices": windows.group_sum("price"),
        "type_priced": windows.group_count("price"),
        "revenue_rank_in_product_type": windows.dense_rank("-total_item_revenue"),
    }
    ranked = with_window(
        materialize_if_large(totals),
        measures,
        group=["product_type"],
        order=["-total_item_revenue"],
        key=PRODUCTS.key,
    )
    avg_price = money.mean(col("type_prices"), col("type_priced")).alias(
        "avg_price_in_product_type"
    )
    return ranked.select(*totals.columns, avg_price, "revenue_rank_in_product_type")


def compute_avg_price_by_type(products: DataFrame) -> DataFrame:
    """Compute the average price per product type as ``silver_products`` does, without its other metrics."""
    avg_price = money.mean(F.sum("price"), count("price"))
    return products.groupBy("product_type").agg(
        avg_price.alias("avg_price_in_product_type")
    )


def order_sequence(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Sequence each customer's orders by timestamp, with nulls last and ties broken by order ID."""
    measures = {
        "customer_order_number": windows.position(),
        "customer_running_purchase_amount": windows.running_sum("order_total"),
        "previous_order_at": windows.lag("ordered_at"),
    }
    order_by = ["ordered_at IS NULL", "ordered_at"]
    sequenced = with_window(
        orders,
        measures,
        group=["customer_id"],
        order=order_by,
        key=ORDERS.key,
        parents=customers,
    )
    return _cast_to_total_type(sequenced, "customer_running_purchase_amount")


def silver_orders(
    orders: DataFrame, customers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return every order with its customer and store names and its position in the customer's order history."""
    return with_store(
        order_sequence(orders, customers), stores, "left", source=orders
    ).selectExpr(
        "order_id",
        "customer_id",
        "customer_name",
        "store_id",
        "store_name",
        "ordered_at",
        "date(ordered_at) AS order_date",
        "subtotal",
        "tax_paid",
        "order_total",
        "customer_order_number",
        "customer_running_purchase_amount",
        "previous_order_at",
    )


def item_details(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Number each item within its order and join its order and product columns."""
    numbered = with_window(
        items, _ORDER_ITEM_MEASURES, group=["order_id"], key=ITEMS.key, parents=orders
    )
    return with_product(
        numbered,
        products.withColumnRenamed("price", "item_price"),
        "left",
        source=items,
    )


def sales(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return numbered items joined to their order, customer and product, plus one row per order without items.

    Three silver tables derive from this result. Materializing it once avoids reshuffling the items for each of them.
    """
    orders = orders.selectExpr(
        "order_id", "customer_id", "ordered_at", "true AS is_known_order"
    )
    customer_orders = with_customer(
        orders, customers.selectExpr("*", "true AS is_known_customer"), "left"
    )
    product_lookup = products.selectExpr(
        "* EXCEPT (price)", "price AS item_price", "true AS is_known_product"
    )
    measures = {
        **_ORDER_ITEM_MEASURES,
        "is_first_of_product": windows.is_first_occurrence("product_sku"),
    }

    def with_order_window(df: DataFrame) -> DataFrame:
        return with_window(
            df,
            measures,
            group=["order_id"],
            key=ITEMS.key,
            parents=customer_orders,
            keep_childless=True,
        )

    # Both branches shuffle by order last, which co-locates each order's items so the order columns compress well.
    if will_be_broadcast(product_lookup):
        return with_product(
            with_order_window(items), product_lookup, "left", source=items
        )
    return with_order_window(with_product(items, product_lookup, "left"))


def silver_items(sales: DataFrame) -> DataFrame:
    """Return every sold item with its order, customer and product attributes, which are null when unmatched."""
    return sales.filter("item_id IS NOT NULL").selectExpr(
        "item_id",
        "order_id",
        "customer_id",
        "customer_name",
        "ordered_at",
        "product_sku",
        "product_name",
        "product_type",
        "item_price",
        "item_number_in_order",
        "items_in_order",
    )


def silver_supplies(supplies: DataFrame, products: DataFrame) -> DataFrame:
    """Return every supply with its product's supply totals and its cost rank within the product.

    Null costs rank first, and ties are broken by ID.
    """
    measures = {
        "total_supply_cost_for_product": windows.group_sum("cost"),
        "supply_count_for_product": windows.group_count(),
        "supply_cost_rank_for_product": windows.position(),
    }
    ranked = with_window(
        supplies,
        measures,
        group=["product_sku"],
        order=["-cost"],
        key=SUPPLIES.key,
        parents=products,
    )
    enriched = ranked.selectExpr(
        *supplies.columns, "product_name", "product_type", *measures
    )
    return _cast_to_total_type(enriched, "total_supply_cost_for_product")


def silver_customers_products(sales: DataFrame) -> DataFrame:
    """Aggregate purchases by customer and product. Unmatched customers and products are grouped under null.

    The average is per item, so it reflects the product price rather than the order amount. Distinct orders are
    counted by their first item of each product. Only items with a null first-occurrence flag (those of unmatched
    products or very large orders) are grouped by order. As a result, ``sales`` is scanned twice.
    """
    group_cols = ["customer_id", "customer_name", "product_sku", "product_name"]
    purchases = sales.filter("items_in_order IS NOT NULL").selectExpr(
        "IF(is_known_customer, customer_id, NULL) AS customer_id",
        "customer_name",
        "IF(is_known_product, product_sku, NULL) AS product_sku",
        "product_name",
        "IF(is_known_order, order_id, NULL) AS order_id",
        "IF(is_known_product, is_first_of_product, NULL) AS is_first",
        "item_price AS amount",
        "bigint(item_price IS NOT NULL) AS priced_items",
    )
    per_order = (
        purchases.filter("is_first IS NULL")
        .groupBy(*group_cols, "order_id")
        .agg(
            F.sum("amount").alias("amount"), F.sum("priced_items").alias("priced_items")
        )
        .withColumn("is_first", lit(True))
    )
    flagged_purchases = purchases.filter("is_first IS NOT NULL").unionByName(per_order)
    return flagged_purchases.groupBy(*group_cols).agg(
        expr("count_if(is_first AND order_id IS NOT NULL) AS total_orders_for_product"),
        F.sum("amount").alias("total_purchase_amount_for_product"),
        money.mean(F.sum("amount"), F.sum("priced_items")).alias(
            "avg_order_amount_for_product"
        ),
    )


def silver_customer_order_items(
    sales: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return every customer's orders and items, with one row per customer without orders or order without items.

    ``order_id`` comes from the item, so it is null for an order without items.
    """
    details = sales.filter("is_known_customer").selectExpr(
        "item_id AS order_item_id",
        "IF(item_id IS NULL, NULL, order_id) AS order_id",
        "customer_id",
        "product_sku",
        "customer_name",
        "ordered_at",
        "product_name",
        "item_price AS product_price",
        "product_description",
    )
    without_orders = customers.join(
        orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return details.unionByName(without_orders, allowMissingColumns=True)


def _with_order_totals(
    parent_df: DataFrame, orders: DataFrame, join_key: str, amount_col: str
) -> DataFrame:
    """Add order count, total and average amount, and first and last order timestamps to each customer or store."""
    totals = orders.groupBy(join_key).agg(
        count("*").alias("orders"),
        F.sum("order_total").alias("amount"),
        count("order_total").alias("amounts"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
    )
    return parent_df.join(totals, join_key, "left").select(
        *parent_df.columns,
        zeroifnull("orders").alias("total_orders"),
        money.zero_if_null("amount").alias(amount_col),
        zeroifnull(money.mean(col("amount"), col("amounts"))).alias("avg_order_amount"),
        "first_order_at",
        "last_order_at",
    )


def _with_rank(
    df: DataFrame, key_col: str, amount_col: str, rank_col: str
) -> DataFrame:
    amount_desc = f"-{amount_col}"
    measures = {rank_col: windows.dense_rank(amount_desc)}
    return with_window(
        materialize_if_large(df), measures, order=[amount_desc], key=[key_col]
    )


def _cast_to_total_type(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumn(col_name, col(col_name).cast(money.TOTAL_TYPE))
