"""Salted joins from the two large tables, orders and items, to their parent tables.

Join keys can be heavily skewed by a walk-in customer, a flagship store, a best-selling product or a null
order ID. See ``salted_join`` for ``how`` and ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.entities import ITEMS, ORDERS
from tillhouse.operators.joins import salted_join


def with_customer(
    orders: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to customers on ``customer_id``."""
    return salted_join(orders, customers, "customer_id", how, key=ORDERS.key)


def with_store(
    orders: DataFrame,
    stores: DataFrame,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join orders to stores on ``store_id``."""
    return salted_join(orders, stores, "store_id", how, key=ORDERS.key, source=source)


def with_order(
    items: DataFrame,
    orders: DataFrame,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join items to orders on ``order_id``."""
    return salted_join(items, orders, "order_id", how, key=ITEMS.key, source=source)


def with_product(
    items: DataFrame,
    products: DataFrame,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join items to products on ``product_sku``."""
    return salted_join(
        items, products, "product_sku", how, key=ITEMS.key, source=source
    )
