"""Gold layer: a star schema of six dimensions and three fact tables, derived from the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    date_format,
    dayofmonth,
    lit,
    md5,
    month,
    quarter,
    rpad,
    to_date,
    weekday,
    year,
)

from tillhouse.functions.times import date_id

UNKNOWN_TYPE = "unknown"

# Day and month names are right-padded with spaces to the length of the longest name.
_NAME_WIDTH = 9


def type_label() -> Column:
    """Return the product type, replacing null with ``UNKNOWN_TYPE``."""
    return coalesce("product_type", lit(UNKNOWN_TYPE))


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return the date dimension's attribute columns. Weeks run from Monday (1) to Sunday (7)."""
    return {
        "date_id": date_id(date_col),
        "date_day": col(date_col),
        "year_number": year(date_col),
        "quarter_number": quarter(date_col),
        "month_number": month(date_col),
        "day_of_month": dayofmonth(date_col),
        "day_of_week": weekday(date_col) + 1,
        "day_name": rpad(date_format(date_col, "EEEE"), _NAME_WIDTH, " "),
        "month_name": rpad(date_format(date_col, "MMMM"), _NAME_WIDTH, " "),
    }


def dim_customers(customers: DataFrame) -> DataFrame:
    """Return the silver customers unchanged, as they already include lifetime totals, rank and segment."""
    return customers


def dim_dates(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct order dates and store opening dates."""
    timestamps_df = (
        orders.select("ordered_at")
        .union(stores.select("opened_at"))
        .toDF("moment")
        .dropna()
    )
    dates_df = timestamps_df.select(to_date("moment").alias("day")).distinct()
    return dates_df.withColumns(calendar_columns("day")).drop("day")


def dim_product_types(products: DataFrame) -> DataFrame:
    """Build the product type dimension with the average price per type.

    Products with a null type are averaged separately from those of type ``unknown`` but get the same label
    and key. If the averages differ, the key is duplicated, which the uniqueness test reports.
    """
    return products.select(
        md5(type_label()).alias("product_type_id"),
        type_label().alias("product_type"),
        "avg_price_in_product_type",
    ).distinct()


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension with sales, supply cost and rank, replacing the type with a foreign key."""
    return _replace_column(
        products, "product_type", product_type_id=md5(type_label())
    ).drop("avg_price_in_product_type")


def dim_stores(stores: DataFrame) -> DataFrame:
    """Build the store dimension with totals and rank, replacing the opening timestamp with a date and date key."""
    return _replace_column(
        stores,
        "opened_at",
        opened_date=to_date("opened_at"),
        opened_date_id=date_id("opened_at"),
    )


def dim_supplies(supplies: DataFrame) -> DataFrame:
    """Build the supply dimension with a surrogate key hashed from the supply ID and product SKU."""
    key_cols = ["supply_id", "product_sku"]
    supply_key = md5(array_join(array(*key_cols), "|", null_replacement=""))
    return supplies.select(
        supply_key.alias("supply_key"), *key_cols, *supplies.drop(*key_cols).columns
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order, with dimension keys, the customer's order sequence and amounts."""
    return orders.select(
        "order_id",
        "customer_id",
        "store_id",
        date_id("ordered_at").alias("order_date_id"),
        "ordered_at",
        "customer_order_number",
        "customer_running_purchase_amount",
        "previous_order_at",
        "subtotal",
        "tax_paid",
        "order_total",
    )


def fact_order_items(items: DataFrame) -> DataFrame:
    """Return one row per unit sold, valued at the product's current price."""
    return items.select(
        "item_id",
        "order_id",
        "customer_id",
        "product_sku",
        date_id("ordered_at").alias("order_date_id"),
        "ordered_at",
        "item_number_in_order",
        "items_in_order",
        lit(1).alias("quantity"),
        "item_price",
        col("item_price").alias("item_revenue"),
    )


def fact_customer_products(purchases: DataFrame) -> DataFrame:
    """Return one row per customer and product, dropping the names stored in the dimensions."""
    return purchases.drop("customer_name", "product_name")


def _replace_column(df: DataFrame, old_col: str, **new_cols: Column) -> DataFrame:
    """Replace ``old_col`` with ``new_cols`` at the same position."""
    index = df.columns.index(old_col)
    replacements = (column.alias(name) for name, column in new_cols.items())
    return df.select(*df.columns[:index], *replacements, *df.columns[index + 1 :])
