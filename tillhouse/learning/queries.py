"""Queries that train and apply models on the latest records in a source data folder.

The default dates reserve the end of 2024 as a holdout period, so predictions can be evaluated against actuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, STORES
from tillhouse.learning import clusters, forecast, recommend, repeat_purchase
from tillhouse.sources.deliveries import read_latest_tables

LAST_QUARTER = date(2024, 10, 1)
LAST_FOUR_WEEKS = date(2024, 12, 4)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five clusters by order count, spend and recency, as an alternative to the fixed segments."""
    return clusters.customer_clusters(
        *read_latest_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def repeat_purchase_score(
    spark: SparkSession, data_dir: str, as_of: date = LAST_QUARTER
) -> DataFrame:
    """Predict each customer's repeat purchase probability for the quarter starting at ``as_of``."""
    return repeat_purchase.repeat_purchase_scores(
        *read_latest_tables(spark, data_dir, CUSTOMERS, ORDERS), as_of
    )


def store_order_forecast(
    spark: SparkSession, data_dir: str, start: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Return each store's predicted and actual daily orders for the four weeks from ``start``."""
    return forecast.store_order_forecast(
        *read_latest_tables(spark, data_dir, ORDERS, STORES), start
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = LAST_QUARTER
) -> DataFrame:
    """Recommend five products per customer that they had not purchased before the cutoff date."""
    return recommend.recommend(
        *read_latest_tables(spark, data_dir, ITEMS, ORDERS, CUSTOMERS, PRODUCTS), before
    )
