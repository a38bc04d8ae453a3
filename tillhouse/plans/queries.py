"""Warehouse jobs that process a directory of raw loads and return a DataFrame.

Each call builds its tables in a new workspace under the shared directory. For a warehouse that persists
across runs, use ``Warehouse`` or the CLI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.analytics.sales import store_report
from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    SUPPLIES,
    Entity,
)
from tillhouse.functions.rows import create_literal_df
from tillhouse.operators.newest import get_latest_with_prefilter, get_latest_per_key
from tillhouse.operators.skew import materialize_if_large
from tillhouse.plans import gold, silver
from tillhouse.plans.bronze import MergeMode
from tillhouse.plans.history import HistoryTable
from tillhouse.plans.models import LAYER_BY_TABLE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.delivery_keys import validate_primary_keys
from tillhouse.quality.profile import profile_table
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_export import export_csv
from tillhouse.sources.csv_files import read_line_table, read_text_file
from tillhouse.sources.deliveries import (
    LINE_ORDER,
    read_latest_records,
    read_latest_tables,
    list_load_numbers,
    read_raw,
    stored_tables,
)
from tillhouse.storage.scratch import new_workspace


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 23 tables from the raw loads, run the gold tests and return each table's row count."""
    warehouse = _create_warehouse(spark)
    warehouse.build(data_dir)
    warehouse.test()
    return warehouse.row_counts()


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the loads incrementally and return a summary of the gold layer after each run."""
    warehouse = _create_warehouse(spark)
    warehouse.run_each_load(data_dir)
    return warehouse.runs().read()


def warehouse_build_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a CSV load on top of the earlier loads, rebuild and test the warehouse, and return the store report."""
    warehouse = _create_warehouse(spark)
    warehouse.merge_deliveries(data_dir)
    warehouse.load_csv(read_line_table(spark, data_dir))
    warehouse.merge_raw_layer()
    warehouse.rebuild()
    warehouse.test()
    return store_report(
        *map(
            warehouse.read,
            ["dim_stores", "dim_customers", "fact_orders", "fact_order_items"],
        )
    )


def warehouse_publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold before and after the latest load, profiling gold as plain Parquet each time."""
    warehouse = _create_warehouse(spark)
    report_rows = []
    raw_dfs = {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}
    latest_load_no = max(list_load_numbers(*raw_dfs.values()), default=0)
    gold_tables = [name for name, layer in LAYER_BY_TABLE.items() if layer == "gold"]
    for publication_no, load_filter in enumerate(
        [f"load_no < {latest_load_no}", "true"], start=1
    ):
        run_in_parallel(
            spark,
            lambda entity: warehouse.bronze(entity).catch_up(
                raw_dfs[entity].filter(load_filter)
            ),
            ENTITIES,
        )
        warehouse.rebuild()
        profiles = run_in_parallel(
            spark,
            lambda name: profile_table(spark.read.parquet(warehouse.table(name).path)),
            gold_tables,
        )
        report_rows += [
            (
                publication_no,
                name,
                column.name,
                column.rows,
                column.filled_rows,
                column.amount_sum,
            )
            for name, column_profiles in zip(gold_tables, profiles)
            for column in column_profiles
        ]
    key_schema = "publication_no int, model string, column_name string"
    return create_literal_df(
        spark,
        report_rows,
        f"{key_schema}, row_count bigint, filled_rows bigint, amount_sum decimal(38,2)",
    )


def csv_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six CSV files into raw tables and return a report that reconciles the line counts."""
    warehouse = _create_warehouse(spark)
    warehouse.load_csv(read_line_table(spark, data_dir))
    return warehouse.csv_report()


def csv_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders CSV, preserving exact amounts and timestamps, and return the raw table."""
    return _load_csv(spark, data_dir, ORDERS)


def csv_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the products CSV, including quoted and long text fields, and return the raw table."""
    return _load_csv(spark, data_dir, PRODUCTS)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customer snapshots in load order. Customers missing from later snapshots are retained."""
    return _merge_bronze(spark, data_dir, CUSTOMERS)


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, late-arriving and corrected orders in load order."""
    return _merge_bronze(spark, data_dir, ORDERS)


def bronze_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge order items in load order. A correction may reassign an item to another order."""
    return _merge_bronze(spark, data_dir, ITEMS)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product snapshots in load order."""
    return _merge_bronze(spark, data_dir, PRODUCTS)


def bronze_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge store snapshots in load order."""
    return _merge_bronze(spark, data_dir, STORES)


def bronze_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all records from the supply snapshots, keyed by supply and product."""
    return _merge_bronze(spark, data_dir, SUPPLIES)


def bronze_supplies_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only supply records modified after the high watermark, and return each row with its source load."""
    table = _create_warehouse(spark).bronze(SUPPLIES)
    table.merge_each_load(read_raw(spark, data_dir, SUPPLIES), MergeMode.WATERMARK)
    return table.read().select(*SUPPLIES.columns, "updated_at", "load_no")


def bronze_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the merged customer table from the latest snapshot, dropping customers deleted at the source."""
    table = _create_warehouse(spark).bronze(CUSTOMERS)
    raw_df = read_raw(spark, data_dir, CUSTOMERS)
    table.merge(raw_df.filter(col("load_no") < raw_df.agg(F.max("load_no")).scalar()))
    table.full_refresh(raw_df)
    return table.rows()


def merge_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only new and changed rows into every bronze table and return merge metrics for each load."""
    warehouse = _create_warehouse(spark)
    raw_dfs = {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}

    def merge_entity(entity: Entity) -> list[tuple]:
        table = warehouse.bronze(entity)
        stored_count = 0
        metrics = []
        for load_no in list_load_numbers(raw_dfs[entity]):
            table.merge_load(raw_dfs[entity], load_no, MergeMode.CHANGED)
            inserted_count, updated_count = table.inserted_and_changed()
            stored_count += inserted_count
            metrics.append(
                (entity.raw_table, load_no, inserted_count, updated_count, stored_count)
            )
        return metrics

    metrics_df = create_literal_df(
        spark,
        [
            row
            for rows in run_in_parallel(spark, merge_entity, ENTITIES)
            for row in rows
        ],
        "table_name string, load_no int, inserted bigint, changed bigint, stored_rows bigint",
    )
    loads_df = metrics_df.join(
        validate_primary_keys(raw_dfs), ["table_name", "load_no"]
    )
    return loads_df.select(
        "table_name",
        "load_no",
        loads_df.null_key_lines.alias("refused"),
        (loads_df.line_count - loads_df.null_key_lines - loads_df.distinct_keys).alias(
            "superseded"
        ),
        "inserted",
        "changed",
        (loads_df.distinct_keys - loads_df.inserted - loads_df.changed).alias(
            "unchanged"
        ),
        "stored_rows",
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of customer names, with the load range in which each version was valid."""
    history = HistoryTable(
        spark, f"{new_workspace(spark)}/history/customer_history", CUSTOMERS
    )
    history.extend(read_raw(spark, data_dir, CUSTOMERS))
    return history.read()


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers with order totals, first and last order, value rank and segment."""
    df = silver.silver_customers(
        *read_latest_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )
    return _publish("silver_customers", df)


def silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stores with order totals, first and last order and sales rank."""
    return _publish(
        "silver_stores",
        silver.silver_stores(*read_latest_tables(spark, data_dir, STORES, ORDERS)),
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish products with sales, supply cost, and the average price and revenue rank within their type."""
    df = silver.silver_products(
        *read_latest_tables(spark, data_dir, PRODUCTS, ITEMS, SUPPLIES)
    )
    return _publish("silver_products", df)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders with names and the per-customer order number, running total and previous order timestamp."""
    orders, customers, stores = read_latest_tables(
        spark, data_dir, ORDERS, CUSTOMERS, STORES
    )
    return _publish(
        "silver_orders",
        silver.silver_orders(materialize_if_large(orders), customers, stores),
    )


def silver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order items joined to their order, customer and product, numbered within each order."""
    return _publish("silver_items", silver.silver_items(_build_sales(spark, data_dir)))


def silver_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish supplies with their product, the product's total supply cost and their cost rank."""
    return _publish("silver_supplies", _build_silver_supplies(spark, data_dir))


def silver_customers_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchases aggregated by customer and product."""
    return _publish(
        "silver_customers_products", _build_silver_customers_products(spark, data_dir)
    )


def silver_customer_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized table of all customers with their orders and items."""
    items, orders, customers, products = stored_tables(
        spark, data_dir, ITEMS, ORDERS, CUSTOMERS, PRODUCTS
    )
    sales = silver.sales(items, orders, customers, products)
    return _publish(
        "silver_customer_order_items",
        silver.silver_customer_order_items(sales, orders, customers),
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension, with lifetime totals, value rank and segment."""
    customers = silver.silver_customers(
        *read_latest_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )
    return _publish("dim_customers", gold.dim_customers(customers))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension, covering every date with an order or a store opening."""
    return _publish(
        "dim_dates",
        gold.dim_dates(*read_latest_tables(spark, data_dir, ORDERS, STORES)),
    )


def dim_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product type dimension, with a hashed surrogate key and the average price per type."""
    avg_prices = silver.compute_avg_price_by_type(
        read_latest_records(spark, data_dir, PRODUCTS)
    )
    return _publish("dim_product_types", gold.dim_product_types(avg_prices))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension, with product type key, sales, supply cost and revenue rank."""
    products = silver.silver_products(
        *read_latest_tables(spark, data_dir, PRODUCTS, ITEMS, SUPPLIES)
    )
    return _publish("dim_products", gold.dim_products(products))


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store dimension, with opening date key, order totals and sales rank."""
    stores = silver.silver_stores(*read_latest_tables(spark, data_dir, STORES, ORDERS))
    return _publish("dim_stores", gold.dim_stores(stores))


def dim_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the supply dimension, with a surrogate key hashed from the supply ID and product SKU."""
    return _publish(
        "dim_supplies", gold.dim_supplies(_build_silver_supplies(spark, data_dir))
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table, with date key, amounts and each customer's order sequence."""
    orders = materialize_if_large(read_latest_records(spark, data_dir, ORDERS))
    return _publish("fact_orders", gold.fact_orders(silver.order_sequence(orders)))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order item fact table, with customer, date key, position in the order and revenue."""
    items, products = stored_tables(spark, data_dir, ITEMS, PRODUCTS)
    item_details = silver.item_details(
        items, read_latest_records(spark, data_dir, ORDERS), products
    )
    return _publish("fact_order_items", gold.fact_order_items(item_details))


def fact_customer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer-product fact table, with order counts and amounts."""
    return _publish(
        "fact_customer_products",
        gold.fact_customer_products(_build_silver_customers_products(spark, data_dir)),
    )


def _build_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    items, products = stored_tables(spark, data_dir, ITEMS, PRODUCTS)
    return silver.sales(
        items, *read_latest_tables(spark, data_dir, ORDERS, CUSTOMERS), products
    )


def _build_silver_customers_products(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _build_sales(spark, data_dir).drop(
        "item_id", "item_number_in_order", "ordered_at", "product_description"
    )
    return silver.silver_customers_products(materialize_if_large(sales))


def _build_silver_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    supplies, products = read_latest_tables(spark, data_dir, SUPPLIES, PRODUCTS)
    return silver.silver_supplies(materialize_if_large(supplies), products)


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_workspace(spark))


def _publish(name: str, rows: DataFrame) -> DataFrame:
    return _create_warehouse(rows.sparkSession).table(name).replace(rows)


def _merge_bronze(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    table = _create_warehouse(spark).bronze(entity)
    table.merge_each_load(read_raw(spark, data_dir, entity))
    return table.rows()


def _load_csv(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = _create_warehouse(spark)
    warehouse.load_csv(read_line_table(spark, data_dir, [entity]))
    return warehouse.raw(entity).read()
