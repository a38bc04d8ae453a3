"""Tests for the join of items, orders, customers and products shared by three silver tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests import samples
from tests.support import assert_matches_sql, create_session, collect_job_metrics
from tillhouse.operators.skew import MIN_TASK_ROWS_SETTING
from tillhouse.plans import queries
from tillhouse.plans.warehouse import Warehouse

SALES_MODELS = [
    "silver_items",
    "silver_customers_products",
    "silver_customer_order_items",
]
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def write_sales_tables(output_dir, items, orders):
    """Write the raw sales tables. Customer 4 and SKUs above 2 are missing, and customer 5 has no orders."""
    rows_by_table = {
        "raw_items": [
            (f"item {n}", order_id, sku) for n, (order_id, sku) in enumerate(items)
        ],
        "raw_orders": [
            (str(n), str(n % 5), None, None, None, None, None) for n in range(orders)
        ],
        "raw_customers": [
            (str(n), f"Customer {n}" if n else None) for n in (0, 1, 2, 3, 5)
        ],
        "raw_products": [
            (str(n), f"Product {n}", "drink", Decimal(n) if n else None, None)
            for n in range(3)
        ],
    }
    tables = {
        name: [(*row, 1, line_no) for line_no, row in enumerate(rows)]
        for name, rows in rows_by_table.items()
    }
    return samples.write_tables(output_dir, tables)


def test_rebuild_shares_item_shuffles_across_sales_models(spark, tmp_path):
    data_dir = write_sales_tables(
        tmp_path / "in", [(str(n % 200), str(n % 3)) for n in range(20_000)], orders=200
    )
    warehouse = Warehouse(
        create_session(spark, {MIN_TASK_ROWS_SETTING: 2000}),
        str(tmp_path / "warehouse"),
    )
    warehouse.spark.conf.set(BROADCAST_SETTING, "-1")
    warehouse.merge_deliveries(data_dir)
    # Items are shuffled twice: once by product and once by order.
    assert (
        collect_job_metrics(
            warehouse.spark, lambda: warehouse.rebuild(SALES_MODELS)
        ).shuffled_rows
        < 2.5 * 20_000
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_skewed_empty_and_unknown_orders_are_counted_once(spark, tmp_path, threshold):
    order_ids = [*["1", None, "lost"] * 150, *(str(n % 20) for n in range(100))]
    data_dir = write_sales_tables(
        tmp_path / "in",
        [(order_id, str(n % 7)) for n, order_id in enumerate(order_ids)],
        orders=30,
    )
    session = create_session(
        spark, {MIN_TASK_ROWS_SETTING: 4, BROADCAST_SETTING: threshold}
    )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    warehouse.build(data_dir, SALES_MODELS)
    for name in SALES_MODELS:
        assert_matches_sql(warehouse.read(name), data_dir, name)


def test_small_product_table_with_many_loads_adds_no_item_shuffle(spark, tmp_path):
    items = [(f"item {n}", str(n // 2), str(n % 500), 1, n) for n in range(20_000)]
    data_dir = samples.write_tables(tmp_path, {"raw_items": items})
    spark.range(16 * 500, numPartitions=16).selectExpr(
        "string(id % 500) AS sku",
        "md5(string(id)) AS name",
        "'drink' AS type",
        "'hot' AS description",
        "CAST(id AS decimal(18,2)) AS price",
        "int(id div 500) AS load_no",
        "id AS line_no",
    ).write.parquet(f"{data_dir}/raw_products.parquet", mode="overwrite")
    session = create_session(
        spark, {MIN_TASK_ROWS_SETTING: 2000, BROADCAST_SETTING: "50k"}
    )
    results = []
    metrics = collect_job_metrics(
        session, lambda: results.append(queries.silver_items(session, data_dir))
    )
    # Expect two shuffles: one of the item ID hashes and one of the items by order.
    assert metrics.shuffled_rows < 2.5 * 20_000
    assert_matches_sql(results[0], data_dir, "silver_items")
