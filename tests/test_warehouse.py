"""Tests for warehouse models on a small, hand-verifiable dataset, and for recovery from interrupted runs."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import samples
from tests.support import Stopped, assert_matches_sql, assert_same_rows, stop
from tillhouse.plans.models import LAYER_BY_TABLE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.star_schema import ModelColumn, run_tests
from tillhouse.session import run_in_parallel

SUNDAY = datetime(2024, 5, 5, 23, 59)
MONDAY = datetime(2024, 9, 30)

INPUT_TABLES = {
    "raw_customers": [
        ("ada", "Ada"),
        ("bo", "Bo"),
        ("cy", "Cy"),
        ("idle", "Idle"),
        ("refunded", "Ray"),
    ],
    "raw_stores": [
        ("north", "North", SUNDAY, Decimal("0.0625")),
        ("planned", "Planned", None, None),
    ],
    "raw_products": [
        ("tea", "Tea", "drink", Decimal(3), "hot"),
        ("cola", "Cola", "drink", Decimal(4), "unsold"),
        ("untyped", "Untyped", None, Decimal(1), None),
        ("labelled", "Labelled", "unknown", Decimal(2), None),
    ],
    "raw_orders": [
        ("undated", "ada", None, "north", None, None, Decimal(1000)),
        ("tie b", "ada", SUNDAY, "north", None, None, Decimal(4000)),
        ("tie a", "ada", SUNDAY, "north", None, None, None),
        ("almost", "bo", MONDAY, "closed", None, None, Decimal("4999.99")),
        ("equal", "cy", MONDAY, None, None, None, Decimal("4999.99")),
        ("refund", "refunded", MONDAY, "north", None, None, Decimal(-5)),
        ("stranger's", "stranger", MONDAY, "north", None, None, Decimal(1)),
    ],
    "raw_items": [
        ("i2", "tie a", "tea"),
        ("i1", "tie a", "tea"),
        ("i3", "tie b", "tea"),
        ("i4", "tie b", "gone"),
        ("i5", "lost", "tea"),
    ],
    "raw_supplies": [
        ("lid", "Lid", Decimal(1), False, "tea", None),
        ("cup", "Cup", Decimal(1), False, "tea", None),
        ("water", "Water", None, True, "tea", None),
        ("cup", "Cup", Decimal(1), False, "gone", None),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    tables = {
        name: [(*row, 1, line_no) for line_no, row in enumerate(rows)]
        for name, rows in INPUT_TABLES.items()
    }
    return samples.write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def built(spark, shop_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.build(shop_dir)
    return warehouse


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_customers_are_dense_ranked_and_segmented_by_threshold(built):
    assert_same_rows(
        built.read("dim_customers").select(
            "customer_id",
            "total_orders",
            "avg_order_amount",
            "customer_value_rank",
            "customer_segment",
        ),
        [
            ("ada", 3, 2500.0, 1, "high_value"),
            ("bo", 1, 4999.99, 2, "active"),
            ("cy", 1, 4999.99, 2, "active"),
            ("idle", 0, 0.0, 3, "no_orders"),
            ("refunded", 1, -5.0, 4, "no_orders"),
        ],
    )


def test_order_sequence_breaks_ties_by_id_and_sorts_null_dates_last(built):
    window_columns = (
        "customer_order_number",
        "customer_running_purchase_amount",
        "previous_order_at",
    )
    assert_same_rows(
        built.read("fact_orders")
        .filter("customer_id = 'ada'")
        .select("order_id", *window_columns, "order_date_id"),
        [
            ("tie a", 1, None, None, 20240505),
            ("tie b", 2, 4000, SUNDAY, 20240505),
            ("undated", 3, 5000, SUNDAY, None),
        ],
    )


def test_orphaned_items_are_kept(built):
    assert_same_rows(
        built.read("fact_order_items").select(
            "item_id",
            "customer_id",
            "item_number_in_order",
            "items_in_order",
            "item_revenue",
        ),
        [
            ("i1", "ada", 1, 2, 3),
            ("i2", "ada", 2, 2, 3),
            ("i3", "ada", 1, 2, 3),
            ("i4", "ada", 2, 2, None),
            ("i5", None, 1, 1, 3),
        ],
    )


def test_unknown_customers_and_products_are_aggregated_under_null_keys(built):
    expected = [
        ("ada", "tea", 2, 9, 3.0),
        ("ada", None, 1, None, None),
        (None, "tea", 0, 3, 3.0),
    ]
    assert_same_rows(built.read("fact_customer_products"), expected)


def test_customer_products_grain_passes_composite_key_checks(built):
    grain = ModelColumn(
        "fact_customer_products", "to_json(array(customer_id, product_sku))"
    )
    assert [row.passed for row in run_tests(built.read, {grain: []}).collect()] == [
        True,
        True,
    ]


def test_order_without_items_has_null_order_id(built):
    assert_same_rows(
        built.read("silver_customer_order_items")
        .filter("order_id IS NULL")
        .select("customer_id", "ordered_at"),
        [
            ("ada", None),
            ("bo", MONDAY),
            ("cy", MONDAY),
            ("refunded", MONDAY),
            ("idle", None),
        ],
    )


def test_supplies_with_null_cost_rank_first(built):
    assert_same_rows(
        built.read("dim_supplies").select(
            "supply_key", "product_name", "supply_cost_rank_for_product"
        ),
        [
            (md5("water|tea"), "Tea", 1),
            (md5("cup|tea"), "Tea", 2),
            (md5("lid|tea"), "Tea", 3),
            (md5("cup|gone"), None, 1),
        ],
    )


def test_dates_have_iso_weekdays_and_padded_names(built):
    assert_same_rows(
        built.read("dim_dates"),
        [
            (20240505, date(2024, 5, 5), 2024, 2, 5, 5, 7, "Sunday   ", "May      "),
            (20240930, date(2024, 9, 30), 2024, 3, 9, 30, 1, "Monday   ", "September"),
        ],
    )


def test_quality_checks_detect_orphans_and_duplicate_unknown_product_type(built):
    assert {
        (row.model, row.column_name, row.test, row.failures) for row in built.test()
    } == {
        ("dim_product_types", "product_type_id", "unique", 1),
        ("dim_supplies", "product_sku", "relationships", 1),
        ("fact_orders", "customer_id", "relationships", 1),
        ("fact_orders", "store_id", "relationships", 1),
        ("fact_order_items", "order_id", "relationships", 1),
        ("fact_order_items", "product_sku", "relationships", 1),
    }
    assert built.test_results().read().count() == 26


def test_builds_only_selected_models_and_their_dependencies(spark, shop_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match="dim_nothing"):
        warehouse.build(shop_dir, ["dim_nothing"])
    warehouse.build(shop_dir, ["dim_stores"])
    table_paths = {str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")}
    assert table_paths == {
        "bronze/bronze_stores",
        "bronze/bronze_orders",
        "silver/silver_stores",
        "gold/dim_stores",
    }


def test_every_stored_table_matches_reference_sql(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build(odd_dir)
    run_in_parallel(
        spark,
        lambda name: assert_matches_sql(warehouse.read(name), odd_dir, name),
        LAYER_BY_TABLE,
    )


def test_incremental_run_resumes_after_post_merge_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    failing_warehouse = Warehouse(spark, str(tmp_path))
    rebuild = failing_warehouse.rebuild
    monkeypatch.setattr(
        failing_warehouse,
        "rebuild",
        lambda: stop() if failing_warehouse.runs().exists() else rebuild(),
    )
    with pytest.raises(Stopped):
        failing_warehouse.run_each_load(odd_dir)
    restarted_warehouse = Warehouse(spark, str(tmp_path))
    restarted_warehouse.run_each_load(odd_dir)
    restarted_warehouse.run_each_load(odd_dir)
    assert_matches_sql(
        restarted_warehouse.runs().read(), odd_dir, "warehouse_incremental_run"
    )
