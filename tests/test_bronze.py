"""Tests for upserting raw loads into bronze tables by key."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from tillhouse.entities import CUSTOMERS, ITEMS, LOADED_AT_COLUMN, SUPPLIES
from tillhouse.functions.rows import create_literal_df
from tillhouse.plans.bronze import BronzeTable, MergeMode

CUSTOMER_LINES = [
    ("same", "Ada", 1, 1),
    ("renamed", "Bo", 1, 2),
    ("dropped", "Cy", 1, 3),
    (None, "keyless", 1, 4),
    ("same", "Ada", 2, 1),
    ("renamed", "superseded", 2, 2),
    ("renamed", None, 2, 3),
    ("SAME", "Di", 2, 4),
]
EXPECTED_MERGED_ROWS = [
    ("same", "Ada"),
    ("renamed", None),
    ("dropped", "Cy"),
    ("SAME", "Di"),
]


@pytest.fixture
def lines(spark):
    return create_literal_df(
        spark, CUSTOMER_LINES, "id string, name string, load_no int, line_no bigint"
    )


@pytest.fixture
def customers(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path), CUSTOMERS)


def merge_supplies(spark, path, *rows, mode=MergeMode.WATERMARK):
    partial_df = create_literal_df(
        spark,
        rows,
        "id string, sku string, updated_at timestamp_ntz, load_no int, line_no bigint",
    )
    table = BronzeTable(spark, str(path), SUPPLIES)
    raw_df = partial_df.selectExpr(
        "*", "'Cup' AS name", "1 AS cost", "true AS perishable"
    )
    table.merge_each_load(raw_df, mode)
    return table.read().select("supply_id", "product_sku", "load_no", "line_no")


@pytest.mark.parametrize("merge", [BronzeTable.merge_each_load, BronzeTable.catch_up])
def test_merge_upserts_idempotently_without_deleting(customers, lines, merge):
    merge(customers, lines)
    assert_same_rows(customers.rows(), EXPECTED_MERGED_ROWS)
    previous_write = customers.last_write
    merge(customers, lines)
    assert customers.last_write == previous_write


@pytest.mark.parametrize(
    ("mode", "restamped"),
    [
        (MergeMode.ALL, {"same", "renamed", "SAME"}),
        (MergeMode.CHANGED, {"renamed", "SAME"}),
    ],
)
def test_merge_mode_controls_load_timestamp_updates(customers, lines, mode, restamped):
    customers.merge_load(lines, 1, mode)
    (first_loaded_at,) = {row[LOADED_AT_COLUMN] for row in customers.read().collect()}
    customers.merge_load(lines, 2, mode)
    assert {
        row.customer_id
        for row in customers.read().collect()
        if row[LOADED_AT_COLUMN] > first_loaded_at
    } == restamped
    assert_same_rows(customers.rows(), EXPECTED_MERGED_ROWS)


def test_next_load_is_not_skipped_after_null_load_number(customers, lines):
    customers.merge_load(lines, 1)
    customers.merge(
        lines.filter("load_no = 1").selectExpr(
            "id", "'by file' AS name", "int(NULL) AS load_no", "line_no"
        )
    )
    customers.catch_up(lines)
    assert_same_rows(
        customers.rows(),
        [("same", "Ada"), ("renamed", None), ("dropped", "by file"), ("SAME", "Di")],
    )


def test_full_refresh_keeps_only_latest_snapshot(customers, lines):
    customers.catch_up(lines)
    customers.full_refresh(lines)
    assert_same_rows(
        customers.rows(), [row for row in EXPECTED_MERGED_ROWS if row[0] != "dropped"]
    )


def test_full_refresh_of_incremental_entity_keeps_all_loads(spark, tmp_path, lines):
    items = BronzeTable(spark, str(tmp_path), ITEMS)
    items.full_refresh(lines.selectExpr("*", "name AS order_id", "name AS sku"))
    assert_same_rows(items.rows().drop("product_sku"), EXPECTED_MERGED_ROWS)


def test_merges_only_rows_strictly_after_watermark(spark, tmp_path):
    merged_df = merge_supplies(
        spark,
        tmp_path,
        ("cup", "tea", "2024-09-01T00:00:00", 1, 1),
        ("cup", "tea", "2024-05-01T00:00:00", 1, 2),
        ("cup", "soup", None, 1, 3),
        ("cup", "tea", "2024-05-01T00:00:00", 2, 1),
        ("lid", "tea", None, 2, 2),
        ("cup", "soup", "2024-05-01T00:00:00.000001", 2, 3),
        ("cup", "soup", "2024-01-01T00:00:00", 2, 4),
    )
    assert_same_rows(merged_df, [("cup", "tea", 1, 2), ("cup", "soup", 2, 3)])


def test_watermark_defaults_to_1900(spark, tmp_path):
    boundary_rows = [
        ("at", "tea", "1900-01-01T00:00:00", 2, 1),
        ("after", "tea", "1900-01-01T00:00:01", 2, 2),
    ]
    merged_df = merge_supplies(
        spark, tmp_path, ("cup", "tea", None, 1, 1), *boundary_rows
    )
    assert_same_rows(merged_df.select("supply_id"), [["cup"], ["after"]])


def test_watermark_ignores_overwritten_rows(spark, tmp_path):
    backdated_rows = [
        ("cup", "tea", "2024-09-01T00:00:00", 1, 1),
        ("cup", "tea", "2024-01-01T00:00:00", 2, 1),
    ]
    merge_supplies(spark, tmp_path, *backdated_rows, mode=MergeMode.ALL)
    merged_df = merge_supplies(
        spark, tmp_path, ("lid", "tea", "2024-05-01T00:00:00", 3, 1)
    )
    assert_same_rows(merged_df, [("cup", "tea", 2, 1), ("lid", "tea", 3, 1)])


def test_watermark_merge_requires_watermark_column(customers, lines):
    with pytest.raises(ValueError, match="watermark"):
        customers.merge_load(lines, 1, MergeMode.WATERMARK)
    assert not customers.exists()
