"""Tests for each data quality check on passing and failing tables."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from tillhouse.entities import CUSTOMERS
from tillhouse.functions.rows import create_literal_df
from tillhouse.quality import delivery_keys
from tillhouse.quality.star_schema import (
    GOLD_RELATIONSHIPS,
    ModelColumn,
    filter_relationships,
    run_tests,
)


@pytest.mark.parametrize(
    ("parents", "children", "failures"),
    [
        (["a", "A", ""], ["a", "a", "", None], (0, 0, 0)),
        (["a", "a", "a", "b", None, None], ["a", "c", "c", "a ", None], (2, 1, 3)),
        ([], ["a"], (0, 0, 1)),
    ],
)
def test_counts_null_duplicate_and_orphaned_keys(spark, parents, children, failures):
    tables = {"parents": parents, "children": children}
    relationships = {ModelColumn("parents", "id"): [ModelColumn("children", "id")]}
    report_df = run_tests(
        lambda name: create_literal_df(spark, zip(tables[name]), "id string"),
        relationships,
    )
    expected = [
        (test, count, count == 0)
        for test, count in zip(["not_null", "unique", "relationships"], failures)
    ]
    assert_same_rows(report_df.select("test", "failures", "passed"), expected)


def test_relationship_is_checked_only_when_both_tables_are_selected():
    assert filter_relationships(
        GOLD_RELATIONSHIPS, ["dim_stores", "silver_orders"]
    ) == {ModelColumn("dim_stores", "store_id"): []}


def test_key_checks_distinguish_reingested_lines_from_duplicate_keys(spark):
    valid_rows = [("a", "Ada", 1, 1), ("a", "Ada", 1, 1), ("", "Bo", 1, 2)]
    invalid_rows = [
        ("a", None, 2, 1),
        ("a", None, 2, 2),
        ("b", None, 2, 3),
        ("b", "", 2, 4),
        (None, "Cy", 2, 5),
    ]
    tables = {
        CUSTOMERS: create_literal_df(
            spark,
            valid_rows + invalid_rows,
            "id string, name string, load_no int, line_no bigint",
        )
    }
    expected_load_stats = [(1, 2, 0, 2, 0, True), (2, 5, 1, 2, 2, False)]
    assert_same_rows(
        delivery_keys.validate_primary_keys(tables).drop("table_name"),
        expected_load_stats,
    )
    assert_same_rows(
        delivery_keys.find_duplicate_keys(tables).select("row_key", "conflicting"),
        [("a", False), ("b", True)],
    )
    assert_same_rows(
        delivery_keys.find_null_keys(tables), [("raw_customers", 2, 5, "id")]
    )
    assert_same_rows(
        delivery_keys.find_retained_keys(tables), [("raw_customers", "", None, 1, 1)]
    )
