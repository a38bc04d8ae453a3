"""Not-null, uniqueness and referential integrity tests for the gold tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.rows import union_all
from tillhouse.functions.sql import Sql, comma_separated
from tillhouse.operators.joins import adaptive_join
from tillhouse.operators.key_filter import find_duplicate_candidates
from tillhouse.operators.skew import materialize_if_large
from tillhouse.plans.parents import with_customer, with_order, with_product, with_store


class ModelColumn(NamedTuple):
    """A column of a gold table, or an expression that concatenates the columns of a composite key."""

    model: str
    name: str


KeyRelationships = Mapping[ModelColumn, Sequence[ModelColumn]]

# Maps each primary key in the star schema to the foreign keys that reference it. A primary key must be non-null
# and unique, and a foreign key must be null or match its primary key: 8 + 8 + 10 tests.
GOLD_RELATIONSHIPS: KeyRelationships = {
    ModelColumn("dim_customers", "customer_id"): [
        ModelColumn("fact_orders", "customer_id"),
        ModelColumn("fact_order_items", "customer_id"),
    ],
    ModelColumn("dim_dates", "date_id"): [
        ModelColumn("dim_stores", "opened_date_id"),
        ModelColumn("fact_orders", "order_date_id"),
        ModelColumn("fact_order_items", "order_date_id"),
    ],
    ModelColumn("dim_product_types", "product_type_id"): [
        ModelColumn("dim_products", "product_type_id")
    ],
    ModelColumn("dim_products", "product_sku"): [
        ModelColumn("dim_supplies", "product_sku"),
        ModelColumn("fact_order_items", "product_sku"),
    ],
    ModelColumn("dim_stores", "store_id"): [ModelColumn("fact_orders", "store_id")],
    ModelColumn("dim_supplies", "supply_key"): [],
    ModelColumn("fact_orders", "order_id"): [
        ModelColumn("fact_order_items", "order_id")
    ],
    ModelColumn("fact_order_items", "item_id"): [],
}


def filter_relationships(
    relationships: KeyRelationships, models: Collection[str]
) -> KeyRelationships:
    """Return the primary and foreign keys that belong to the named tables."""
    return {
        primary_key: [
            foreign_key for foreign_key in foreign_keys if foreign_key.model in models
        ]
        for primary_key, foreign_keys in relationships.items()
        if primary_key.model in models
    }


def run_tests(
    read_table: Callable[[str], DataFrame],
    relationships: KeyRelationships = GOLD_RELATIONSHIPS,
) -> DataFrame:
    """Run every test on the tables loaded by ``read_table`` and return one row per test, passed or failed.

    ``failures`` counts null keys, duplicated key values or orphan rows.
    The tables are not joined with each other: a single aggregation counts how often every value occurs in a
    primary key and in each of its foreign keys. Partial aggregation combines equal values before the shuffle.
    """
    roles = range(1 + max(len(foreign_keys) for foreign_keys in relationships.values()))
    candidates = (
        _tag_key_values(read_table, relationships)
        .groupBy("key_no", "value")
        .agg(*(expr(f"count_if(role = {role}) AS uses_{role}") for role in roles))
        .filter("value IS NULL OR uses_0 <> 1")
    )
    test_exprs = []
    for key_no, (primary_key, foreign_keys) in enumerate(relationships.items()):
        not_null = f"key_no = {key_no} AND value IS NOT NULL"
        test_exprs.append(
            _test_result_sql(
                primary_key,
                "not_null",
                "uses_0",
                f"key_no = {key_no} AND value IS NULL",
            )
        )
        test_exprs.append(
            _test_result_sql(primary_key, "unique", "1", f"{not_null} AND uses_0 > 1")
        )
        for role, foreign_key in enumerate(foreign_keys, start=1):
            test_exprs.append(
                _test_result_sql(
                    foreign_key,
                    "relationships",
                    f"uses_{role}",
                    f"{not_null} AND uses_0 = 0",
                )
            )
    report = candidates.selectExpr(
        f"array({comma_separated(test_exprs)}) AS outcomes"
    ).selectExpr("inline(outcomes)")
    return report.selectExpr("*", "failures = 0 AS passed")


def find_orphan_rows(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    supplies: DataFrame,
) -> DataFrame:
    """Find the bronze rows that cause relationship test failures, returning one row per unmatched foreign key.

    The items table, which is the largest, is scanned once for all three of its foreign keys.
    """
    orders = orders.select("order_id", "customer_id", "store_id")
    customer_orders = with_customer(
        orders, _select_parent_keys(customers, "customer_id"), "left"
    )
    orders = materialize_if_large(
        with_store(
            customer_orders,
            _select_parent_keys(stores, "store_id"),
            "left",
            source=orders,
        )
    )
    order_items = with_order(
        items, orders.selectExpr("*", "true AS found_order_id"), "left"
    )
    items = with_product(
        order_items, _select_parent_keys(products, "product_sku"), "left", source=items
    )
    supplies = adaptive_join(
        supplies, _select_parent_keys(products, "product_sku"), "product_sku"
    )
    return union_all(
        [
            _unpivot_orphan_keys(
                orders, "fact_orders", "order_id", ["customer_id", "store_id"]
            ),
            _unpivot_orphan_keys(
                items,
                "fact_order_items",
                "item_id",
                ["order_id", "product_sku", "customer_id"],
            ),
            _unpivot_orphan_keys(
                supplies, "dim_supplies", "supply_id", ["product_sku"]
            ),
        ]
    )


def _select_parent_keys(parent_df: DataFrame, key_col: str) -> DataFrame:
    return parent_df.selectExpr(key_col, f"true AS found_{key_col}")


def _unpivot_orphan_keys(
    df: DataFrame, model: str, key_col: str, foreign_keys: Sequence[str]
) -> DataFrame:
    stack_args = comma_separated(
        f"'{column}', IF(found_{column}, NULL, {column})" for column in foreign_keys
    )
    return (
        df.selectExpr(
            key_col,
            f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, missing_value)",
        )
        .filter("missing_value IS NOT NULL")
        .selectExpr(
            f"'{model}' AS model",
            "column_name",
            f"{key_col} AS row_key",
            "missing_value",
        )
    )


def _tag_key_values(
    read_table: Callable[[str], DataFrame], relationships: KeyRelationships
) -> DataFrame:
    """Tag each tested value with its key index and role: 0 for the primary key, 1 and up for its foreign keys.

    An unreferenced primary key can fail only on nulls or duplicates, so most of its other values are filtered out.
    """
    tags_by_model: dict[str, list[Sql]] = {}
    candidate_dfs = []
    for key_no, (primary_key, foreign_keys) in enumerate(relationships.items()):
        if not foreign_keys:
            values = read_table(primary_key.model).selectExpr(
                f"{key_no} AS key_no",
                "0 AS role",
                f"string({primary_key.name}) AS value",
            )
            candidate_dfs += [
                values.filter("value IS NULL"),
                find_duplicate_candidates(
                    values.filter("value IS NOT NULL"), ["value"]
                ),
            ]
            continue
        for role, column in enumerate([primary_key, *foreign_keys]):
            tag = f"struct({key_no} AS key_no, {role} AS role, string({column.name}) AS value)"
            tags_by_model.setdefault(column.model, []).append(tag)
    tagged_dfs = (
        read_table(model).selectExpr(f"inline(array({comma_separated(tags)}))")
        for model, tags in tags_by_model.items()
    )
    return union_all([*tagged_dfs, *candidate_dfs])


def _test_result_sql(
    column: ModelColumn, test_name: str, failure_count: Sql, condition: Sql
) -> Sql:
    labels = f"'{column.model}' AS model, '{column.name}' AS column_name, '{test_name}' AS test"
    return f"struct({labels}, zeroifnull(sum({failure_count}) FILTER (WHERE {condition})) AS failures)"
