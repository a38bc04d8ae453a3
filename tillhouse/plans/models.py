"""Definitions of the 23 warehouse tables and their dependencies."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.entities import ENTITIES, Entity
from tillhouse.plans import gold, silver

SALES = "sales"
"""An intermediate input, not a warehouse table: ``SALES_TABLES`` joined by ``silver.sales`` once per rebuild."""

SALES_TABLES = ("bronze_items", "bronze_orders", "bronze_customers", "bronze_products")


@dataclass(frozen=True)
class Model:
    """A table that is fully recomputed from the upstream layer and named after its ``compute`` function."""

    layer: str
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.compute.__name__

    @property
    def tables(self) -> set[str]:
        """The input table names, with ``SALES`` expanded to its source tables."""
        return {
            table
            for name in self.inputs
            for table in (SALES_TABLES if name == SALES else [name])
        }


BRONZE_ENTITIES = {entity.bronze_table: entity for entity in ENTITIES}
MODELS = (
    Model("silver", silver.silver_customers, ("bronze_customers", "bronze_orders")),
    Model(
        "silver",
        silver.silver_orders,
        ("bronze_orders", "bronze_customers", "bronze_stores"),
    ),
    Model("silver", silver.silver_items, (SALES,)),
    Model(
        "silver",
        silver.silver_products,
        ("bronze_products", "bronze_items", "bronze_supplies"),
    ),
    Model("silver", silver.silver_stores, ("bronze_stores", "bronze_orders")),
    Model("silver", silver.silver_supplies, ("bronze_supplies", "bronze_products")),
    Model("silver", silver.silver_customers_products, (SALES,)),
    Model(
        "silver",
        silver.silver_customer_order_items,
        (SALES, "bronze_orders", "bronze_customers"),
    ),
    Model("gold", gold.dim_customers, ("silver_customers",)),
    Model("gold", gold.dim_dates, ("silver_orders", "silver_stores")),
    Model("gold", gold.dim_product_types, ("silver_products",)),
    Model("gold", gold.dim_products, ("silver_products",)),
    Model("gold", gold.dim_stores, ("silver_stores",)),
    Model("gold", gold.dim_supplies, ("silver_supplies",)),
    Model("gold", gold.fact_orders, ("silver_orders",)),
    Model("gold", gold.fact_order_items, ("silver_items",)),
    Model("gold", gold.fact_customer_products, ("silver_customers_products",)),
)
LAYER_BY_TABLE = {
    **dict.fromkeys(BRONZE_ENTITIES, "bronze"),
    **{model.name: model.layer for model in MODELS},
}


def resolve_dependencies(table_names: Collection[str]) -> set[str]:
    """Return the given tables and all of their transitive dependencies."""
    unknown_tables = set(table_names) - set(LAYER_BY_TABLE)
    if unknown_tables:
        raise ValueError(f"unknown models: {', '.join(sorted(unknown_tables))}")
    required_tables = set(table_names)
    for model in reversed(MODELS):
        if model.name in required_tables:
            required_tables.update(model.tables)
    return required_tables


def get_upstream_entities(table_names: Collection[str]) -> list[Entity]:
    """Return the entities whose bronze tables are required to build the given tables."""
    required_tables = resolve_dependencies(table_names)
    return [
        entity for name, entity in BRONZE_ENTITIES.items() if name in required_tables
    ]
