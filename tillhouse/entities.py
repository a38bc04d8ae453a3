"""Column, type and key definitions for the six retail source entities.

CSV headers, raw schemas, bronze renames and replicated tables all derive from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.money import AMOUNT_TYPE, RATE_TYPE

STRING_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()
BOOLEAN_TYPE = BooleanType()

LOADED_AT_COLUMN = "bronze_loaded_at"


@dataclass(frozen=True)
class Field:
    """A column's source name, warehouse name and data type."""

    raw_name: str
    name: str
    type: DataType = STRING_TYPE


@dataclass(frozen=True)
class Entity:
    """Schema and load settings for a source entity.

    ``key`` uses warehouse column names. ``whole_list`` is true if each load is a full snapshot rather than
    incremental inserts and updates. ``watermark`` is the source's last-modified timestamp field, if any.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    whole_list: bool
    watermark: Field | None = None

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def file_name(self) -> str:
        return f"{self.raw_table}.csv"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def raw_fields(self) -> tuple[Field, ...]:
        """All source fields in file order, including the watermark if present."""
        return (*self.fields, self.watermark) if self.watermark else self.fields

    @property
    def raw_columns(self) -> list[str]:
        return [field.raw_name for field in self.raw_fields]

    @property
    def raw_key(self) -> list[str]:
        raw_names = {field.name: field.raw_name for field in self.fields}
        return [raw_names[name] for name in self.key]


CUSTOMERS = Entity(
    "customers",
    (Field("id", "customer_id"), Field("name", "customer_name")),
    key=("customer_id",),
    whole_list=True,
)
ORDERS = Entity(
    "orders",
    (
        Field("id", "order_id"),
        Field("customer", "customer_id"),
        Field("ordered_at", "ordered_at", TIMESTAMP_TYPE),
        Field("store_id", "store_id"),
        Field("subtotal", "subtotal", AMOUNT_TYPE),
        Field("tax_paid", "tax_paid", AMOUNT_TYPE),
        Field("order_total", "order_total", AMOUNT_TYPE),
    ),
    key=("order_id",),
    whole_list=False,
)
ITEMS = Entity(
    "items",
    (
        Field("id", "item_id"),
        Field("order_id", "order_id"),
        Field("sku", "product_sku"),
    ),
    key=("item_id",),
    whole_list=False,
)
PRODUCTS = Entity(
    "products",
    (
        Field("sku", "product_sku"),
        Field("name", "product_name"),
        Field("type", "product_type"),
        Field("price", "price", AMOUNT_TYPE),
        Field("description", "product_description"),
    ),
    key=("product_sku",),
    whole_list=True,
)
STORES = Entity(
    "stores",
    (
        Field("id", "store_id"),
        Field("name", "store_name"),
        Field("opened_at", "opened_at", TIMESTAMP_TYPE),
        Field("tax_rate", "tax_rate", RATE_TYPE),
    ),
    key=("store_id",),
    whole_list=True,
)
SUPPLIES = Entity(
    "supplies",
    (
        Field("id", "supply_id"),
        Field("name", "supply_name"),
        Field("cost", "cost", AMOUNT_TYPE),
        Field("perishable", "is_perishable", BOOLEAN_TYPE),
        Field("sku", "product_sku"),
    ),
    key=("supply_id", "product_sku"),
    whole_list=True,
    watermark=Field("updated_at", "updated_at", TIMESTAMP_TYPE),
)

ENTITIES = (CUSTOMERS, ORDERS, ITEMS, PRODUCTS, STORES, SUPPLIES)
