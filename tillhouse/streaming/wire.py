"""How column values travel in JSON messages, and which tables travel on which topics."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, types
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import DataType, StructField

from tillhouse.entities import (
    ENTITIES,
    BOOLEAN_TYPE,
    LOADED_AT_COLUMN,
    STRING_TYPE,
    TIMESTAMP_TYPE,
    Entity,
)
from tillhouse.functions import epoch, text_forms
from tillhouse.functions.json_values import boolean, integer, number, string
from tillhouse.functions.sql import Sql, comma_separated, literal

TOPIC_PREFIX = "shop"
SOURCE_SCHEMA = "shop_bronze"

_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_DECIMAL_PATTERN = re.compile(r"decimal\((\d+),(\d+)\)")


class Encoding(NamedTuple):
    """How a column ``type`` travels in a JSON value whose declared type is the ``carrier``.

    ``extract`` gives the carried value, or null for a JSON value of another type. ``decode`` converts it to
    the column's type and ``encode`` back; by default it stays as it is.
    """

    type: DataType
    carrier: str
    extract: Callable[[Sql], Sql]
    decode: Callable[[Sql], Sql] = str
    encode: Callable[[Sql], Sql] = str


# The types that a message's schema may declare, by their logical name if they have one.
_ENCODINGS = {
    "string": Encoding(STRING_TYPE, "string", string),
    "boolean": Encoding(BOOLEAN_TYPE, "boolean", boolean),
    "int8": Encoding(types.ByteType(), "int8", partial(integer, width="tinyint")),
    "int16": Encoding(types.ShortType(), "int16", partial(integer, width="smallint")),
    "int32": Encoding(types.IntegerType(), "int32", partial(integer, width="int")),
    "int64": Encoding(types.LongType(), "int64", integer),
    "float": Encoding(types.FloatType(), "float", partial(number, width="float")),
    "double": Encoding(types.DoubleType(), "double", number),
    "bytes": Encoding(
        types.BinaryType(), "bytes", string, "try_to_binary({}, 'base64')".format
    ),
    "Date": Encoding(
        types.DateType(),
        "int32",
        partial(integer, width="int"),
        epoch.from_days,
        epoch.days,
    ),
    "Timestamp": Encoding(
        TIMESTAMP_TYPE, "int64", integer, epoch.from_millis, epoch.millis
    ),
    "MicroTimestamp": Encoding(
        TIMESTAMP_TYPE, "int64", integer, epoch.from_micros, epoch.micros
    ),
    "ZonedTimestamp": Encoding(
        TIMESTAMP_TYPE,
        "string",
        string,
        text_forms.from_utc_text,
        text_forms.to_utc_text,
    ),
    "any": Encoding(STRING_TYPE, "string", "try_cast({} AS string)".format),
}
_TYPE_ALIASES = {"float32": "float", "float64": "double"}


@dataclass(frozen=True)
class WireColumn:
    """A field of a message's row. ``kind`` is a declared type or ``decimal(p,s)``, which travels as text."""

    field: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in _ENCODINGS and not _DECIMAL_PATTERN.fullmatch(self.kind):
            raise ValueError(f"field {self.field} has the unknown kind {self.kind}")

    @classmethod
    def declared(cls, field: str, declaration: Mapping) -> WireColumn:
        """The column for an entry of a message's schema. Nested and undeclared fields are kept as text."""
        logical = str(declaration.get("name")).rpartition(".")[2]
        physical = str(declaration.get("type"))
        kinds = (logical, _TYPE_ALIASES.get(physical, physical), "any")
        return cls(field, next(kind for kind in kinds if kind in _ENCODINGS))

    @classmethod
    def stored_in(cls, column: StructField) -> WireColumn | None:
        """The inverse of ``table_column``; ``None`` for a column that does not come from a message's row."""
        return cls(**column.metadata) if "kind" in column.metadata else None

    @property
    def name(self) -> str:
        """The column's name in a table.

        Table columns ignore case and reserve the leading underscore, so a field that is not a plain
        lower-case word gets a suffix that keeps it apart from every other field.
        """
        if _IDENTIFIER_PATTERN.fullmatch(self.field):
            return self.field
        digest = hashlib.sha256(self.field.encode()).hexdigest()[:8]
        return f"{re.sub(r'[^a-z0-9]+', '_', self.field.lower())}_{digest}"

    @property
    def encoding(self) -> Encoding:
        if match := _DECIMAL_PATTERN.fullmatch(self.kind):
            decimal = types.DecimalType(int(match[1]), int(match[2]))
            from_text = partial(text_forms.from_text, data_type=decimal)
            return Encoding(decimal, "string", string, from_text, "string({})".format)
        return _ENCODINGS[self.kind]

    @property
    def table_column(self) -> StructField:
        """The table column, which remembers the field and its kind."""
        return StructField(
            self.name,
            self.encoding.type,
            metadata={"field": self.field, "kind": self.kind},
        )

    @property
    def declaration(self) -> dict:
        """The entry in a message's schema."""
        carrier = self.encoding.carrier
        logical = (
            {"name": self.kind}
            if self.kind in _ENCODINGS and self.kind != carrier
            else {}
        )
        return {"type": carrier, **logical, "optional": True, "field": self.field}


@dataclass(frozen=True)
class TopicTable:
    """A table that is replicated from a topic. Key columns are text; unlisted columns are added as they appear."""

    name: str
    topic: str
    key: tuple[str, ...]
    columns: tuple[WireColumn, ...] = ()

    def __post_init__(self) -> None:
        if not self.key or not all(
            map(_IDENTIFIER_PATTERN.fullmatch, [*self.name.split("."), *self.key])
        ):
            raise ValueError(
                f"table {self.name} needs a key, and lower-case words as its name and key columns"
            )

    @classmethod
    def of(cls, entity: Entity) -> TopicTable:
        """The entity's bronze table on its usual topic."""
        values = (
            WireColumn(field.name, _to_wire_type(field.type))
            for field in entity.fields
            if field.name not in entity.key
        )
        topic = f"{TOPIC_PREFIX}.{SOURCE_SCHEMA}.{entity.bronze_table}"
        return cls(
            entity.bronze_table,
            topic,
            entity.key,
            (*values, WireColumn(LOADED_AT_COLUMN, "ZonedTimestamp")),
        )

    @classmethod
    def from_config(cls, entry: Mapping) -> TopicTable:
        """From ``{"name": ..., "topic": ..., "key": [...], "columns": {field: kind}}``."""
        kinds = entry.get("columns", {})
        columns = tuple(
            WireColumn(field, kind)
            for field, kind in kinds.items()
            if field not in entry["key"]
        )
        return cls(entry["name"], entry["topic"], tuple(entry["key"]), columns)

    @property
    def fields(self) -> list[StructField]:
        """The key and the listed columns."""
        return [
            *(StructField(name, STRING_TYPE) for name in self.key),
            *(column.table_column for column in self.columns),
        ]


def _to_wire_type(data_type: DataType) -> str:
    return "MicroTimestamp" if data_type == TIMESTAMP_TYPE else data_type.simpleString()


SHOP_TABLES = tuple(TopicTable.of(entity) for entity in ENTITIES)


def routed_topic(topic: str, prefix: str = TOPIC_PREFIX) -> Column:
    """``schema.table`` for a topic named ``prefix.schema.table``; any other topic is left as it is."""
    return regexp_replace(topic, rf"\A{re.escape(prefix)}\.([^.]+\.[^.]+)\z", "$1")


def lookup_by_topic(
    tables: Sequence[TopicTable], value: Callable[[TopicTable], Sql]
) -> Sql:
    """``value`` of the table whose topic a record is on, null for the records of other topics."""
    cases = " ".join(
        f"WHEN {literal(table.topic)} THEN {value(table)}" for table in tables
    )
    return f"CASE topic {cases} END"


def table_name(tables: Sequence[TopicTable]) -> Sql:
    """The name of the table that a record belongs to, or null."""
    return lookup_by_topic(tables, lambda table: literal(table.name))


def topic_filter_expr(tables: Sequence[TopicTable]) -> Sql:
    """Whether a record belongs to one of the tables."""
    return f"topic IN ({comma_separated(literal(table.topic) for table in tables)})"
