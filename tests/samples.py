"""Small input tables for the tests. All names, IDs and malformed lines are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.rows import create_literal_df
from tillhouse.sources.topics import RECORD_SCHEMA
from tillhouse.streaming.wire import TopicTable

EPOCH = datetime(1970, 1, 1)
NEW_YEAR = datetime(2025, 1, 1)

_MESSAGE_FIELDS = {
    "record_offset": pa.int64(),
    "appended_at": pa.timestamp("us"),
    "record_key": pa.string(),
    "record_value": pa.string(),
}
_LOAD_METADATA_FIELDS = {"load_no": pa.int32(), "line_no": pa.int64()}
SCHEMAS = {
    **{
        entity.raw_table: {
            field.raw_name: to_arrow_type(field.type) for field in entity.raw_fields
        }
        | _LOAD_METADATA_FIELDS
        for entity in ENTITIES
    },
    "csv_lines": {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()},
    "change_records": {"topic": pa.string(), **_MESSAGE_FIELDS},
    "order_messages": _MESSAGE_FIELDS,
}


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = SCHEMAS[table_name]
    row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(row_dicts, pa.schema(columns)), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all nine input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def make_json_envelope(payload: object, schema: object = None) -> str:
    return json.dumps({"schema": schema, "payload": payload}, ensure_ascii=False)


def make_cdc_record(
    entity: Entity,
    offset: int,
    op: str,
    lsn: object,
    /,
    declared: Sequence = (),
    at: datetime = NEW_YEAR,
    **row,
) -> tuple:
    """Build a record for the entity's CDC topic. ``declared`` lists the field definitions in its ``after`` schema."""
    key = {name: row[name] for name in entity.key}
    source = {
        "table": entity.bronze_table,
        "lsn": lsn,
        "ts_ms": to_epoch_micros(at) // 1000,
    }
    envelope = {
        "op": op,
        "before": key if op == "d" else None,
        "after": None if op == "d" else row,
        "source": source,
    }
    schema = {
        "type": "struct",
        "fields": [{"type": "struct", "field": "after", "fields": list(declared)}],
    }
    return (
        TopicTable.of(entity).topic,
        offset,
        at,
        make_json_envelope(key),
        make_json_envelope(envelope, schema),
    )


def make_order_message(offset: int, order_id: str | None, **row: object) -> tuple:
    return (
        "orders",
        offset,
        NEW_YEAR,
        make_json_envelope({"order_id": order_id}),
        make_json_envelope({"order_id": order_id, **row}),
    )


def records(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    serialized_rows = [
        (topic, offset, appended_at.isoformat(), key, value)
        for topic, offset, appended_at, key, value in rows
    ]
    return create_literal_df(spark, serialized_rows, RECORD_SCHEMA)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all nine tables with hot keys, nulls, ties, near-identical IDs, malformed text and duplicate rows."""
    generator = EdgeCaseGenerator(seed)
    tables = {entity.raw_table: generator.raw_lines(entity) for entity in ENTITIES}
    tables["csv_lines"] = [
        line for entity in ENTITIES for line in generator.csv_lines(entity)
    ] + [("notes.csv", 1, 'a"b')]
    tables["change_records"] = generator.change_records()
    tables["order_messages"] = generator.order_messages()
    return {name: generator.with_copies(rows) for name, rows in tables.items()}


class EdgeCaseGenerator:
    """Generates random rows with low-cardinality columns to produce duplicate keys and ties."""

    TEXTS = (
        None,
        "",
        " ",
        "Tea",
        "tea ",
        "caf\u00e9",
        "cafe\u0301",
        '\U0001f950, "warm"',
        "\\${x}",
        "ab" * 2500,
    )
    TYPES = (None, "unknown", "drink", "drink", "Drink", "food", "food ")
    AMOUNTS = (
        None,
        "0.00",
        "0.01",
        "2.50",
        "2.50",
        "-700.25",
        "1200.00",
        "4999.99",
        "5000.00",
        "1234567890123.45",
    )
    # The datetime bounds, a date in the Julian-Gregorian cutover gap, and a time in Santiago's DST gap.
    RARE_TIMES = (
        None,
        None,
        None,
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(2024, 9, 8, 0, 30),
    )
    RATES = (None, "0.0000", "0.0500", "0.0625")
    # (distinct IDs, rows per load) for each entity.
    SIZES = {
        "customers": (14, 12),
        "orders": (120, 70),
        "items": (900, 260),
        "products": (12, 10),
        "stores": (5, 4),
        "supplies": (14, 16),
    }

    def __init__(self, seed: int):
        self.random = Random(seed)

    def row(
        self,
        entity: Entity,
        start_time: datetime = datetime(2024, 1, 1),
        days: int = 366,
    ) -> dict[str, object]:
        return {
            field.name: self._value(field.name, start_time, days)
            for field in entity.raw_fields
        }

    def raw_lines(self, entity: Entity) -> list[tuple]:
        load_numbers = (2, 9) if entity.name == "stores" else (2, 5, 9)
        line_numbers = range(0, 3 * self.SIZES[entity.name][1], 3)
        return [
            (*self.row(entity).values(), load_no, line_no)
            for load_no in load_numbers
            for line_no in line_numbers
        ]

    def csv_lines(self, entity: Entity) -> list[tuple]:
        # Deliberately malformed fields and lines.
        bad_fields = [
            'a"b',
            '"open',
            '"a"b',
            "1e3",
            "1.234567",
            " 1",
            "+1",
            "yes",
            "2025-02-30T00:00:00",
            "x,y",
            '""',
        ]
        bad_fields += [
            "2025-01-01 10:00:00",
            "2025-01-01T24:00:00",
            "\u0661",
            "12345678901234567",
            "1.",
            "a\rb",
        ]
        header = ",".join(entity.raw_columns)
        lines = [header, "", "only one field", header]
        for index in range(60):
            fields = [self._csv_field(value) for value in self.row(entity).values()]
            if index % 3 == 0:
                fields[self.random.randrange(len(fields))] = self.random.choice(
                    bad_fields
                )
            lines.append(",".join(fields))
        return [(entity.file_name, 2 * index, line) for index, line in enumerate(lines)]

    def changes(self, entity: Entity, count: int) -> list[tuple]:
        """Generate well-formed CDC records with random LSNs, so that many arrive out of order."""
        return [
            make_cdc_record(
                entity,
                3 * index,
                self.random.choice("rccuuud"),
                2**40 + self.random.randrange(count // 2),
                at=self._time(NEW_YEAR, 14),
                **self._json_row(entity),
            )
            for index in range(count)
        ]

    def change_records(self) -> list[tuple]:
        entity_records = [
            record for entity in ENTITIES for record in self.changes(entity, 90)
        ]
        unknown_topics = [
            "pulse",
            "shop.other.bronze_orders",
            "shop.shop_bronze.bronze_orders_old",
            "shop..a",
            "shop.a.b.c",
        ]
        unknown_topic_records = [
            (topic, *record[1:])
            for topic, record in zip(unknown_topics, entity_records)
        ]
        return [
            (
                topic,
                offset,
                event_time + timedelta(seconds=self.random.uniform(-5, 90_000)),
                *self._damaged(key, value),
            )
            for topic, offset, event_time, key, value in entity_records
            + unknown_topic_records
        ]

    def order_messages(self, count: int = 120) -> list[tuple]:
        messages = (
            make_order_message(2 * index, **self._json_row(ENTITIES[1]))
            for index in range(count)
        )
        return [
            (offset, appended_at, *self._damaged(key, value))
            for _, offset, appended_at, key, value in messages
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def _value(self, column: str, start_time: datetime, days: int) -> object:
        if column.endswith(("_id", "_sku")):
            return self._id(
                next(name for name in self.SIZES if name.startswith(column[:4]))
            )
        if column.endswith("_at"):
            return (
                self.random.choice(self.RARE_TIMES)
                if self.random.random() < 0.2
                else self._time(start_time, days)
            )
        if column in (
            "subtotal",
            "tax_paid",
            "order_total",
            "price",
            "cost",
            "tax_rate",
        ):
            text = self.random.choice(
                self.RATES if column == "tax_rate" else self.AMOUNTS
            )
            return text and Decimal(text)
        choices = {"is_perishable": (None, True, False), "product_type": self.TYPES}
        return self.random.choice(choices.get(column, self.TEXTS))

    def _id(self, entity_name: str) -> str | None:
        random_value = self.random.random()
        hot_key = f"{entity_name[:2]}0"
        if random_value < 0.3:
            return hot_key
        if random_value < 0.38:
            return self.random.choice(
                [None, None, "", hot_key.upper(), f"{hot_key} ", "\uff5e", "\U0001f950"]
            )
        return f"{entity_name[:2]}{self.random.randrange(self.SIZES[entity_name][0])}"

    def _time(self, start_time: datetime, days: int) -> datetime:
        time_of_day = timedelta(microseconds=self.random.choice([0, 0, -1, 10**10 + 7]))
        return start_time + timedelta(days=self.random.randrange(days)) + time_of_day

    def _csv_field(self, value: object) -> str:
        text = (
            ""
            if value is None
            else value.isoformat() if isinstance(value, datetime) else str(value)
        )
        must_quote = '"' in text or "," in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or self.random.random() < 0.2
            else text
        )

    def _json_row(self, entity: Entity) -> dict[str, object]:
        row = {
            name: value
            for name, value in self.row(entity, NEW_YEAR, 14).items()
            if name in entity.columns
        }
        for name, value in row.items():
            if isinstance(value, datetime | Decimal):
                row[name] = (
                    to_epoch_micros(value)
                    if isinstance(value, datetime)
                    else str(value)
                )
        row["bronze_loaded_at"] = f"{self._time(NEW_YEAR, 14).isoformat()}Z"
        if self.random.random() < 0.2:
            uncastable_values = [
                "NAN",
                "1.005",
                "true",
                "17",
                1.5,
                True,
                {"a": 1},
                [],
                "2025-02-30T00:00:00Z",
            ]
            row[self.random.choice([*entity.values, "bronze_loaded_at"])] = (
                self.random.choice(uncastable_values)
            )
        if self.random.random() < 0.2:
            new_field = self.random.choice(
                ["note", "Note", "null", "op", "it's a `b`.c ${x}", "_lsn"]
            )
            row[new_field] = self.random.choice([None, "x", 5])
        return row

    def _damaged(self, key: str, value: str) -> tuple[str | None, str | None]:
        """Deliberately corrupt about a quarter of the records."""
        corrupt_variants = [
            (None, value),
            (key[:-1], value),
            (make_json_envelope({}), value),
            (key, None),
            (None, None),
            (key, value[: self.random.randrange(len(value))]),
            (key, value + " x"),
            (
                key,
                self.random.choice(
                    [
                        "[]",
                        "7",
                        "null",
                        make_json_envelope(None),
                        make_json_envelope("text"),
                        make_json_envelope([1]),
                    ]
                ),
            ),
            (key, value.replace('"op": "', '"op": "x')),
            (key, value.replace('"lsn"', '"position"')),
            (key, value.replace('"lsn": ', '"lsn": 0.')),
            (key, value.replace('"ts_ms"', '"time"')),
            (key, value.replace('"source": ', '"source": 3, "origin": ')),
            (key, value.replace('"after": ', '"after": [1], "row": ')),
        ]
        return (
            self.random.choice(corrupt_variants)
            if self.random.random() < 0.25
            else (key, value)
        )
