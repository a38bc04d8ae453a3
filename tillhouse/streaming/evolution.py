"""Schema evolution: detect columns added to a source table from its CDC records."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import Sql, comma_separated, literal
from tillhouse.operators.newest import RANK_COLUMN, get_top_n_per_key
from tillhouse.streaming.wire import TopicTable, WireColumn

# Schema evolution adds columns up to this limit. Overflow fields are stored as one JSON object per row.
MAX_COLUMNS = 250
OTHER_FIELDS_COLUMN = "_other_fields"


def find_first_field_offsets(changes: DataFrame) -> dict[str, dict[str, int]]:
    """Return each field's first offset per changed table, limited to its earliest ``MAX_COLUMNS + 1`` fields."""
    fields = (
        changes.selectExpr(
            "table_name",
            "explode_outer(json_object_keys(after)) AS field",
            "record_offset",
        )
        .groupBy("table_name", "field")
        .agg(F.min("record_offset").alias("first_offset"))
    )
    field_rows = fields.take(MAX_COLUMNS + 1)
    if len(field_rows) > MAX_COLUMNS:
        earliest_fields = get_top_n_per_key(
            fields, ["table_name"], ["~first_offset", "field"], MAX_COLUMNS + 1
        )
        field_rows = earliest_fields.drop(RANK_COLUMN).collect()
    offsets_by_table: dict[str, dict[str, int]] = {
        table_name: {} for table_name, _, _ in field_rows
    }
    for table_name, field, offset in field_rows:
        if field is not None:
            offsets_by_table[table_name][field] = offset
    return offsets_by_table


def other_fields_exprs(known_fields: Collection[str]) -> list[Sql]:
    """Return the overflow column expression for unknown fields in ``members``, or ``[]`` below the column limit."""
    if len(known_fields) < MAX_COLUMNS:
        return []
    overflow_expr = f"map_filter(members, (_field, _value) -> _field NOT IN ({comma_separated(map(literal, known_fields))}))"
    return [f"nullif(to_json({overflow_expr}), '{{}}') AS {OTHER_FIELDS_COLUMN}"]


def discover_new_columns(
    records: DataFrame,
    table: TopicTable,
    known_fields: Collection[str],
    first_offsets: Mapping[str, int],
) -> list[WireColumn]:
    """Return columns for the earliest new fields, up to the column limit, each typed by its first record's schema."""
    unknown_fields = sorted(
        (offset, field)
        for field, offset in first_offsets.items()
        if field not in known_fields
    )
    new_field_offsets = dict(
        sorted(
            (field, offset)
            for offset, field in unknown_fields[
                : max(MAX_COLUMNS - len(known_fields), 0)
            ]
        )
    )
    if not new_field_offsets:
        return []
    first_records = records.filter(
        f"topic = {literal(table.topic)} AND record_offset IN ({comma_separated(map(str, new_field_offsets.values()))})"
    )
    schemas_by_offset = dict(
        first_records.selectExpr(
            "record_offset", "get_json_object(record_value, '$.schema')"
        )
        .distinct()
        .collect()
    )
    return [
        WireColumn.declared(field, _get_field_schema(schemas_by_offset[offset], field))
        for field, offset in new_field_offsets.items()
    ]


def _get_field_schema(envelope_schema: str | None, field: str) -> Mapping:
    """Return the schema of a field in ``after``, or an empty mapping if the envelope schema does not declare it."""
    try:
        after_schema = next(
            entry
            for entry in json.loads(envelope_schema)["fields"]
            if entry["field"] == "after"
        )
        return next(
            entry for entry in after_schema["fields"] if entry["field"] == field
        )
    except (KeyError, StopIteration, TypeError, ValueError):
        return {}
