"""Encode a table's changes as the keyed JSON records that ``decode`` reads."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import epoch
from tillhouse.functions.sql import Sql, comma_separated, literal
from tillhouse.streaming.wire import TopicTable, WireColumn

_TIME_MS = WireColumn("ts_ms", "int64")
_SOURCE_COLUMNS = (WireColumn("table", "string"), WireColumn("lsn", "int64"), _TIME_MS)


def change_records(
    changes: DataFrame, table: TopicTable, lsn: int, first_offset: int
) -> DataFrame:
    """Encode each row of ``changes`` (``op`` plus the table's columns) as a CDC record, adding a tombstone per delete.

    Offsets only need to be unique and start at ``first_offset``. Gaps are allowed to avoid a global sort.
    """
    key_columns = [WireColumn(name, "string") for name in table.key]
    row_columns = [*key_columns, *table.columns]
    now_ms = epoch.millis(epoch.now())
    envelope_expr = f"""struct(
        IF(op = 'd', {_json_row(key_columns)}, NULL) AS before,
        IF(op = 'd', NULL, {_json_row(row_columns)}) AS after,
        struct({literal(table.name)} AS table, {lsn}L AS lsn, {now_ms} AS ts_ms) AS source,
        op,
        {now_ms} AS ts_ms
    )"""
    with_tombstones = changes.selectExpr(
        "*", "explode(IF(op = 'd', array(false, true), array(false))) AS _is_tombstone"
    )
    return with_tombstones.selectExpr(
        f"{literal(table.topic)} AS topic",
        f"monotonically_increasing_id() + {first_offset} AS record_offset",
        f"{epoch.now()} AS appended_at",
        f"{_to_json_with_schema(_struct_schema(key_columns), _json_row(key_columns))} AS record_key",
        f"IF(_is_tombstone, NULL, {_to_json_with_schema(_envelope_schema(table, row_columns), envelope_expr)}) AS record_value",
    )


def _json_row(columns: Sequence[WireColumn]) -> Sql:
    field_exprs = (
        f"{literal(column.field)}, {column.encoding.encode(f'`{column.name}`')}"
        for column in columns
    )
    return f"named_struct({comma_separated(field_exprs)})"


def _to_json_with_schema(schema: dict, payload: Sql) -> Sql:
    json_prefix = f'{{"schema":{json.dumps(schema, separators=(",", ":"))},"payload":'
    return f"concat({literal(json_prefix)}, to_json({payload}, map('ignoreNullFields', 'false')), '}}')"


def _struct_schema(columns: Sequence[WireColumn], **attributes: object) -> dict:
    return {
        "type": "struct",
        "fields": [column.declaration for column in columns],
        **attributes,
    }


def _envelope_schema(table: TopicTable, row_columns: Sequence[WireColumn]) -> dict:
    fields = [
        _struct_schema(row_columns, optional=True, field="before"),
        _struct_schema(row_columns, optional=True, field="after"),
        _struct_schema(_SOURCE_COLUMNS, field="source"),
        WireColumn("op", "string").declaration,
        _TIME_MS.declaration,
    ]
    return {"type": "struct", "name": f"{table.name}.Envelope", "fields": fields}
