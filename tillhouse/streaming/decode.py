"""Decode keyed JSON records.

Both the key and the value have the form ``{"schema": ..., "payload": ...}``. The key payload holds the key columns.
On a CDC topic, the value payload is an envelope with ``op`` (``r`` snapshot, ``c`` insert, ``u`` update,
``d`` delete), the ``after`` row image, and a ``source`` with the log sequence number ``lsn`` and the commit
time ``ts_ms``. A null value is a tombstone. On a plain topic, the value payload is the row itself.

The embedded schema makes up most of each record, so it is syntax-checked but never deserialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import json_values
from tillhouse.functions.rows import with_columns_evaluated_once
from tillhouse.functions.sql import Sql, all_not_null, comma_separated, literal
from tillhouse.streaming.wire import (
    TopicTable,
    WireColumn,
    topic_filter_expr,
    lookup_by_topic,
    table_name,
)

OPERATIONS = {"r": "snapshot", "c": "insert", "u": "update", "d": "delete"}

IS_CHANGE = "outcome = 'change'"
IS_TOMBSTONE = "outcome = 'tombstone'"
IS_REJECTED = "outcome NOT IN ('change', 'tombstone')"

_OUTCOME_EXPR = f"""CASE
    WHEN record_value IS NULL THEN 'tombstone'
    WHEN key IS NULL THEN 'bad_key'
    WHEN op IN ({comma_separated(map(literal, OPERATIONS))}) THEN IF(lsn IS NULL, 'bad_lsn', 'change')
    WHEN {json_values.is_valid_json("record_value")} THEN 'bad_op'
    ELSE 'bad_json'
END"""


def parse_envelopes(records: DataFrame, tables: Sequence[TopicTable]) -> DataFrame:
    """Filter records to the given tables' topics, then parse their CDC envelopes.

    ``outcome`` is ``change``, ``tombstone`` or the first validation error among ``bad_key``, ``bad_json``,
    ``bad_op`` and ``bad_lsn``. ``key`` is an array of key values, and ``after`` is the row as a JSON string.
    """
    envelope_type = "struct<op: string, after: string, source: variant>"
    parsed = _parse_records(
        records.filter(topic_filter_expr(tables)),
        lookup_by_topic(tables, _key_values_expr),
        envelope_type,
    )
    with_metadata = with_columns_evaluated_once(
        parsed, op="payload.op", lsn=_source_integer_expr("lsn")
    )
    return with_columns_evaluated_once(with_metadata, outcome=_OUTCOME_EXPR).selectExpr(
        *records.columns,
        f"{table_name(tables)} AS table_name",
        "outcome",
        "key",
        "op",
        "lsn",
        f"{_source_integer_expr('ts_ms')} AS committed_ms",
        "IF(op = 'd', NULL, payload.after) AS after",
    )


def with_operation(records: DataFrame) -> DataFrame:
    """Add the envelope's ``op`` as a column to records from any topic, or null if it is missing."""
    parsed = json_values.with_json_field(
        records, "record_value", "payload", "struct<op: string>"
    )
    return parsed.selectExpr(*records.columns, "payload.op")


def to_typed_rows(
    changes: DataFrame,
    table: TopicTable,
    columns: Sequence[WireColumn],
    *extra_exprs: Sql,
) -> DataFrame:
    """Select the table's key columns, the typed ``columns`` and ``extra_exprs`` from parsed envelopes, in that order.

    ``extra_exprs`` can access any field of the row through the ``members`` map column.
    """
    return _select_typed_columns(
        with_columns_evaluated_once(
            changes, members=json_values.parse_json_object("after")
        ),
        table,
        columns,
        extra_exprs,
    )


def decode_change_log(records: DataFrame, table: TopicTable) -> DataFrame:
    """Decode a table's changes into typed rows, keeping duplicates. Value columns are null for deletes."""
    changes = parse_envelopes(records, [table]).filter(IS_CHANGE)
    return to_typed_rows(
        changes, table, table.columns, "record_offset", "op", "lsn", "committed_ms"
    )


def plain_rows(messages: DataFrame, table: TopicTable) -> DataFrame:
    """Decode a plain topic into typed rows. ``usable`` is false if the key or the value cannot be parsed."""
    parsed = _parse_records(
        messages, _key_values_expr(table), "map<string,variant>"
    ).withColumnRenamed("payload", "members")
    return _select_typed_columns(
        parsed,
        table,
        table.columns,
        ["record_offset", f"{all_not_null(['key', 'members'])} AS usable"],
    )


def _parse_records(records: DataFrame, key_expr: Sql, payload_type: str) -> DataFrame:
    """Add the value's parsed ``payload`` and the ``key``, which is null if it is malformed or incomplete."""
    parsed = json_values.with_json_field(
        records, "record_value", "payload", payload_type
    )
    parsed = json_values.with_json_field(
        parsed, "record_key", "payload", "map<string,string>", alias="key_payload"
    )
    parsed = with_columns_evaluated_once(parsed, key_values=key_expr)
    # Nulls sort first, so checking the first element detects any null key value.
    return with_columns_evaluated_once(
        parsed, key="IF(sort_array(key_values)[0] IS NOT NULL, key_values, NULL)"
    )


def _select_typed_columns(
    parsed: DataFrame,
    table: TopicTable,
    columns: Sequence[WireColumn],
    extra_exprs: Sequence[Sql],
) -> DataFrame:
    """Select the key, ``columns`` decoded from ``members`` (null if missing or not convertible) and ``extra_exprs``."""
    extract_exprs, typed_columns = {}, []
    for column in columns:
        name, encoding = f"_carried_{column.name}", column.encoding
        extract_exprs[name] = encoding.extract(
            json_values.get_member("members", column.field)
        )
        typed_columns.append(
            expr(encoding.decode(name)).alias(
                column.name, metadata=column.table_column.metadata
            )
        )
    key_exprs = (f"key[{index}] AS `{name}`" for index, name in enumerate(table.key))
    return with_columns_evaluated_once(parsed, **extract_exprs).select(
        *map(expr, key_exprs), *typed_columns, *map(expr, extra_exprs)
    )


def _key_values_expr(table: TopicTable) -> Sql:
    return f"array({comma_separated(json_values.get_member('key_payload', name) for name in table.key)})"


def _source_integer_expr(field_name: str) -> Sql:
    return json_values.integer(f"try_variant_get(payload.source, '$.{field_name}')")
