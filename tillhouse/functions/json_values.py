"""SQL expression builders for strict JSON parsing.

Spark's parsers stop after the first complete value and ignore trailing content. Each document is therefore
parsed inside a wrapper with random sentinel keys, so the input cannot close or reopen the wrapper undetected.
Scalars are parsed as variants, which preserve their JSON type (string, number or boolean).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillhouse.functions.rows import with_columns_evaluated_once
from tillhouse.functions.sql import Sql, literal

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_SENTINEL = f"mark_{uuid.uuid4().hex}"


def with_json_field(
    df: DataFrame,
    json_text: Sql,
    field_name: str,
    data_type: str,
    alias: str | None = None,
) -> DataFrame:
    """Extract a JSON field into a column, null unless the input is a single object whose field matches ``data_type``.

    Other fields are syntax-checked but not materialized, and may have duplicate keys.
    """
    parsed_expr = _parse_as_array(
        json_text,
        f'{{"{_SENTINEL}":true}}',
        f"struct<{field_name}: {data_type}, {_SENTINEL}: boolean>",
    )
    is_valid = f"_json.fault IS NULL AND get(_json.{_SENTINEL}, 1).{_SENTINEL}"
    projection = {
        alias
        or field_name: f"IF({is_valid}, get(_json.{_SENTINEL}, 0).{field_name}, NULL)"
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, _json=parsed_expr), **projection
    ).drop("_json")


def is_valid_json(json_text: Sql) -> Sql:
    """Check whether the input is exactly one valid JSON value."""
    parsed_expr = _parse_as_array(json_text, f'"{_SENTINEL}"', "string")
    return f"exists(array({parsed_expr}), parsed -> parsed.fault IS NULL AND get(parsed.{_SENTINEL}, 1) <=> '{_SENTINEL}')"


def parse_json_object(json_text: Sql) -> Sql:
    """Parse a JSON object into a map of variants; return null for any other JSON value."""
    return f"from_json({json_text}, 'map<string,variant>')"


def get_member(json_map: Sql, key: str) -> Sql:
    """Look up a value by exact match on ``key``, which may contain any character."""
    return f"try_element_at({json_map}, {literal(key)})"


def string(value: Sql) -> Sql:
    """Return the value if it is a JSON string, otherwise null."""
    return (
        f"IF(schema_of_variant({value}) = 'STRING', try_cast({value} AS string), NULL)"
    )


def integer(value: Sql, width: str = "bigint") -> Sql:
    """Return the value if it is a JSON integer (no fraction or exponent) that fits ``width``, otherwise null."""
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS {width}), NULL)"
    )


def number(value: Sql, width: str = "double") -> Sql:
    """Return the value if it is a JSON number, otherwise null."""
    return f"IF(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({value} AS {width}), NULL)"


def boolean(value: Sql) -> Sql:
    """Return the value if it is a JSON boolean, otherwise null."""
    return f"IF(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"


def _parse_as_array(json_text: Sql, sentinel_json: str, element_type: str) -> Sql:
    """Parse the input and a trailing sentinel as an array. The sentinel is second only if the input is a single value."""
    wrapped_json = (
        f"""concat('{{"{_SENTINEL}":[', {json_text}, ',{sentinel_json}]}}')"""
    )
    return f"from_json({wrapped_json}, '{_SENTINEL} array<{element_type}>, fault string', {_STRICT_JSON_OPTIONS})"
