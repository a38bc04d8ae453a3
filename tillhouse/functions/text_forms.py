"""SQL expression builders for strictly parsing strings into typed values.

A plain cast is too lenient: it trims whitespace, drops extra decimal places and accepts ``1e3`` or ``yes``.
These helpers require the entire string to match the target type's pattern before casting.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    StringType,
    TimestampNTZType,
)

from tillhouse.functions.sql import Sql, literal

_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_BOOLEAN_PATTERN = r"(?i:true|false|t|f)"


def from_text(text: Sql, data_type: DataType) -> Sql:
    """Parse ``text`` as ``data_type``, returning null if it does not match the type's format."""
    if isinstance(data_type, StringType):
        return text
    return _if_matches(
        text,
        _get_type_pattern(data_type),
        f"try_cast({text} AS {data_type.simpleString()})",
    )


def to_text(value: Sql, data_type: DataType) -> Sql:
    """Format a value as a string; the inverse of ``from_text``."""
    return (
        f"replace(string({value}), ' ', 'T')"
        if isinstance(data_type, TimestampNTZType)
        else f"string({value})"
    )


def from_utc_text(text: Sql) -> Sql:
    """Parse an ISO 8601 UTC timestamp such as ``2025-01-31T23:59:59.5Z``, returning null if invalid."""
    return _if_matches(
        text,
        f"{_TIMESTAMP_PATTERN}Z",
        f"try_cast(replace({text}, 'Z') AS timestamp_ntz)",
    )


def to_utc_text(time: Sql) -> Sql:
    """Format a timestamp as an ISO 8601 UTC string; the inverse of ``from_utc_text``."""
    return f"concat({to_text(time, TimestampNTZType())}, 'Z')"


def _if_matches(text: Sql, pattern: str, value: Sql) -> Sql:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"IF({text} RLIKE {anchored_pattern}, {value}, NULL)"


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        integer_digits = max(data_type.precision - data_type.scale, 1)
        fraction_pattern = (
            rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return rf"-?\d{{1,{integer_digits}}}{fraction_pattern}"
    if isinstance(data_type, TimestampNTZType):
        return _TIMESTAMP_PATTERN
    if isinstance(data_type, BooleanType):
        return _BOOLEAN_PATTERN
    raise ValueError(f"no text form is defined for {data_type.simpleString()}")
