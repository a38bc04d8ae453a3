"""Timestamp and date key helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def timestamp_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal, such as ``timestamp_literal("2025-01-08")``."""
    return lit(text).cast("timestamp_ntz")


def hour_start(timestamp_col: str) -> Column:
    return expr(
        f"timestampadd(HOUR, hour({timestamp_col}), CAST(date({timestamp_col}) AS timestamp_ntz))"
    )


def month_start(timestamp_col: str) -> Column:
    return expr(f"trunc(date({timestamp_col}), 'month')")


def date_id(timestamp_col: str) -> Column:
    """Return the date dimension key, such as 20240131 for 31 January 2024."""
    return expr(
        f"year({timestamp_col}) * 10000 + month({timestamp_col}) * 100 + day({timestamp_col})"
    )
