"""Column-level data profiling."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StringType, StructField

from tillhouse.functions.sql import Sql


class ColumnProfile(NamedTuple):
    """Column statistics. ``amount_sum`` is set only for decimals with scale 2; ``text_bytes`` is 0 for non-strings."""

    name: str
    rows: int
    filled_rows: int
    amount_sum: Decimal | None
    text_bytes: int


def profile_table(df: DataFrame) -> list[ColumnProfile]:
    """Compute statistics for all columns in a single scan."""
    stats = df.selectExpr(*map(_column_stats_sql, df.schema)).first()
    return [ColumnProfile(name, *values) for name, values in zip(df.columns, stats)]


def _column_stats_sql(field: StructField) -> Sql:
    column, dtype = f"`{field.name}`", field.dataType
    amount_sum_sql = (
        f"zeroifnull(sum({column}))"
        if isinstance(dtype, DecimalType) and dtype.scale == 2
        else "NULL"
    )
    text_bytes_sql = (
        f"zeroifnull(sum(octet_length({column})))"
        if isinstance(dtype, StringType)
        else "0"
    )
    return f"struct(count(*), count({column}), {amount_sum_sql}, {text_bytes_sql})"
