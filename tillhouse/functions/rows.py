"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.sql import Sql, alias_expressions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(rows: DataFrame, **expressions: Sql) -> DataFrame:
    """Add expensive columns, such as parsed JSON, evaluating each once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, unless the expression is
    nondeterministic. An always-true condition on ``spark_partition_id()`` prevents this repeated evaluation.
    Apply any filters that should be pushed down to the scan first.
    """
    guarded_exprs = {
        name: f"IF(spark_partition_id() >= 0, {expr}, NULL)"
        for name, expr in expressions.items()
    }
    return rows.selectExpr("*", *alias_expressions(guarded_exprs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals, such as run metrics, without using Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    parsed_records = from_json(
        lit(json.dumps(records, default=str)), ArrayType(struct_type)
    )
    literal_df = spark.sql("VALUES 1").select(inline(parsed_records))
    return literal_df if records else literal_df.limit(0)
