"""Key validation for raw deliveries, to be run before a merge or before replication starts.

Each check processes the raw tables of several entities in a single query plan. A source line that is stored
twice is counted once. In the results, ``row_key`` is the first key column and ``product_sku`` the second,
which only supplies have.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    xxhash64,
)

from tillhouse.entities import Entity
from tillhouse.functions.rows import union_all
from tillhouse.functions.sql import all_not_null, comma_separated, alias_expressions
from tillhouse.operators.joins import adaptive_join
from tillhouse.storage.scratch import materialize

RawTables = Mapping[Entity, DataFrame]

_KEY_COLUMNS = ["row_key", "product_sku"]
_LOAD_COLUMNS = ["table_name", "load_no"]


def find_null_keys(tables: RawTables) -> DataFrame:
    """Return one row for each null key column in each source line."""
    return union_all(
        raw_df.filter(f"{column} IS NULL").selectExpr(
            f"'{entity.raw_table}' AS table_name",
            "load_no",
            "line_no",
            f"'{column}' AS column_name",
        )
        for entity, raw_df in tables.items()
        for column in entity.raw_key
    ).distinct()


def find_duplicate_keys(tables: RawTables) -> DataFrame:
    """Return the keys duplicated within a load, and whether their rows have conflicting values.

    A first pass shuffles only a hash of each key to find the few duplicate candidates. Their rows are then
    compared in full, which also eliminates false positives from hash collisions.
    """
    raw_df = (
        _union_raw_tables(tables)
        .filter("has_key")
        .withColumn("key_hash", xxhash64(*_LOAD_COLUMNS, *_KEY_COLUMNS))
    )
    # Materialize the candidates so Spark knows their size before deciding whether to shuffle the raw rows.
    candidates = materialize(
        raw_df.groupBy("key_hash").agg(_is_duplicate_key()).filter("is_repeated")
    )
    return (
        adaptive_join(raw_df, candidates, "key_hash", "left_semi")
        .groupBy(*_LOAD_COLUMNS, *_KEY_COLUMNS)
        .agg(
            count_distinct("line_no").alias("line_count"),
            F.max("line_no").alias("last_line_no"),
            (F.min("content") != F.max("content")).alias("conflicting"),
        )
        .filter("line_count > 1")
    )


def validate_primary_keys(tables: RawTables) -> DataFrame:
    """Report whether the primary key is non-null and unique for each table and load."""
    raw_df = _union_raw_tables(tables)
    line_counts = (
        raw_df.select(*_LOAD_COLUMNS, "line_no", "has_key")
        .distinct()
        .groupBy(*_LOAD_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            count_if(~col("has_key")).alias("null_key_lines"),
        )
    )
    key_counts = (
        raw_df.filter("has_key")
        .groupBy(*_LOAD_COLUMNS, *_KEY_COLUMNS)
        .agg(_is_duplicate_key())
        .groupBy(*_LOAD_COLUMNS)
        .agg(
            count("*").alias("distinct_keys"),
            count_if("is_repeated").alias("duplicated_keys"),
        )
    )
    load_stats = line_counts.join(key_counts, _LOAD_COLUMNS, "left").fillna(
        0, ["distinct_keys", "duplicated_keys"]
    )
    return load_stats.selectExpr(
        "*", "null_key_lines = 0 AND duplicated_keys = 0 AS key_is_valid"
    )


def find_retained_keys(tables: RawTables) -> DataFrame:
    """Return the keys missing from a table's latest load. Bronze retains them because a merge never deletes."""
    raw_df = _union_raw_tables(tables)
    latest_loads = raw_df.groupBy("table_name").agg(
        F.max("load_no").alias("newest_load_no")
    )
    return (
        raw_df.filter("has_key")
        .groupBy("table_name", *_KEY_COLUMNS)
        .agg(
            F.min("load_no").alias("first_load_no"),
            F.max("load_no").alias("last_load_no"),
        )
        # Safe to broadcast: one row per table.
        .join(broadcast(latest_loads), "table_name")
        .filter("last_load_no < newest_load_no")
        .drop("newest_load_no")
    )


def _is_duplicate_key() -> Column:
    return expr("min(line_no) < max(line_no) AS is_repeated")


def _union_raw_tables(tables: RawTables) -> DataFrame:
    def normalize_schema(entity: Entity, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(
            f"'{entity.raw_table}' AS table_name",
            "load_no",
            "line_no",
            *alias_expressions(
                dict(zip(_KEY_COLUMNS, [*entity.raw_key, "string(NULL)"]))
            ),
            f"{all_not_null(entity.raw_key)} AS has_key",
            f"array({comma_separated(f'string({name})' for name in entity.raw_columns)}) AS content",
        )

    return union_all(
        normalize_schema(entity, raw_df) for entity, raw_df in tables.items()
    )
