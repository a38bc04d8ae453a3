"""Read raw deliveries stored as Parquet tables in one folder.

``raw_<entity>.parquet`` holds the source columns, typed but not validated, plus ``load_no`` (the delivery;
higher is later) and ``line_no`` (the position within it). Both keys and whole lines may be duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillhouse.entities import Entity
from tillhouse.functions.rows import union_all
from tillhouse.functions.sql import all_not_null, alias_expressions
from tillhouse.operators.newest import get_latest_per_key
from tillhouse.operators.skew import is_small, will_be_broadcast
from tillhouse.storage.files import PARQUET_OPTIONS
from tillhouse.storage.scratch import materialize

LINE_FIELDS = (
    StructField("load_no", IntegerType()),
    StructField("line_no", LongType()),
)
LINE_ORDER = ("load_no", "line_no")


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read all raw lines of an entity with its declared schema."""
    schema = StructType(
        [
            *(StructField(field.raw_name, field.type) for field in entity.raw_fields),
            *LINE_FIELDS,
        ]
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/{entity.raw_table}.parquet")


def standardize_lines(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Rename and cast raw columns to the warehouse schema, dropping rows with a null key."""
    if entity.watermark and entity.watermark.raw_name not in raw_df.columns:
        raw_df = raw_df.selectExpr("*", f"NULL AS {entity.watermark.raw_name}")
    cast_exprs = {
        field.name: f"CAST({field.raw_name} AS {field.type.simpleString()})"
        for field in entity.raw_fields
    }
    return raw_df.selectExpr(*alias_expressions(cast_exprs), *LINE_ORDER).filter(
        all_not_null(entity.key)
    )


def read_latest_records(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Read the latest record per key, which is what a bronze table holds once all loads are merged."""
    standardized_df = standardize_lines(read_raw(spark, data_dir, entity), entity)
    return get_latest_per_key(standardized_df, entity.key, LINE_ORDER).selectExpr(
        *entity.columns
    )


def read_latest_tables(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    """Return the result of ``read_latest_records`` for each entity."""
    return [read_latest_records(spark, data_dir, entity) for entity in entities]


def stored_tables(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    """Return the result of ``read_latest_tables`` with the large tables materialized.

    They are then cheap to reread, and Spark plans joins from their actual size instead of that of all deliveries.
    """
    return [
        (
            df
            if is_small(df) and will_be_broadcast(df)
            else materialize(df, **PARQUET_OPTIONS)
        )
        for df in read_latest_tables(spark, data_dir, *entities)
    ]


def list_load_numbers(*tables: DataFrame) -> list[int]:
    """Return the distinct load numbers across all tables, oldest first."""
    loads_df = union_all(df.selectExpr("load_no") for df in tables).distinct()
    return sorted(load_no for (load_no,) in loads_df.collect())
