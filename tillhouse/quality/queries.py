"""Data quality checks that run on a directory of deliveries and return their results as DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.rows import union_all
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import delivery_keys, star_schema
from tillhouse.sources import csv_files
from tillhouse.sources.deliveries import read_latest_tables, read_raw
from tillhouse.sources.topics import CHANGE_RECORDS_FILE, read_records
from tillhouse.storage.scratch import new_workspace
from tillhouse.streaming import monitoring


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a CSV delivery without loading it, returning each malformed line with its rejection reason."""
    files = csv_files.read_line_table(spark, data_dir)
    return csv_files.get_malformed_lines(
        union_all(csv_files.parse_lines(file).drop("row") for file in files)
    )


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that cannot be merged because a key column is null."""
    return delivery_keys.find_null_keys(_read_raw_tables(spark, data_dir, ENTITIES))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are duplicated within a delivery."""
    return delivery_keys.find_duplicate_keys(
        _read_raw_tables(spark, data_dir, ENTITIES)
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the primary key is non-null and unique for each table and delivery."""
    return delivery_keys.validate_primary_keys(
        _read_raw_tables(spark, data_dir, ENTITIES)
    )


def bronze_retained_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that bronze retains although they are missing from the latest full snapshot."""
    snapshot_entities = (entity for entity in ENTITIES if entity.whole_list)
    return delivery_keys.find_retained_keys(
        _read_raw_tables(spark, data_dir, snapshot_entities)
    )


def check_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that reference a missing customer, store, order or product."""
    return star_schema.find_orphan_rows(*read_latest_tables(spark, data_dir, *ENTITIES))


def check_source_freshness(
    spark: SparkSession, data_dir: str, instant: str = "2025-01-15"
) -> DataFrame:
    """Report each replicated table's freshness status and latest load timestamp age as of ``instant`` (UTC)."""
    return monitoring.source_freshness(
        read_records(spark, f"{data_dir}/{CHANGE_RECORDS_FILE}"), instant
    )


def gold_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables under test and report the failure count for each of their 26 tests."""
    warehouse = Warehouse(spark, new_workspace(spark))
    warehouse.build(data_dir, [key.model for key in star_schema.GOLD_RELATIONSHIPS])
    return star_schema.run_tests(warehouse.read)


def _read_raw_tables(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity]
) -> delivery_keys.RawTables:
    return {entity: read_raw(spark, data_dir, entity) for entity in entities}
