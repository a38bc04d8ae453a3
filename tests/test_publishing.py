"""Tests for publishing silver and gold tables as plain Parquet for external readers."""

from __future__ import annotations

import duckdb
import pytest

from tests import samples
from tests.support import Stopped, assert_same_rows, connect, stop
from tillhouse import expected_sql
from tillhouse.plans.models import LAYER_BY_TABLE
from tillhouse.plans.queries import warehouse_publish_tables
from tillhouse.plans.warehouse import Warehouse
from tillhouse.storage import files
from tillhouse.storage.files import Folder
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table


def count_parquet_rows(table_dir):
    return duckdb.sql(f"SELECT count(*) FROM '{table_dir}/*.parquet'").fetchall()[0][0]


def expected_gold_metrics(data_dir):
    with connect(data_dir) as connection:
        for model in (
            name for name, layer in LAYER_BY_TABLE.items() if layer == "gold"
        ):
            table = connection.sql(expected_sql.statement(model))
            rows = table.fetchall()
            for index, (column, data_type) in enumerate(
                zip(table.columns, table.types)
            ):
                values = [row[index] for row in rows if row[index] is not None]
                yield model, column, len(rows), len(values), (
                    sum(values) if str(data_type).endswith(",2)") else None
                )


def test_rebuilds_leave_single_parquet_copy(spark, tmp_path):
    for row_count in (3, 2, 5):
        Warehouse(spark, str(tmp_path)).table("dim_stores").replace(
            spark.range(row_count)
        )
    table_dir = tmp_path / "gold" / "dim_stores"
    assert (
        count_parquet_rows(table_dir) == spark.read.parquet(str(table_dir)).count() == 5
    )
    assert list(table_dir.parent.iterdir()) == [table_dir]


def test_previous_run_output_is_retained_and_listed_as_unused(
    spark, tmp_path, monkeypatch
):
    table = PublishedTable(spark, str(tmp_path / "table"))
    table.replace(spark.range(3))
    monkeypatch.setattr(files, "RUN_ID", "later")
    for row_count in (4, 5):
        table.replace(spark.range(row_count))
    assert [
        count_parquet_rows(path) for path in (table.path, *table.unused_parts())
    ] == [5, 3]


@pytest.mark.parametrize("renames_before_stop", [0, 1])
def test_interrupted_publish_can_be_retried(
    spark, tmp_path, monkeypatch, renames_before_stop
):
    table = PublishedTable(spark, str(tmp_path / "table"))
    table.replace(spark.range(3))
    side_effects = iter([Folder.rename] * renames_before_stop + [stop])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "rename", lambda *args: next(side_effects)(*args))
        table.replace(spark.range(4))
    assert (
        not table.exists()
        if renames_before_stop
        else count_parquet_rows(table.path) == 3
    )
    assert table.replace(spark.range(5)).count() == 5


@pytest.mark.parametrize("loads", [(2, 5, 9), (9,)], ids=["three loads", "one load"])
def test_parquet_reader_sees_current_gold_snapshot_after_each_publish(
    spark, tmp_path, loads
):
    def write_loads(dir_name, load_numbers):
        raw_tables = {
            table: rows
            for table, rows in samples.generate_edge_case_tables().items()
            if table.startswith("raw_")
        }
        filtered_tables = {
            table: [row for row in rows if row[-2] in load_numbers]
            for table, rows in raw_tables.items()
        }
        return samples.write_tables(tmp_path / dir_name, filtered_tables)

    snapshot_dirs = {
        1: write_loads("earlier", loads[:-1]),
        2: write_loads("all", loads),
    }
    expected = [
        (publish_no, *metrics)
        for publish_no, data_dir in snapshot_dirs.items()
        for metrics in expected_gold_metrics(data_dir)
    ]
    assert_same_rows(warehouse_publish_tables(spark, snapshot_dirs[2]), expected)


def test_random_ids_compress_below_65_percent_of_raw_size(spark, tmp_path):
    ids_df = spark.range(50_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    tables = PublishedTable(spark, str(tmp_path / "published")), Table(
        spark, str(tmp_path / "versioned")
    )
    for stored_df in (
        *(table.replace(ids_df) for table in tables),
        materialize(ids_df, **files.PARQUET_OPTIONS),
    ):
        assert stored_df.select("_metadata.file_size").first()[0] < 0.65 * 32 * 50_000
    assert count_parquet_rows(tables[0].path) == 50_000
