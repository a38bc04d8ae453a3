"""End-to-end CLI tests covering CSV ingestion, warehouse builds and replication."""

from __future__ import annotations

import json

import pytest

from tests import samples
from tests.support import assert_matches_sql, assert_same_rows
from tillhouse.catalog import QUERIES
from tillhouse.cli import main

FILES = {
    "customers": 'id,name\nada,"Ada, the first"\nbo,Bo\n',
    "stores": "id,name,opened_at,tax_rate\nnorth,North,2020-01-01T00:00:00,0.05\n",
    "orders": "id,customer,ordered_at,store_id,subtotal,tax_paid,order_total\no1,ada,2024-05-05T10:00:00,north,20,1,21",
    "items": "id,order_id,sku\ni1,o1,tea\ni2,o1,tea\n",
    "products": "sku,name,type,price,description\ntea,Tea,drink,10,hot\n",
    "supplies": "id,name,cost,perishable,sku\ncup,Cup,1,False,tea\n",
}


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def output_of(run, spark, tmp_path_factory):
    def run_and_read_output(*args):
        path = tmp_path_factory.mktemp("output") / "rows"
        assert run(*args, "--output", path) == 0
        return spark.read.parquet(str(path))

    return run_and_read_output


def test_builds_and_replicates_warehouse_from_csv(run, output_of, tmp_path):
    warehouse_dir, topics_dir, replica_dir, downstream_dir = (
        tmp_path / name for name in ("warehouse", "topics", "copy", "second")
    )
    for name, text in FILES.items():
        (tmp_path / f"raw_{name}.csv").write_text(text)
    assert run("load-csv", warehouse_dir, tmp_path, "--strict") == 0
    assert run("build", warehouse_dir, "--strict", "--publish", topics_dir) == 0
    assert_same_rows(
        output_of("sql", warehouse_dir, "SELECT * FROM fact_customer_products"),
        [("ada", "tea", 1, 20, 10.0)],
    )

    # The last line is deliberately malformed.
    (tmp_path / "raw_customers.csv").write_text('id,name\nbo,Bob\ncy,"Cy\n')
    assert (
        run("load-csv", warehouse_dir, tmp_path, "--only", "customers", "--strict") == 1
    )
    assert (
        run("build", warehouse_dir, "--select", "dim_customers", "--full-refresh") == 0
    )
    assert run("test", warehouse_dir) == 1
    assert run("publish", warehouse_dir, topics_dir) == 0

    assert (
        run(
            "replicate",
            replica_dir,
            "--records",
            topics_dir / "*/parts/*",
            "--views",
            "customer_totals",
        )
        == 0
    )
    assert (
        run(
            "build",
            downstream_dir,
            "--replicas",
            replica_dir,
            "--select",
            "dim_customers",
        )
        == 0
    )
    assert_same_rows(
        output_of("sql", downstream_dir, "SELECT customer_name FROM dim_customers"),
        [["Bob"]],
    )
    totals_df = output_of("status", replica_dir, "--rows-of", "customer_totals")
    assert_same_rows(
        totals_df.select("customer_id", "total_purchase_amount"), [("ada", 21)]
    )


@pytest.mark.parametrize("source", [None, "--deliveries", "--replicas"])
def test_build_fails_without_writing_when_source_is_missing(run, tmp_path, source):
    assert (
        run("build", tmp_path, *([source, tmp_path / "mistyped"] if source else []))
        == 2
    )
    assert not list(tmp_path.iterdir())


def test_watermark_merge_fails_when_csv_has_no_watermark_column(run, tmp_path, caplog):
    (tmp_path / "raw_supplies.csv").write_text(FILES["supplies"])
    assert run("load-csv", tmp_path / "warehouse", tmp_path, "--only", "supplies") == 0
    assert run("build", tmp_path / "warehouse", "--merge", "watermark") == 2
    assert "raw_supplies has no watermark column" in caplog.text


def test_replicates_custom_table_from_config(run, output_of, tmp_path):
    table_configs = [
        {
            "name": "tips",
            "topic": "cafe.tips",
            "key": ["tip_id"],
            "columns": {"amount": "decimal(6,2)"},
        }
    ]
    (tmp_path / "tables.json").write_text(json.dumps(table_configs))
    envelope = {
        "op": "c",
        "after": {"tip_id": "t", "amount": "2"},
        "source": {"lsn": 1},
    }
    record = (
        "cafe.tips",
        0,
        samples.NEW_YEAR,
        samples.make_json_envelope({"tip_id": "t"}),
        samples.make_json_envelope(envelope),
    )
    samples.write_table(tmp_path / "records.parquet", "change_records", [record])
    common_args = tmp_path / "copy", "--tables", tmp_path / "tables.json"
    source_args = (
        "--records",
        tmp_path / "records.parquet",
        "--option",
        "maxFilesPerTrigger=1",
    )
    assert run("replicate", *common_args, *source_args) == 0
    assert_same_rows(output_of("status", *common_args, "--rows-of", "tips"), [("t", 2)])


def test_runs_only_selected_sink_of_routed_source(output_of, odd_dir, tmp_path):
    source_config = {
        "prefix": "shop",
        "tables": ["shop_bronze.bronze_stores", "shop_bronze.bronze_items"],
    }
    (tmp_path / "sources.json").write_text(
        json.dumps([source_config | {"pattern": r".*_(\w+)", "replacement": "copy.$1"}])
    )
    source_args = (
        "--sources",
        tmp_path / "sources.json",
        "--records",
        f"{odd_dir}/change_records.parquet",
    )
    status_df = output_of(
        "sinks", tmp_path / "sinks", *source_args, "--only", "copy.stores"
    )
    assert_same_rows(
        status_df.selectExpr("table_name", "changes > 0"),
        [("copy.stores", True), ("copy.items", False)],
    )


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        ("append-orders", "orders_insert_only_sink"),
        ("hourly-sales", "stream_hourly_store_sales"),
    ],
)
def test_order_stream_commands_match_reference_sql(
    output_of, odd_dir, tmp_path, command, statement
):
    result_df = output_of(
        command, tmp_path, "--records", f"{odd_dir}/order_messages.parquet"
    )
    assert_matches_sql(result_df, odd_dir, statement)


def test_queries_are_listed_and_run_by_name(run, output_of, odd_dir, capsys):
    assert run("list-queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert_matches_sql(
        output_of("query", "weekday_sales", odd_dir), odd_dir, "weekday_sales"
    )
