"""A file-based warehouse and the pipeline runs that populate it.

Each layer has its own subdirectory: ``raw`` holds the latest CSV delivery, ``bronze`` all data merged so far,
``silver`` and ``gold`` are rebuilt from bronze, and ``audit`` stores rejected lines, test results and run history.
Silver and gold tables are plain Parquet directories, ``<root>/<layer>/<table>``, readable without this package.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.rows import create_literal_df, union_all
from tillhouse.operators.skew import is_small
from tillhouse.plans import silver
from tillhouse.plans.bronze import BronzeTable, MergeMode
from tillhouse.plans.models import (
    BRONZE_ENTITIES,
    LAYER_BY_TABLE,
    MODELS,
    SALES,
    SALES_TABLES,
    Model,
    get_upstream_entities,
    resolve_dependencies,
)
from tillhouse.quality.star_schema import (
    GOLD_RELATIONSHIPS,
    filter_relationships,
    run_tests,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import CsvFile
from tillhouse.sources.deliveries import list_load_numbers, read_raw
from tillhouse.storage.files import PARQUET_OPTIONS
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.scratch import scratch_space
from tillhouse.storage.table import Table

log = logging.getLogger(__name__)

_RUN_SCHEMA = (
    "load_no int, customer_count bigint, order_count bigint, item_count bigint, supply_count bigint, "
    "high_value_customers bigint, order_amount decimal(38,2), item_revenue decimal(38,2), supply_cost decimal(38,2)"
)
# Per-row expressions for each gold table, summed to produce the run metrics.
_RUN_METRICS = {
    "dim_customers": [
        "1 AS customer_count",
        "int(customer_segment = 'high_value') AS high_value_customers",
    ],
    "fact_orders": ["1 AS order_count", "order_total AS order_amount"],
    "fact_order_items": ["1 AS item_count", "item_revenue"],
    "dim_supplies": ["1 AS supply_count", "cost AS supply_cost"],
}


class Warehouse:
    """Manages the tables under ``root``. Any run can be interrupted and restarted without data loss or duplicates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, Table] = {}
        self._bronze: dict[Entity, BronzeTable] = {}
        self._published: dict[str, PublishedTable] = {}

    def table(self, name: str) -> BronzeTable | PublishedTable:
        """Return one of the 23 bronze, silver and gold tables by name."""
        if name in BRONZE_ENTITIES:
            return self.bronze(BRONZE_ENTITIES[name])
        if name not in self._published:
            self._published[name] = PublishedTable(
                self.spark, f"{self.root}/{LAYER_BY_TABLE[name]}/{name}"
            )
        return self._published[name]

    def bronze(self, entity: Entity) -> BronzeTable:
        """Return the entity's bronze table, which holds all data merged so far."""
        if entity not in self._bronze:
            self._bronze[entity] = BronzeTable(
                self.spark, f"{self.root}/bronze/{entity.bronze_table}", entity
            )
        return self._bronze[entity]

    def raw(self, entity: Entity) -> Table:
        """Return the table of valid rows from the entity's latest CSV file."""
        return self._open(f"raw/{entity.raw_table}")

    def rejected_lines(self, entity: Entity) -> Table:
        """Return the table of malformed lines from the entity's latest CSV file."""
        return self._open(f"audit/rejected_{entity.name}")

    def test_results(self) -> Table:
        """Return the results table of the latest ``test`` call, with one row per test, passed or failed."""
        return self._open("audit/test_results")

    def runs(self) -> Table:
        """Return the run history table, with one row of gold metrics per load completed by ``run_each_load``."""
        return self._open("audit/runs", StructType.fromDDL(_RUN_SCHEMA))

    def read(self, name: str) -> DataFrame:
        """Read a bronze, silver or gold table, excluding internal metadata columns."""
        return (
            self.bronze(BRONZE_ENTITIES[name]).rows()
            if name in BRONZE_ENTITIES
            else self.table(name).read()
        )

    def stored_tables(self) -> dict[str, Table | PublishedTable]:
        """Return every table that has been written, keyed by name."""
        csv_tables = [*map(self.raw, ENTITIES), *map(self.rejected_lines, ENTITIES)]
        tables = [
            *csv_tables,
            *map(self.table, LAYER_BY_TABLE),
            self.test_results(),
            self.runs(),
        ]
        return {
            table.path.rpartition("/")[2]: table for table in tables if table.exists()
        }

    def load_csv(self, files: Iterable[CsvFile]) -> None:
        """Overwrite each file's raw table with its valid rows, and quarantine the malformed lines."""

        def load_file(file: CsvFile) -> None:
            with scratch_space(**PARQUET_OPTIONS) as materialize:
                parsed_df = materialize(csv_files.parse_lines(file))
                self.rejected_lines(file.entity).replace(
                    csv_files.get_malformed_lines(parsed_df)
                )
                self.raw(file.entity).replace(csv_files.get_valid_rows(parsed_df))

        run_in_parallel(self.spark, load_file, files)

    def build(self, data_dir: str, names: Collection[str] = LAYER_BY_TABLE) -> None:
        """Update the named tables and their upstream dependencies from the raw deliveries in ``data_dir``."""
        self.merge_deliveries(data_dir, get_upstream_entities(names))
        self.rebuild(names)

    def merge_deliveries(
        self,
        data_dir: str,
        entities: Iterable[Entity] = ENTITIES,
        *,
        mode: MergeMode = MergeMode.ALL,
        full_refresh: bool = False,
    ) -> None:
        """Merge the unprocessed loads in ``data_dir`` into bronze."""

        def merge_entity(entity: Entity) -> None:
            raw_df = read_raw(self.spark, data_dir, entity)
            if full_refresh:
                self.bronze(entity).full_refresh(raw_df)
            else:
                self.bronze(entity).catch_up(raw_df, _resolve_merge_mode(entity, mode))

        run_in_parallel(self.spark, merge_entity, entities)

    def merge_raw_layer(
        self,
        entities: Iterable[Entity] = ENTITIES,
        *,
        mode: MergeMode = MergeMode.ALL,
        full_refresh: bool = False,
    ) -> None:
        """Merge the tables written by ``load_csv``. They have no load number, so each call merges them again."""

        def merge_entity(entity: Entity) -> None:
            raw_df = self.raw(entity).read().selectExpr("*", "int(NULL) AS load_no")
            if full_refresh:
                self.bronze(entity).full_refresh(raw_df)
            else:
                self.bronze(entity).merge(raw_df, _resolve_merge_mode(entity, mode))

        run_in_parallel(
            self.spark,
            merge_entity,
            [entity for entity in entities if self.raw(entity).exists()],
        )

    def run_each_load(self, data_dir: str) -> None:
        """Run the pipeline once for each load that has not completed yet, oldest first.

        Entities with a watermark merge only the rows that changed after the stored high-water mark.
        """
        raw_tables = {
            entity: read_raw(self.spark, data_dir, entity) for entity in ENTITIES
        }
        for load_no in list_load_numbers(*raw_tables.values()):
            if not self.runs().has_reached(load_no):
                self._run_load(raw_tables, load_no)

    def rebuild(self, names: Collection[str] = LAYER_BY_TABLE) -> None:
        """Rebuild the named silver and gold tables and their upstream models from the stored bronze tables."""
        # Several models read each bronze table; compacting first turns all those reads into plain scans.
        upstream_entities = get_upstream_entities(
            [name for name in names if name not in BRONZE_ENTITIES]
        )
        run_in_parallel(
            self.spark,
            lambda entity: self.bronze(entity).compact(fully=True),
            upstream_entities,
        )
        self.rebuild_from(self.read, names)

    def rebuild_from(
        self,
        read_bronze: Callable[[str], DataFrame],
        names: Collection[str] = LAYER_BY_TABLE,
    ) -> None:
        """Rebuild tables as ``rebuild`` does, but from external bronze tables such as replicas."""
        required = resolve_dependencies(names)
        self._replace_layer(
            "silver",
            required,
            lambda name: read_bronze(name).selectExpr(*BRONZE_ENTITIES[name].columns),
        )
        self._replace_layer("gold", required, self.read)

    def test(self, names: Collection[str] = LAYER_BY_TABLE) -> list[Row]:
        """Run the data quality tests on the named tables, store all results and return the failures.

        Failed tests do not remove any rows.
        """
        relationships = filter_relationships(GOLD_RELATIONSHIPS, names)
        if not relationships:
            return []
        failed_tests = (
            self.test_results()
            .replace(run_tests(self.read, relationships))
            .filter("NOT passed")
            .collect()
        )
        for row in failed_tests:
            log.warning(
                "%s test of %s.%s has %d failures",
                row.test,
                row.model,
                row.column_name,
                row.failures,
            )
        return failed_tests

    def row_counts(self, names: Collection[str] = LAYER_BY_TABLE) -> DataFrame:
        """Return the layer and row count of each named table."""
        zero_counts = [(name, LAYER_BY_TABLE[name], 0) for name in names]
        zero_counts_df = create_literal_df(
            self.spark, zero_counts, "model string, layer string, row_count bigint"
        )
        tagged_dfs = (
            self.read(name).selectExpr(
                f"'{name}' AS model",
                f"'{LAYER_BY_TABLE[name]}' AS layer",
                "1L AS row_count",
            )
            for name in names
        )
        return (
            union_all([zero_counts_df, *tagged_dfs])
            .groupBy("model", "layer")
            .agg(F.sum("row_count").alias("row_count"))
        )

    def csv_report(self, entities: Iterable[Entity] = ENTITIES) -> DataFrame:
        """Report total, loaded, rejected and null-field counts from the tables written by the latest ``load_csv``."""

        def compute_load_stats(entity: Entity) -> tuple:
            raw_df = self.raw(entity).read()
            null_count_sql = " + ".join(
                f"count_if({name} IS NULL)" for name in raw_df.columns
            )
            loaded_count, null_count = raw_df.selectExpr(
                "count(*)", null_count_sql
            ).first()
            rejected_count = self.rejected_lines(entity).read().count()
            return (
                entity.file_name,
                loaded_count + rejected_count,
                loaded_count,
                rejected_count,
                null_count,
            )

        schema = "file_name string, data_lines bigint, loaded_rows bigint, rejected_lines bigint, null_fields bigint"
        return create_literal_df(
            self.spark,
            run_in_parallel(self.spark, compute_load_stats, entities),
            schema,
        )

    def _open(self, path: str, schema: StructType | None = None) -> Table:
        if path not in self._tables:
            self._tables[path] = Table(self.spark, f"{self.root}/{path}", schema)
        return self._tables[path]

    def _replace_layer(
        self, layer: str, required: set[str], read_table: Callable[[str], DataFrame]
    ) -> None:
        models = [
            model for model in MODELS if model.layer == layer and model.name in required
        ]
        inputs = {
            name: read_table(name)
            for name in {name for model in models for name in model.tables}
        }

        def build_model(model: Model) -> None:
            self.table(model.name).replace(
                model.compute(*(inputs[name] for name in model.inputs))
            )
            log.info("replaced %s", model.name)

        def build_group(group: list[Model]) -> None:
            with scratch_space(**PARQUET_OPTIONS) as materialize:
                if any(SALES in model.inputs for model in group):
                    sales = silver.sales(*(inputs[name] for name in SALES_TABLES))
                    inputs[SALES] = sales if is_small(sales) else materialize(sales)
                run_in_parallel(self.spark, build_model, group)

        sales_models = [model for model in models if SALES in model.inputs]
        run_in_parallel(
            self.spark,
            build_group,
            [sales_models, *([model] for model in models if model not in sales_models)],
        )

    def _run_load(self, raw_tables: Mapping[Entity, DataFrame], load_no: int) -> None:
        def merge_entity(entity: Entity) -> None:
            self.bronze(entity).merge_load(
                raw_tables[entity],
                load_no,
                _resolve_merge_mode(entity, MergeMode.WATERMARK),
            )

        run_in_parallel(self.spark, merge_entity, ENTITIES)
        self.rebuild()
        self.runs().compact()
        self.runs().append(self._describe_gold(load_no), position=load_no)

    def _describe_gold(self, load_no: int) -> DataFrame:
        metric_fields = StructType.fromDDL(_RUN_SCHEMA)[1:]
        sum_exprs = (
            f"CAST(zeroifnull(sum({f.name})) AS {f.dataType.simpleString()}) AS {f.name}"
            for f in metric_fields
        )
        metrics_df = union_all(
            self.read(name).selectExpr(*exprs) for name, exprs in _RUN_METRICS.items()
        )
        return metrics_df.selectExpr(f"{load_no} AS load_no", *sum_exprs)


def _resolve_merge_mode(entity: Entity, mode: MergeMode) -> MergeMode:
    """Return ``mode``, falling back from ``WATERMARK`` to ``ALL`` for entities without a watermark."""
    return (
        MergeMode.ALL
        if mode is MergeMode.WATERMARK and entity.watermark is None
        else mode
    )
