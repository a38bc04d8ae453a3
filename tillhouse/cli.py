"""Build, test, query and replicate a retail warehouse on Spark."""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import QUERIES
from tillhouse.entities import ENTITIES
from tillhouse.operators.skew import materialize_if_large
from tillhouse.plans.bronze import MergeMode
from tillhouse.plans.models import (
    BRONZE_ENTITIES,
    LAYER_BY_TABLE,
    get_upstream_entities,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import get_cluster_session, run_in_parallel, get_local_session
from tillhouse.sources.csv_export import export_csv
from tillhouse.sources.csv_files import read_text_file
from tillhouse.sources.topics import stream_kafka, stream_records
from tillhouse.storage.database import Database
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.table import Table
from tillhouse.streaming import views
from tillhouse.streaming.insert_only import NEW_ORDERS, InsertOnlySink
from tillhouse.streaming.mirror import DatabaseMirror
from tillhouse.streaming.publisher import ChangePublisher, topic_files_glob
from tillhouse.streaming.replicator import Replicator
from tillhouse.streaming.routing import SHOP_SOURCE, Route, Source, apply_routes
from tillhouse.streaming.sinks import IsolatedSinks
from tillhouse.streaming.wire import SHOP_TABLES, TopicTable

log = logging.getLogger(__name__)

_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
_VIEWS = {"customer_totals": views.CustomerTotals, "order_items": views.OrderItems}
_JDBC_ENV_VARS = {"user": "TILLHOUSE_JDBC_USER", "password": "TILLHOUSE_JDBC_PASSWORD"}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 for bad data and 2 for a command that cannot be carried out."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if args.command is list_queries:
        return list_queries()
    spark = spark or (
        get_local_session(args.local) if args.local else get_cluster_session()
    )
    try:
        return args.command(spark, args) or 0
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 2


def load_csv(spark: SparkSession, args: Namespace) -> int:
    """Replace the raw tables with the good rows of the files raw_<entity>.csv in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    entities = [_ENTITIES_BY_NAME[name] for name in args.only]
    warehouse.load_csv(
        [
            read_text_file(spark, args.folder, entity, args.multiline)
            for entity in entities
        ]
    )
    report = warehouse.csv_report(entities)
    _write_or_show(report)
    return int(args.strict and not report.filter("rejected_lines > 0").isEmpty())


def build(spark: SparkSession, args: Namespace) -> int:
    """Merge new rows into bronze, rebuild silver and gold, and run the tests."""
    warehouse, names, entities = (
        Warehouse(spark, args.warehouse),
        args.select,
        get_upstream_entities(args.select),
    )
    if args.replicas:
        if args.topics or args.full_refresh:
            raise ValueError(
                "a build from replicas merges nothing, so it can neither publish nor refresh"
            )
        replicator, names = _create_replicator(spark, args), [
            name for name in names if name not in BRONZE_ENTITIES
        ]
        _require_any_table(
            [replicator.journal], f"nothing has been replicated into {args.replicas}"
        )
        # Several models read each replica, and only the replication job may compact it.
        warehouse.rebuild_from(
            lambda name: materialize_if_large(replicator.read(name)), names
        )
    else:
        options = {"mode": MergeMode(args.merge), "full_refresh": args.full_refresh}
        if args.deliveries:
            warehouse.merge_deliveries(args.deliveries, entities, **options)
        else:
            _require_any_table(
                map(warehouse.raw, entities),
                f"no CSV file has been loaded into {args.warehouse}",
            )
            warehouse.merge_raw_layer(entities, **options)
        if args.topics:
            publish(spark, args)
        warehouse.rebuild(names)
    failed = warehouse.test(names)
    _write_or_show(warehouse.row_counts(names).orderBy("model"))
    return int(args.strict and bool(failed))


def run_loads(spark: SparkSession, args: Namespace) -> None:
    """Run the warehouse once for each delivery that it has not finished yet."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.run_each_load(args.deliveries)
    _write_or_show(warehouse.runs().read().orderBy("load_no", ascending=False))


def test(spark: SparkSession, args: Namespace) -> int:
    """Run the tests of the gold tables; exits with 1 if any fails."""
    warehouse = Warehouse(spark, args.warehouse)
    failed = warehouse.test()
    _write_or_show(warehouse.test_results().read())
    return int(bool(failed))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over a warehouse's tables, which go by their names."""
    for name, table in Warehouse(spark, args.warehouse).stored_tables().items():
        table.read().createOrReplaceTempView(name)
    if args.csv:
        export_csv(spark.sql(args.statement), args.csv)
    else:
        _write_or_show(spark.sql(args.statement), args.output)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish what changed in the bronze tables as change records, on the topics of the first source."""
    warehouse = Warehouse(spark, args.warehouse)
    sender = (_sources(args) or [SHOP_SOURCE])[0]
    listed = [
        entity
        for name, entity in BRONZE_ENTITIES.items()
        if any(table.endswith(f".{name}") for table in sender.tables)
    ]
    run_in_parallel(
        spark,
        lambda entity: ChangePublisher(
            warehouse.bronze(entity), args.topics, sender
        ).publish(),
        listed,
    )
    print(f"replicate them with --records '{topic_files_glob(args.topics)}'")


def replicate(spark: SparkSession, args: Namespace) -> None:
    """Apply change topics to copies of their tables, from the stored position."""
    replicator = _create_replicator(spark, args)
    for name in args.views:
        replicator.after_each_batch(_VIEWS[name](replicator).refresh)
    if args.jdbc_url:
        login = {
            name: os.environ[variable]
            for name, variable in _JDBC_ENV_VARS.items()
            if variable in os.environ
        }
        database = Database(spark, args.jdbc_url, login, schema=args.jdbc_schema)
        replicator.after_each_batch(DatabaseMirror(replicator, database).refresh)
    replicator.run(_read_routed_stream(spark, args, replicator.tables), args.every)


def sinks(spark: SparkSession, args: Namespace) -> int:
    """Like replicate, with a separate sink per table; exits with 1 if any of them fails."""
    isolated = IsolatedSinks(
        spark, args.replicas, [route.target for route in _load_routes(args)]
    )
    failed = isolated.run(
        lambda table: _read_routed_stream(spark, args, [table]), args.only, args.every
    )
    _write_or_show(isolated.status().orderBy("table_name"), args.output)
    return int(bool(failed))


def status(spark: SparkSession, args: Namespace) -> None:
    """Show what replication has consumed, or the rows of one replicated table or view."""
    replicator = _create_replicator(spark, args)
    if args.rows_of in _VIEWS:
        rows = _VIEWS[args.rows_of](replicator).read()
    else:
        rows = (
            replicator.read(args.rows_of)
            if args.rows_of
            else replicator.status().orderBy("table_name")
        )
    _write_or_show(rows, args.output)


def append_orders(spark: SparkSession, args: Namespace) -> None:
    """Append the topic of new orders to a table that holds each order once."""
    sink = InsertOnlySink(spark, args.folder)
    sink.run(_read_stream(spark, args, [NEW_ORDERS.topic]), args.every)
    _write_or_show(sink.read(), args.output)


def hourly_sales(spark: SparkSession, args: Namespace) -> None:
    """Keep orders and sales per store and hour up to date from the topic of new orders."""
    sales = views.HourlyStoreSales(spark, args.folder)
    sales.run(_read_stream(spark, args, [NEW_ORDERS.topic]), args.every)
    _write_or_show(sales.read(), args.output)


def unused_parts(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that tables no longer use, for a retention job. Removes nothing."""
    for path in args.tables:
        for part in (
            Table(spark, path).unused_parts()
            + PublishedTable(spark, path).unused_parts()
        ):
            print(part)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named job or report on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def list_queries() -> int:
    """List the named jobs and reports."""
    for name, function in QUERIES.items():
        print(f"{name:30} {function.__doc__.splitlines()[0]}")
    return 0


def _require_any_table(tables: Iterable[Table], complaint: str) -> None:
    """Stop before a mistyped folder replaces the published tables with empty ones."""
    if not any(table.exists() for table in tables):
        raise FileNotFoundError(complaint)


def _sources(args: Namespace) -> list[Source]:
    return (
        [*map(Source.from_config, json.loads(args.sources.read_bytes()))]
        if args.sources
        else []
    )


def _load_routes(args: Namespace) -> list[Route]:
    """The tables that the sources list; without sources, each table on its own topic."""
    tables = (
        [*map(TopicTable.from_config, json.loads(args.tables.read_bytes()))]
        if args.tables
        else SHOP_TABLES
    )
    if args.sources:
        return [route for source in _sources(args) for route in source.routes(tables)]
    return [Route(table.topic, table) for table in tables]


def _create_replicator(spark: SparkSession, args: Namespace) -> Replicator:
    return Replicator(
        spark, args.replicas, [route.target for route in _load_routes(args)]
    )


def _read_routed_stream(
    spark: SparkSession, args: Namespace, targets: Sequence[TopicTable]
) -> DataFrame:
    routes = [route for route in _load_routes(args) if route.target in targets]
    return apply_routes(
        _read_stream(spark, args, [route.source_topic for route in routes]), routes
    )


def _read_stream(
    spark: SparkSession, args: Namespace, topics: Iterable[str]
) -> DataFrame:
    options = dict(option.split("=", 1) for option in args.option)
    if args.kafka:
        return stream_kafka(spark, args.kafka, topics, options)
    return stream_records(spark, args.records, options)


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = commands.add_parser(
            function.__name__.replace("_", "-"), help=function.__doc__
        )
        sub.description = function.__doc__
        sub.set_defaults(command=function)
        for add_arguments in shared:
            add_arguments(sub)
        return sub

    sub = command(load_csv, _warehouse_argument)
    sub.add_argument("folder", help="the folder with the CSV files")
    sub.add_argument(
        "--only",
        nargs="+",
        choices=_ENTITIES_BY_NAME,
        default=list(_ENTITIES_BY_NAME),
        help="load just these files",
    )
    sub.add_argument(
        "--multiline",
        action="store_true",
        help="fields may hold line breaks; files may be folders",
    )
    sub.add_argument(
        "--strict", action="store_true", help="exit with 1 if a line is rejected"
    )

    sub = command(build, _warehouse_argument, _tables_argument)
    source = sub.add_mutually_exclusive_group()
    source.add_argument(
        "--deliveries",
        metavar="FOLDER",
        help="merge raw_<entity>.parquet instead of the raw tables",
    )
    source.add_argument(
        "--replicas", metavar="FOLDER", help="use replicated tables as the bronze layer"
    )
    sub.add_argument(
        "--select",
        nargs="+",
        choices=LAYER_BY_TABLE,
        default=[*LAYER_BY_TABLE],
        metavar="NAME",
        help="just these and their inputs",
    )
    sub.add_argument(
        "--merge",
        choices=[mode.value for mode in MergeMode],
        default="all",
        help="which lines to take",
    )
    sub.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild bronze, so that removed rows disappear",
    )
    sub.add_argument(
        "--publish",
        dest="topics",
        metavar="FOLDER",
        help="publish the merge's changes into this folder",
    )
    sub.add_argument(
        "--strict", action="store_true", help="exit with 1 if a test fails"
    )

    command(run_loads, _warehouse_argument).add_argument(
        "deliveries", help="the folder with raw_<entity>.parquet"
    )
    command(test, _warehouse_argument)
    sub = command(sql, _warehouse_argument, _output_argument)
    sub.add_argument("statement")
    sub.add_argument(
        "--csv",
        metavar="FOLDER",
        help="write all rows to this new folder of quoted CSV files",
    )
    command(publish, _warehouse_argument, _tables_argument).add_argument(
        "topics", help="the folder to publish into"
    )

    sub = command(replicate, _replicas_argument, _tables_argument, _stream_arguments)
    sub.add_argument(
        "--views",
        nargs="+",
        choices=_VIEWS,
        default=[],
        help="also keep these results up to date",
    )
    sub.add_argument(
        "--jdbc-url",
        help=f"also mirror into this database, as {' and '.join(_JDBC_ENV_VARS.values())}",
    )
    sub.add_argument(
        "--jdbc-schema",
        help="the existing schema of the database that holds the mirrored tables",
    )

    sub = command(
        sinks, _replicas_argument, _tables_argument, _stream_arguments, _output_argument
    )
    sub.add_argument(
        "--only",
        nargs="+",
        default=[],
        metavar="NAME",
        help="start or restart just these sinks",
    )

    sub = command(status, _replicas_argument, _tables_argument, _output_argument)
    sub.add_argument("--rows-of", metavar="NAME", help="a replicated table or a view")

    for function in (append_orders, hourly_sales):
        command(function, _stream_arguments, _output_argument).add_argument(
            "folder", help="for tables and position"
        )

    command(unused_parts).add_argument(
        "tables", nargs="+", help="the folders of tables"
    )
    sub = command(query, _output_argument)
    sub.add_argument("name", choices=QUERIES, metavar="NAME")
    sub.add_argument("data", help="the folder with the input tables")
    command(list_queries)
    return parser


def _warehouse_argument(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="the warehouse's folder")


def _replicas_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "replicas", help="the folder with the copies and the stream's position"
    )


def _tables_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        type=Path,
        metavar="FILE",
        help="a JSON list of the replicated tables",
    )
    parser.add_argument(
        "--sources",
        type=Path,
        metavar="FILE",
        help="a JSON list of topic prefixes and routing rules",
    )


def _output_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to this new Parquet folder"
    )


def _stream_arguments(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--records", metavar="PATH", help="Parquet files of records")
    source.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '30 seconds' or so",
    )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the source",
    )
