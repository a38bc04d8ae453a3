"""Replication jobs that read a directory of raw deliveries and topics and return a DataFrame.

Each call stores its tables and stream checkpoint in a new workspace under the shared directory. For
replication state that persists across runs, use ``Replicator`` or the CLI.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, broadcast, col

from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ITEMS,
    LOADED_AT_COLUMN,
    ORDERS,
    PRODUCTS,
    STORES,
    SUPPLIES,
    Entity,
)
from tillhouse.functions import epoch, times
from tillhouse.functions.rows import create_literal_df, union_all
from tillhouse.functions.sql import alias_expressions
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_in_parallel
from tillhouse.sources.deliveries import (
    read_latest_records,
    list_load_numbers,
    read_raw,
)
from tillhouse.sources.topics import (
    CHANGE_RECORDS_FILE,
    ORDER_MESSAGES_FILE,
    read_records,
    stream_records,
)
from tillhouse.storage.database import configured_database
from tillhouse.storage.scratch import new_workspace
from tillhouse.streaming import monitoring, past_states, views
from tillhouse.streaming.decode import OPERATIONS, decode_change_log
from tillhouse.streaming.insert_only import InsertOnlySink
from tillhouse.streaming.publisher import ChangePublisher
from tillhouse.streaming.replicator import Replicator
from tillhouse.streaming.routing import SHOP_SOURCE, Source, apply_routes
from tillhouse.streaming.sinks import IsolatedSinks
from tillhouse.streaming.wire import TopicTable

CHAIN_SOURCES = (
    replace(SHOP_SOURCE, tables=(*SHOP_SOURCE.tables, "shop_archive.bronze_orders")),
    Source(
        "shop.eu", ("shop_bronze.bronze_orders",), r"shop\.eu\.[^.]+\.([^.]+)", "eu.$1"
    ),
    Source(
        "workshop",
        ("shop_bronze.bronze_orders",),
        r"workshop\.[^.]+\.([^.]+)",
        "workshop.$1",
    ),
)


def cdc_replicate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the six bronze tables from their topics and return record counts by outcome."""
    return _replicate(spark, data_dir, *ENTITIES).status().drop("max_lsn")


def cdc_replica_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer replica after applying the snapshot and all changes."""
    return _build_replica(spark, data_dir, CUSTOMERS)


def cdc_replica_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order replica after applying the snapshot and all changes."""
    return _build_replica(spark, data_dir, ORDERS)


def cdc_replica_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item replica. Order deletes do not cascade to items."""
    return _build_replica(spark, data_dir, ITEMS)


def cdc_replica_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product replica after applying the snapshot and all changes."""
    return _build_replica(spark, data_dir, PRODUCTS)


def cdc_replica_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store replica after applying the snapshot and all changes."""
    return _build_replica(spark, data_dir, STORES)


def cdc_replica_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supply replica, keyed by supply and product."""
    return _build_replica(spark, data_dir, SUPPLIES)


def cdc_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all tables with schema evolution and report the resulting columns."""
    return _replicate(spark, data_dir, *ENTITIES).column_report()


def cdc_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: str = "2025-01-08"
) -> DataFrame:
    """Replicate the records that arrived before ``stop_at``, then resume from the checkpoint in a second run."""
    root = new_workspace(spark)
    before_cutoff = col("appended_at") < times.timestamp_literal(stop_at)
    report_rows, consumed_counts = [], Counter()
    for run_no, arrival_filter in enumerate([before_cutoff, ~before_cutoff], start=1):
        _read_cdc_records(spark, data_dir).filter(arrival_filter).write.mode(
            "append"
        ).parquet(f"{root}/inbox")
        replicator = Replicator(spark, root)
        replicator.run(stream_records(spark, f"{root}/inbox"))
        for status in replicator.status().collect():
            records_read = (
                status.changes
                + status.tombstones
                + status.rejected
                - consumed_counts[status.table_name]
            )
            consumed_counts[status.table_name] += records_read
            report_rows.append(
                (
                    run_no,
                    status.table_name,
                    records_read,
                    status.live_rows,
                    status.max_lsn,
                )
            )
    schema = "run_no int, table_name string, records_read bigint, live_rows bigint, max_lsn bigint"
    return create_literal_df(spark, report_rows, schema)


def cdc_isolated_sinks(
    spark: SparkSession, data_dir: str, fault_from: str = "2025-01-08"
) -> DataFrame:
    """Inject a failure into the order sink while the other five keep running, then restart only that sink."""
    root = new_workspace(spark)
    orders_table = TopicTable.of(ORDERS)
    sinks = IsolatedSinks(spark, f"{root}/sinks")
    input_path = f"{root}/inbox"
    report_rows = []
    before_cutoff = col("appended_at") < times.timestamp_literal(fault_from)

    def create_healthy_stream(_: TopicTable) -> DataFrame:
        return stream_records(spark, input_path)

    def create_failing_stream(table: TopicTable) -> DataFrame:
        fault = assert_true(
            col("topic") != orders_table.topic,
            "the order sink is out of order for a drill",
        ).isNull()
        return (
            create_healthy_stream(table).filter(fault)
            if table == orders_table
            else create_healthy_stream(table)
        )

    phases = [
        (before_cutoff, create_healthy_stream, []),
        (~before_cutoff, create_failing_stream, []),
        (None, create_healthy_stream, [orders_table.name]),
    ]
    for phase_no, (arrival_filter, stream_factory, table_names) in enumerate(
        phases, start=1
    ):
        if arrival_filter is not None:
            _read_cdc_records(spark, data_dir).filter(arrival_filter).write.mode(
                "append"
            ).parquet(input_path)
        sinks.run(stream_factory, table_names)
        input_counts = monitoring.routing_report(read_records(spark, input_path))
        for status in sinks.status().join(input_counts, "table_name", "left").collect():
            consumed = status.changes + status.tombstones + status.rejected
            pending = (status.record_count or 0) - consumed
            report_rows.append(
                (
                    phase_no,
                    status.table_name,
                    status.state,
                    consumed,
                    pending,
                    status.live_rows,
                )
            )
    counts_ddl = "consumed_records bigint, pending_records bigint, live_rows bigint"
    return create_literal_df(
        spark,
        report_rows,
        f"phase_no int, table_name string, state string, {counts_ddl}",
    )


def cdc_replicate_routed_sources(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = CHAIN_SOURCES
) -> DataFrame:
    """Replicate multiple sources into tables named after their routed topics."""
    routes = [route for source in sources for route in source.routes()]
    replicator = Replicator(
        spark, new_workspace(spark), [route.target for route in routes]
    )
    replicator.run(apply_routes(_stream_cdc_records(spark, data_dir), routes))
    table_topic_pairs = [(route.target.name, route.source_topic) for route in routes]
    source_topics = create_literal_df(
        spark, table_topic_pairs, "table_name string, source_topic string"
    )
    status_with_topics = replicator.status().join(source_topics, "table_name")
    return status_with_topics.selectExpr(
        "table_name AS routed_topic",
        "source_topic",
        "changes + tombstones + rejected AS record_count",
        "live_rows",
        "max_lsn",
    )


def cdc_replica_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate bronze from the CDC topics, rebuild silver and gold, and return the silver products."""
    replicator = _replicate(spark, data_dir, *ENTITIES)
    warehouse = Warehouse(spark, replicator.root)
    replicator.compact()
    warehouse.rebuild_from(replicator.read)
    return warehouse.read("silver_products").drop(
        "product_name", "product_description", "avg_price_in_product_type"
    )


def cdc_capture_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each merge into the product table as CDC records and return the decoded changes."""
    root = new_workspace(spark)
    raw_rows = read_raw(spark, data_dir, PRODUCTS)
    bronze = Warehouse(spark, root).bronze(PRODUCTS)
    publisher = ChangePublisher(bronze, f"{root}/topics")
    load_lsns = []
    for load_no in list_load_numbers(raw_rows):
        bronze.merge_load(raw_rows, load_no)
        publisher.publish()
        load_lsns.append((load_no, bronze.last_write))
    # The lookup table has one row per load, so it is small enough to broadcast.
    load_lookup = broadcast(
        create_literal_df(spark, load_lsns, "load_no int, lsn bigint")
    )
    events = decode_change_log(publisher.topic.read(), publisher.table).join(
        load_lookup, "lsn"
    )
    return events.select("load_no", "product_sku", "op", *PRODUCTS.values)


def cdc_capture_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows and deletes emitted by a full refresh of the already published customer table."""
    root = new_workspace(spark)
    raw_rows = read_raw(spark, data_dir, CUSTOMERS)
    bronze = Warehouse(spark, root).bronze(CUSTOMERS)
    publisher = ChangePublisher(bronze, f"{root}/topics")
    bronze.catch_up(raw_rows)
    publisher.publish()
    bronze.full_refresh(raw_rows)
    return decode_change_log(publisher.publish(), publisher.table).select(
        "customer_id", "op", "customer_name"
    )


def orders_insert_only_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the new-orders topic into an insert-only table, deduplicated by order key."""
    return _ingest_new_orders(spark, data_dir).read()


def orders_refused_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order messages that the insert-only sink rejected as malformed or as duplicate orders."""
    return _ingest_new_orders(spark, data_dir).refused()


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate orders and sales per store and hour from the new-orders topic."""
    sales = views.HourlyStoreSales(spark, new_workspace(spark))
    sales.run(stream_records(spark, f"{data_dir}/{ORDER_MESSAGES_FILE}"))
    return sales.read()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain customer totals and segments from order changes, including updates and deletes."""
    return _build_view(spark, data_dir, views.CustomerTotals, ORDERS)


def stream_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain items enriched with their order and price from the item, order and product topics."""
    return _build_view(spark, data_dir, views.OrderItems, ITEMS, ORDERS, PRODUCTS)


def cdc_decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order topic into a typed, deduplicated change log."""
    changes = _read_change_log(spark, data_dir, ORDERS).distinct()
    committed_at_expr = f"{epoch.from_millis('committed_ms')} AS committed_at"
    return changes.selectExpr(
        "record_offset",
        "op",
        "lsn",
        committed_at_expr,
        *ORDERS.columns,
        LOADED_AT_COLUMN,
    )


def cdc_route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the configured tables' records partitioned by table and return the topic routing report."""
    records = _read_cdc_records(spark, data_dir)
    monitoring.route_records(records, f"{new_workspace(spark)}/routed")
    return monitoring.routing_report(records)


def cdc_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's snapshot rows, inserts, updates, deletes and tombstones."""
    return monitoring.topic_summary(_read_cdc_records(spark, data_dir))


def cdc_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the replicated topics that cannot be applied."""
    return monitoring.rejected_records(_read_cdc_records(spark, data_dir))


def cdc_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replication lag and out-of-order change counts per replicated table and hour."""
    return monitoring.replication_lag(_read_cdc_records(spark, data_dir))


def cdc_orders_as_of(
    spark: SparkSession, data_dir: str, instant: str = "2025-01-08"
) -> DataFrame:
    """Return a point-in-time snapshot of the order table as of the UTC timestamp ``instant``."""
    orders = past_states.rows_as_of(
        _read_change_log(spark, data_dir, ORDERS), ORDERS.key, instant
    )
    return orders.select(
        "order_id", "customer_id", "ordered_at", "store_id", "order_total", "lsn"
    )


def cdc_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history with LSN and timestamp validity intervals."""
    return past_states.price_history(_read_change_log(spark, data_dir, PRODUCTS))


def cdc_items_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live item with its price at order time and its current price."""
    items, orders = (
        past_states.live_rows(_read_change_log(spark, data_dir, entity), entity.key)
        for entity in (ITEMS, ORDERS)
    )
    return past_states.items_at_sale_price(
        items, orders, _read_change_log(spark, data_dir, PRODUCTS)
    )


def _read_cdc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, f"{data_dir}/{CHANGE_RECORDS_FILE}")


def _stream_cdc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_records(spark, f"{data_dir}/{CHANGE_RECORDS_FILE}")


def _read_change_log(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return decode_change_log(_read_cdc_records(spark, data_dir), TopicTable.of(entity))


def _create_replicator(spark: SparkSession, *entities: Entity) -> Replicator:
    return Replicator(
        spark, new_workspace(spark), [TopicTable.of(entity) for entity in entities]
    )


def _replicate(spark: SparkSession, data_dir: str, *entities: Entity) -> Replicator:
    replicator = _create_replicator(spark, *entities)
    replicator.run(_stream_cdc_records(spark, data_dir))
    return replicator


def _build_replica(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    replica = _replicate(spark, data_dir, entity).read(entity.bronze_table)
    return replica.select(*entity.key, *entity.values, LOADED_AT_COLUMN)


def _build_view(
    spark: SparkSession, data_dir: str, view_class: type, *entities: Entity
) -> DataFrame:
    replicator = _create_replicator(spark, *entities)
    view = view_class(replicator)
    replicator.after_each_batch(view.refresh)
    replicator.run(_stream_cdc_records(spark, data_dir))
    return view.read()


def _ingest_new_orders(spark: SparkSession, data_dir: str) -> InsertOnlySink:
    sink = InsertOnlySink(spark, new_workspace(spark))
    sink.run(stream_records(spark, f"{data_dir}/{ORDER_MESSAGES_FILE}"))
    return sink
