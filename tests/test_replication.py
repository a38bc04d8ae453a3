"""Replicas, and what follows them, end up right however the changes are batched, repeated or interrupted."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.samples import make_cdc_record
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    stop,
    collect_job_metrics,
)
from tillhouse.entities import CUSTOMERS, ITEMS, LOADED_AT_COLUMN, ORDERS, PRODUCTS
from tillhouse.functions.rows import create_literal_df
from tillhouse.plans.bronze import BronzeTable
from tillhouse.sources.topics import read_records, stream_records
from tillhouse.streaming import evolution, views
from tillhouse.streaming.decode import parse_envelopes
from tillhouse.streaming.publisher import ChangePublisher, validate_primary_key
from tillhouse.streaming.replicator import Replicator
from tillhouse.streaming.routing import Source, apply_routes
from tillhouse.streaming.sinks import IsolatedSinks
from tillhouse.streaming.wire import TopicTable

RAW_CUSTOMER_SCHEMA = "id string, name string, load_no int, line_no bigint"


def make_replicator(spark, root, *entities):
    return Replicator(
        spark, str(root / "copy"), [TopicTable.of(entity) for entity in entities]
    )


def apply(replicator, *records):
    replicator.apply(samples.records(replicator.spark, records))


def make_customer_change(offset, op, lsn, name=None, **others):
    return make_cdc_record(
        CUSTOMERS,
        offset,
        op,
        lsn,
        **{"customer_id": "a", "customer_name": name, **others},
    )


def order(lsn, op, order_id, customer_id=None, day=1, total=None):
    ordered_at = samples.to_epoch_micros(datetime(2025, 1, day))
    row = {
        "order_id": order_id,
        "customer_id": customer_id,
        "ordered_at": ordered_at,
        "order_total": total,
    }
    return make_cdc_record(ORDERS, lsn, op, lsn, **row)


def test_only_a_newer_change_overwrites_or_revives_a_row(spark, tmp_path):
    replicator = make_replicator(spark, tmp_path, CUSTOMERS)
    steps = [
        (make_customer_change(0, "u", 5, "without insert"), ["without insert"]),
        (
            make_customer_change(1, "u", 5, "same position, later offset"),
            ["same position, later offset"],
        ),
        (make_customer_change(2, "d", 7), []),
        (make_customer_change(3, "u", 6, "late"), []),
        (make_customer_change(4, "c", 8, "again"), ["again"]),
    ]
    for record, names in steps:
        apply(replicator, record)
        assert [
            row.customer_name for row in replicator.read("bronze_customers").collect()
        ] == names


def test_replicas_and_views_are_right_after_every_shuffled_batch(spark, tmp_path):
    shop = samples.EdgeCaseGenerator(seed=11)
    entities = (ITEMS, ORDERS, PRODUCTS)
    records = [record for entity in entities for record in shop.changes(entity, 150)]
    Random(5).shuffle(records)
    replicator = make_replicator(spark, tmp_path, *entities)
    followers = {
        "stream_customer_totals": views.CustomerTotals(replicator),
        "stream_order_items": views.OrderItems(replicator),
    }
    for view in followers.values():
        replicator.after_each_batch(view.refresh)
    for start, end in [(0, 100), (80, 220), (220, 330), (300, 450)]:
        apply(replicator, *records[start:end])
        so_far = samples.write_tables(
            tmp_path / f"first {end}", {"change_records": records[:end]}
        )
        for name, view in followers.items():
            assert_matches_sql(view.read(), so_far, name)
    for entity in entities:
        rows = replicator.read(entity.bronze_table).select(
            *entity.columns, LOADED_AT_COLUMN
        )
        assert_matches_sql(rows, so_far, f"cdc_replica_{entity.name}")


def test_totals_take_back_moved_and_deleted_orders(spark, tmp_path):
    replicator = make_replicator(spark, tmp_path, ORDERS)
    totals = views.CustomerTotals(replicator)
    replicator.after_each_batch(totals.refresh)
    adas = order(1, "c", "early", "ada", 1, "10"), order(
        2, "c", "big", "ada", 9, "5000"
    )
    apply(replicator, *adas, order(3, "c", "only", "bo"))
    apply(replicator, order(4, "u", "big", "cy", 9, "5000"), order(5, "d", "only"))
    expected = [
        ("ada", 1, 10, datetime(2025, 1, 1), "active"),
        ("cy", 1, 5000, datetime(2025, 1, 9), "high_value"),
    ]
    assert_same_rows(totals.read(), expected)


def test_a_view_that_missed_compacted_changes_starts_afresh(spark, tmp_path):
    replicator = make_replicator(spark, tmp_path, ORDERS)
    totals = views.CustomerTotals(replicator)
    apply(replicator, order(1, "c", "one", "ada"))
    totals.refresh()
    apply(replicator, order(2, "u", "one", "bo"))
    replicator.compact()
    totals.refresh()
    assert_same_rows(totals.read().select("customer_id", "total_orders"), [("bo", 1)])


def test_a_stream_that_fails_mid_batch_resumes_without_doubling(spark, tmp_path):
    def run(*records, failing=False):
        if records:
            samples.write_table(
                tmp_path / "inbox" / f"{records[0][1]}.parquet",
                "change_records",
                records,
            )
        replicator = make_replicator(spark, tmp_path, ORDERS)
        totals = views.CustomerTotals(replicator)
        journalled = replicator.journal.last_write
        replicator.after_each_batch(totals.refresh)
        replicator.after_each_batch(
            lambda: (
                stop()
                if failing and replicator.journal.last_write > journalled
                else None
            )
        )
        replicator.run(stream_records(spark, str(tmp_path / "inbox")))
        return replicator, totals

    run(order(1, "r", "one", "ada", total="1"))
    with pytest.raises(StreamingQueryException, match=Stopped.__name__):
        run(order(2, "c", "two", "ada", total="2"), failing=True)
    replicator, totals = run()
    assert_same_rows(
        totals.read().select("total_orders", "total_purchase_amount"), [(2, 3)]
    )
    assert_same_rows(
        replicator.status().select("changes", "live_rows", "max_lsn"), [(2, 2, 2)]
    )
    assert Counter(row.op for row in replicator.journal.read().collect()) == {
        "r": 1,
        "c": 2,
    }


def test_the_status_counts_repeated_records_once_without_shuffling_them(
    spark, tmp_path
):
    replicator = make_replicator(spark, tmp_path, CUSTOMERS)
    record = samples.records(spark, [make_customer_change(0, "c", 7)]).drop(
        "record_offset"
    )
    resent = record.selectExpr("*", "explode(sequence(-64L, 6335L)) AS record_offset")
    replicator.apply(resent)
    replicator.apply(resent.filter("record_offset % 3 = 0"))
    assert_same_rows(replicator.status(), [("bronze_customers", 6400, 0, 0, 1, 0, 7)])
    assert collect_job_metrics(spark, replicator.status().collect).shuffled_rows < 400


def test_new_columns_get_their_declared_type_and_keep_it(spark, tmp_path):
    declared = [
        {"field": "visits", "type": "int32"},
        {"field": "Seen", "type": "int64", "name": "x.y.MicroTimestamp"},
    ]
    apply(
        make_replicator(spark, tmp_path, CUSTOMERS),
        make_customer_change(0, "r", 1, customer_id="old"),
    )
    widening = make_customer_change(
        1, "c", 2, declared=declared, visits=3, Seen=0, seen={"a": 1}
    )
    apply(make_replicator(spark, tmp_path, CUSTOMERS), widening)
    replicator = make_replicator(spark, tmp_path, CUSTOMERS)
    retyped = [{"field": "visits", "type": "string"}]
    apply(
        replicator,
        make_customer_change(
            2, "c", 3, customer_id="retyped", declared=retyped, visits="x"
        ),
    )
    rows = replicator.read("bronze_customers").drop("customer_name", LOADED_AT_COLUMN)
    assert [kind for _, kind in rows.dtypes] == [
        "string",
        "timestamp_ntz",
        "string",
        "int",
    ]
    expected = [
        ("old", None, None, None),
        ("a", samples.EPOCH, '{"a":1}', 3),
        ("retyped", None, None, None),
    ]
    assert_same_rows(rows, expected)


def test_a_record_with_thousands_of_fields_loses_none_and_stops_nothing(
    spark, tmp_path
):
    wide = {f"field_{number}": number for number in range(2000)}
    first = (
        make_customer_change(0, "c", 1, **wide),
        make_customer_change(1, "c", 2, "Bo", customer_id="b"),
        order(3, "c", "one"),
    )
    apply(make_replicator(spark, tmp_path, CUSTOMERS, ORDERS), *first)
    replicator = make_replicator(spark, tmp_path, CUSTOMERS, ORDERS)
    apply(replicator, make_customer_change(2, "c", 4, "Cy", customer_id="c", late=[1]))
    a, b, c = (
        row.asDict() for row in sorted(replicator.read("bronze_customers").collect())
    )
    in_columns = {name: int(value) for name, value in a.items() if name in wide}
    assert (
        in_columns | json.loads(a[evolution.OTHER_FIELDS_COLUMN]) == wide
        and len(a) == evolution.MAX_COLUMNS + 1
    )
    assert (b["customer_name"], b[evolution.OTHER_FIELDS_COLUMN]) == ("Bo", None)
    assert (c["customer_name"], c[evolution.OTHER_FIELDS_COLUMN]) == (
        "Cy",
        '{"late":[1]}',
    )
    assert replicator.read("bronze_orders").count() == 1
    assert {
        row.column_name
        for row in replicator.column_report().filter("filled_rows = 1").collect()
    } >= {*wide, "late"}


def test_a_failed_sink_reports_its_error_and_catches_up_alone(spark, tmp_path):
    samples.write_table(
        tmp_path / "records.parquet",
        "change_records",
        [make_customer_change(0, "c", 1), order(1, "c", "one")],
    )
    stream = stream_records(spark, str(tmp_path / "records.parquet"))
    tables = [TopicTable.of(CUSTOMERS), TopicTable.of(ORDERS)]
    sinks = IsolatedSinks(spark, str(tmp_path / "sinks"), tables)
    broken = stream.filter("assert_true(record_offset < 0, 'disk full') IS NULL")
    assert sinks.run(
        lambda table: broken if table.name == "bronze_customers" else stream
    ) == ["bronze_customers"]
    outcome = "table_name", "state", "live_rows", "contains(error, 'disk full')"
    orders = "bronze_orders", "ok", 1, None
    sinks = IsolatedSinks(spark, str(tmp_path / "sinks"), tables)
    assert_same_rows(
        sinks.status().selectExpr(*outcome),
        [("bronze_customers", "failed", 0, True), orders],
    )
    assert (
        sinks.run(
            lambda table: stream if table.name == "bronze_customers" else stop(),
            ["bronze_customers"],
        )
        == []
    )
    assert_same_rows(
        sinks.status().selectExpr(*outcome),
        [("bronze_customers", "ok", 1, None), orders],
    )


def test_a_small_refresh_reads_less_than_computing_the_view_afresh(
    spark, data_root, tmp_path
):
    replicator = make_replicator(spark, tmp_path, ITEMS, ORDERS, PRODUCTS)
    replicator.apply(read_records(spark, f"{data_root}/sf0.1/change_records.parquet"))
    view = views.OrderItems(replicator)
    afresh = collect_job_metrics(spark, view.refresh)
    sold = (
        view.read()
        .filter("items_in_order = 2 AND item_price > 0")
        .orderBy("product_sku", ascending=False)
        .first()
    )
    joining = make_cdc_record(
        ITEMS,
        2**40,
        "c",
        2**62,
        item_id="new",
        order_id=sold.order_id,
        product_sku=sold.product_sku,
    )
    apply(
        replicator,
        joining,
        make_cdc_record(
            PRODUCTS, 2**40, "u", 2**62, product_sku=sold.product_sku, price="0.01"
        ),
    )
    assert collect_job_metrics(spark, view.refresh).read_rows <= afresh.read_rows
    changed = (
        view.read()
        .filter(f"item_id IN ('new', '{sold.item_id}')")
        .select("items_in_order", "item_price")
    )
    assert_same_rows(changed, [(3, Decimal("0.01"))] * 2)


def test_published_topics_follow_the_source_and_no_old_record_is_read(spark, tmp_path):
    source = Source(
        "cafe.eu", ("till.bronze_customers",), r"cafe\.(\w+)\.till\.(.+)", "$1.$2"
    )
    bronze = BronzeTable(spark, str(tmp_path / "bronze"), CUSTOMERS)
    publisher = ChangePublisher(bronze, str(tmp_path / "topics"), source)
    lines = create_literal_df(
        spark, [("dropped", "Ada", 1, 1), ("new", "Bo", 2, 1)], RAW_CUSTOMER_SCHEMA
    )
    bronze.merge_load(lines, 1)
    publisher.publish()
    (old_records,) = publisher.topic.version.parts
    bronze.full_refresh(lines)
    assert old_records.name not in collect_job_metrics(spark, publisher.publish).plans
    assert publisher.table.topic == "cafe.eu.till.bronze_customers"
    replicator = Replicator(
        spark, str(tmp_path / "copy"), [route.target for route in source.routes()]
    )
    unlisted = samples.records(
        spark, [("eu.bronze_customers", *make_customer_change(0, "c", 9)[1:])]
    )
    replicator.apply(
        apply_routes(publisher.topic.read().union(unlisted), source.routes())
    )
    assert_same_rows(
        replicator.read("eu.bronze_customers").select("customer_id"), [["new"]]
    )


def test_published_changes_keep_a_copy_equal_through_merges_and_a_refresh(
    spark, tmp_path
):
    lines = [
        ("kept", "Ada", 1, 1),
        ("dropped", "Bo", 1, 2),
        ("kept", "Ada", 2, 1),
        ("new", None, 2, 2),
    ]
    lines = create_literal_df(spark, lines, RAW_CUSTOMER_SCHEMA)
    bronze = BronzeTable(spark, str(tmp_path / "bronze"), CUSTOMERS)
    replicator = make_replicator(spark, tmp_path, CUSTOMERS)
    steps = [
        (lambda: bronze.merge_load(lines, 1), [("kept", "r"), ("dropped", "r")]),
        (lambda: bronze.merge_load(lines, 2), [("kept", "u"), ("new", "c")]),
        (lambda: bronze.compact(fully=True), []),
        (
            lambda: bronze.full_refresh(lines),
            [("kept", "r"), ("new", "r"), ("dropped", "d"), ("dropped", None)],
        ),
    ]
    for step, events in steps:
        step()
        publisher = ChangePublisher(bronze, str(tmp_path / "topics"))
        records = publisher.publish()
        assert_same_rows(
            parse_envelopes(records, replicator.tables).selectExpr("key[0]", "op"),
            events,
        )
        replicator.apply(records)
        assert_same_rows(
            replicator.read("bronze_customers"),
            bronze.read().select(*CUSTOMERS.columns, LOADED_AT_COLUMN),
        )
    assert publisher.topic.read().select("record_offset").distinct().count() == 8


def test_a_merge_that_was_compacted_first_publishes_only_its_own_rows(spark, tmp_path):
    lines = create_literal_df(
        spark, [("old", "Ada", 1, 1), ("new", "Bo", 2, 1)], RAW_CUSTOMER_SCHEMA
    )
    bronze = BronzeTable(spark, str(tmp_path / "bronze"), CUSTOMERS)
    publisher = ChangePublisher(bronze, str(tmp_path / "topics"))
    for load_no, customer_id in [(1, "old"), (2, "new")]:
        bronze.merge_load(lines, load_no)
        bronze.compact(fully=True)
        assert_same_rows(
            parse_envelopes(publisher.publish(), [publisher.table]).select("key"),
            [[[customer_id]]],
        )


@pytest.mark.parametrize("rows", [[("a", "x"), ("a", "x")], [("a", None)]])
def test_rows_without_a_primary_key_are_not_published(spark, rows):
    with pytest.raises(ValueError, match="null or repeated"):
        validate_primary_key(
            create_literal_df(spark, rows, "id string, sku string"), ["id", "sku"]
        )
