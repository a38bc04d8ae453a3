"""The two consumers of the plain topic of new orders."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.support import Stopped, assert_matches_sql, assert_same_rows, stop
from tillhouse.sources import topics
from tillhouse.sources.topics import stream_records
from tillhouse.streaming import insert_only
from tillhouse.streaming.decode import plain_rows
from tillhouse.streaming.insert_only import InsertOnlySink
from tillhouse.streaming.views import HourlyStoreSales

MESSAGES = samples.EdgeCaseGenerator(seed=3).order_messages(150)


def test_repeated_batches_neither_double_nor_change_stored_orders(spark, tmp_path):
    for batch in (MESSAGES[:60], MESSAGES[:60], MESSAGES[40:]):
        sink = InsertOnlySink(spark, str(tmp_path / "sink"))
        sink.apply(samples.records(spark, [("orders", *message) for message in batch]))
    data_dir = samples.write_tables(tmp_path / "all", {"order_messages": MESSAGES})
    assert_matches_sql(sink.read(), data_dir, "orders_insert_only_sink")
    assert_matches_sql(sink.refused(), data_dir, "orders_refused_messages")


def test_a_shuffled_backlog_that_stops_midway_resumes_to_the_result_of_one_batch(
    spark, tmp_path, monkeypatch
):
    for age, batch in enumerate([MESSAGES[:50], MESSAGES[50:100], MESSAGES[100:]]):
        samples.write_table(
            path := tmp_path / "inbox" / f"{age}.parquet", "order_messages", batch
        )
        os.utime(path, (0, time.time() - age * 60))
    batch_sizes = []

    def decode(messages, table):
        batch_sizes.append(messages.count())
        return stop() if len(batch_sizes) == 2 else plain_rows(messages, table)

    monkeypatch.setattr(topics, "_BATCH_BYTES_PER_PARTITION", 1)
    monkeypatch.setattr(insert_only, "plain_rows", decode)
    stream = stream_records(spark, str(tmp_path / "inbox"))
    with pytest.raises(StreamingQueryException, match=Stopped.__name__):
        InsertOnlySink(spark, str(tmp_path / "sink")).run(stream)
    sink = InsertOnlySink(spark, str(tmp_path / "sink"))
    sink.run(stream)
    assert batch_sizes == [50] * 4
    data_dir = samples.write_tables(tmp_path / "all", {"order_messages": MESSAGES})
    assert_matches_sql(sink.read(), data_dir, "orders_insert_only_sink")
    assert_matches_sql(sink.refused(), data_dir, "orders_refused_messages")


def test_an_earlier_message_that_comes_after_its_order_was_stored_is_reported_as_such(
    spark, tmp_path
):
    sink = InsertOnlySink(spark, str(tmp_path))
    for offsets in ([9], [3, 12]):
        sink.apply(
            samples.records(
                spark, [samples.make_order_message(offset, "one") for offset in offsets]
            )
        )
    assert_same_rows(sink.read().select("record_offset"), [[9]])
    assert_same_rows(
        sink.refused(), [(3, "one", "out_of_order"), (12, "one", "duplicate_key")]
    )


def test_hourly_sales_count_each_first_message_even_if_it_is_read_last(spark, tmp_path):
    for run in ([MESSAGES[100:]], [MESSAGES[50:110], MESSAGES[:50]]):
        for batch in run:
            samples.write_table(
                tmp_path / "inbox" / f"{batch[0][0]}.parquet", "order_messages", batch
            )
        sales = HourlyStoreSales(spark, str(tmp_path / "sales"))
        sales.run(
            stream_records(spark, str(tmp_path / "inbox"), {"maxFilesPerTrigger": "1"})
        )
    data_dir = samples.write_tables(tmp_path / "all", {"order_messages": MESSAGES})
    assert_matches_sql(sales.read(), data_dir, "stream_hourly_store_sales")


def test_a_file_that_is_moved_in_with_an_old_date_is_still_read(spark, tmp_path):
    for offset, age_days in enumerate([0, 400]):
        path = tmp_path / "inbox" / f"{offset}.parquet"
        samples.write_table(
            path,
            "order_messages",
            [samples.make_order_message(offset, f"order {offset}")[1:]],
        )
        os.utime(path, (0, time.time() - age_days * 86_400))
        sink = InsertOnlySink(spark, str(tmp_path / "sink"))
        sink.run(stream_records(spark, str(tmp_path / "inbox")))
    assert sink.read().count() == 2
