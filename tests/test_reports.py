"""Test report and history queries against hand-computed results for a small synthetic shop dataset."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests import samples
from tests.samples import make_cdc_record, to_epoch_micros
from tests.support import assert_same_rows, collect_job_metrics
from tillhouse.catalog import QUERIES
from tillhouse.entities import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from tillhouse.session import run_in_parallel
from tillhouse.streaming import queries as streaming

# Three Mondays and a Sunday. February has no orders.
JAN_1 = datetime(2024, 1, 1)
JAN_8 = datetime(2024, 1, 8)
MAR_4 = datetime(2024, 3, 4)
APR_7 = datetime(2024, 4, 7)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
SECONDS_PER_DAY = 86_400.0

INPUT_TABLES = {
    "raw_stores": [
        ("north", "North", JAN_1, Decimal("0.0625")),
        ("idle", "Idle", None, None),
        ("new", None, APR_7, 0),
    ],
    "raw_products": [
        ("tea", "Tea", "drink", 3, "hot"),
        ("cola", "Cola", "drink", 9, None),
        ("plain", "Plain", None, 1, None),
        ("named", "Named", "unknown", 2, None),
        ("free", "Free", "food", None, None),
    ],
    "raw_orders": [
        ("a1", "ada", JAN_1, "north", 6, Decimal("0.38"), 3000),
        ("a2", "ada", JAN_1, "north", 9, Decimal("0.56"), None),
        ("a3", "ada", MAR_4, "north", None, None, 2000),
        ("a4", "ada", None, "north", -2, Decimal("-0.12"), -1),
        ("b1", "bo", JAN_8, "north", 1, None, 10),
        ("s1", "stranger", APR_7, None, 3, 1, 4),
        ("c1", "cy", APR_7, "gone", None, None, None),
    ],
    "raw_items": [
        ("1", "a1", "tea"),
        ("2", "a1", "tea"),
        ("3", "a2", "cola"),
        ("4", "a3", "tea"),
        ("5", "b1", "plain"),
        ("6", "b1", "named"),
        ("7", "s1", "tea"),
        ("8", "c1", "free"),
        ("9", "a3", "unlisted"),
        ("10", "lost", "plain"),
    ],
    "raw_supplies": [
        ("cup", "Cup", 1, False, "tea", None),
        ("leaf", "Leaf", Decimal("1.50"), True, "tea", None),
        ("cup", "Cup", None, True, "cola", None),
        ("cup", "Cup", 2, None, "unlisted", None),
    ],
}
CUSTOMER_LINES = [
    ("ada", "Ada", 1, 1),
    ("bo", None, 1, 2),
    ("cy", "Cy", 1, 3),
    ("ada", "overruled", 2, 1),
    ("ada", "ADA", 2, 2),
    ("bo", None, 2, 3),
    (None, "keyless", 2, 4),
    ("ada", "Ada", 4, 1),
    ("cy", "Cy", 4, 2),
]


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def make_price_change(offset, op, lsn, commit_day, price=None):
    return make_cdc_record(
        PRODUCTS, offset, op, lsn, at=day(commit_day), product_sku="tea", price=price
    )


def order(offset, op, lsn, committed_at, order_id, order_day=None, total=None):
    row = {
        "order_id": order_id,
        "ordered_at": order_day and to_epoch_micros(day(order_day)),
        "order_total": total,
    }
    return make_cdc_record(ORDERS, offset, op, lsn, at=committed_at, **row)


CDC_RECORDS = [
    make_price_change(1, "r", 10, 2, "3"),
    make_price_change(2, "u", 20, 3, "3.00"),
    make_price_change(3, "u", 30, 4, "9"),
    make_price_change(4, "u", 30, 4, "4"),
    make_price_change(5, "c", 50, 9, "4"),
    make_price_change(6, "d", 40, 6),
    make_price_change(7, "u", 60, 10, "NAN"),
    make_price_change(8, "u", 70, 11, None),
    make_price_change(9, "u", 80, 12, "5"),
    order(1, "c", 1, day(1), "early", 1, "1"),
    order(2, "u", 9, day(8) + timedelta(milliseconds=1), "early", 1, "3"),
    order(3, "u", 8, day(8), "early", 1, "2"),
    order(4, "c", 2, day(4), "at change", 4, "NAN"),
    order(5, "c", 10, day(9), "in gap", 7),
    order(6, "c", 3, day(5), "cancelled", 5),
    order(7, "d", 11, day(10), "cancelled"),
    order(8, "d", 5, day(6), "void"),
    order(9, "c", 4, day(5), "void", 5),
    *(
        make_cdc_record(
            ITEMS,
            offset,
            "c",
            offset,
            item_id=order_id,
            order_id=order_id,
            product_sku="tea",
        )
        for offset, order_id in enumerate(["early", "at change", "in gap", "cancelled"])
    ),
]

EXPECTED = {
    "daily_store_sales": [
        ("north", JAN_1.date(), "North", 2, 1, 3000, Decimal("0.94"), 3000),
        ("north", JAN_8.date(), "North", 1, 1, 10, 0, 3010),
        ("north", MAR_4.date(), "North", 1, 1, 2000, 0, 5010),
        (None, APR_7.date(), None, 1, 1, 4, 1, 4),
        ("gone", APR_7.date(), None, 1, 1, 0, 0, 0),
    ],
    "weekday_sales": [
        (2024, 1, 1, "Monday   ", 3, 4, 5010, 1670.0),
        (2024, 2, 7, "Sunday   ", 1, 2, 4, 4.0),
    ],
    "top_products_per_store": [
        ("north", "tea", "North", "Tea", 3, 9, 1),
        ("north", "cola", "North", "Cola", 1, 9, 1),
        ("north", "named", "North", "Named", 1, 2, 2),
        ("north", "plain", "North", "Plain", 1, 1, 3),
    ],
    "order_amount_audit": [
        ("a1", 6, Decimal("0.38"), False, False, True),
        ("a4", 0, Decimal("-0.13"), True, True, True),
        ("b1", 3, Decimal("0.06"), True, None, None),
    ],
    "customer_cohort_retention": [
        (JANUARY, 0, 2, 2, 1.0, 3010),
        (JANUARY, 2, 2, 1, 0.5, 2000),
        (APRIL, 0, 1, 1, 1.0, 0),
    ],
    "customer_reorder_gaps": [
        ("ada", 2, 31.5 * SECONDS_PER_DAY, 31.5 * SECONDS_PER_DAY, 63 * SECONDS_PER_DAY)
    ],
    "high_value_crossing": [("ada", "a3", MAR_4, 3, 5000, False)],
    "segment_product_mix": [
        ("active", "drink", 1, 4, 18, 18 / 21),
        ("active", "unknown", 1, 2, 3, 3 / 21),
        ("no_orders", "food", 1, 1, 0, None),
    ],
    "monthly_type_revenue": [
        (JANUARY, "drink", 3, 15, 15 / 18, None),
        (JANUARY, "unknown", 2, 3, 3 / 18, None),
        (MARCH, "drink", 1, 3, 1.0, None),
        (APRIL, "drink", 1, 3, 1.0, 3),
        (APRIL, "food", 1, 0, 0.0, None),
    ],
    "supply_usage_by_month": [
        ("cup", JANUARY, 3, 2, 2, 1),
        ("leaf", JANUARY, 2, 1, 3, 2),
        ("cup", MARCH, 2, 2, 3, 0),
        ("leaf", MARCH, 1, 1, 1.5, 1),
        ("cup", APRIL, 1, 1, 1, 0),
        ("leaf", APRIL, 1, 1, 1.5, 1),
    ],
    "product_margin": [
        ("cola", 9, 0, 0, 9, 1, 9, 1),
        ("tea", 3, 2.5, 1.5, 0.5, 4, 2, 2),
        ("plain", 1, 0, 0, 1, 2, 2, 2),
        ("named", 2, 0, 0, 2, 1, 2, 2),
        ("free", None, 0, 0, None, 1, None, None),
    ],
    "silver_products": [
        ("tea", "Tea", "drink", 3, "hot", 4, 12, 2, 2.5, 6.0, 1),
        ("cola", "Cola", "drink", 9, None, 1, 9, 1, 0, 6.0, 2),
        ("plain", "Plain", None, 1, None, 2, 2, 0, 0, 1.0, 1),
        ("named", "Named", "unknown", 2, None, 1, 2, 0, 0, 2.0, 1),
        ("free", "Free", "food", None, None, 1, 0, 0, 0, None, 1),
    ],
    "dim_products": [
        ("tea", "Tea", md5("drink"), 3, "hot", 4, 12, 2, 2.5, 1),
        ("cola", "Cola", md5("drink"), 9, None, 1, 9, 1, 0, 2),
        ("plain", "Plain", md5("unknown"), 1, None, 2, 2, 0, 0, 1),
        ("named", "Named", md5("unknown"), 2, None, 1, 2, 0, 0, 1),
        ("free", "Free", md5("food"), None, None, 1, 0, 0, 0, 1),
    ],
    "silver_stores": [
        ("north", "North", JAN_1, 0.0625, 5, 5009, 1252.25, JAN_1, MAR_4, 1),
        ("idle", "Idle", None, None, 0, 0, 0.0, None, None, 2),
        ("new", None, APR_7, 0, 0, 0, 0.0, None, None, 2),
    ],
    "dim_stores": [
        (
            "north",
            "North",
            JAN_1.date(),
            20240101,
            0.0625,
            5,
            5009,
            1252.25,
            JAN_1,
            MAR_4,
            1,
        ),
        ("idle", "Idle", None, None, None, 0, 0, 0.0, None, None, 2),
        ("new", None, APR_7.date(), 20240407, 0, 0, 0, 0.0, None, None, 2),
    ],
    "customer_history": [
        ("ada", 1, 2, "Ada", False),
        ("ada", 2, 4, "ADA", False),
        ("ada", 4, None, "Ada", True),
        ("bo", 1, None, None, True),
        ("cy", 1, None, "Cy", True),
    ],
    "cdc_price_history": [
        ("tea", 10, 30, day(2), day(4), 3),
        ("tea", 30, 40, day(4), day(6), 4),
        ("tea", 50, 60, day(9), day(10), 4),
        ("tea", 60, 80, day(10), day(12), None),
        ("tea", 80, None, day(12), None, 5),
    ],
    "cdc_items_at_sale_price": [
        ("early", "tea", day(1), None, 5),
        ("at change", "tea", day(4), 4, 5),
        ("in gap", "tea", day(7), None, 5),
        ("cancelled", "tea", None, None, 5),
    ],
    "cdc_orders_as_of": [
        ("early", None, day(1), None, 2, 8),
        ("at change", None, day(4), None, None, 2),
        ("cancelled", None, day(5), None, None, 3),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = {
        name: [(*row, 1, line_no) for line_no, row in enumerate(rows)]
        for name, rows in INPUT_TABLES.items()
    }
    tables |= {
        "raw_customers": CUSTOMER_LINES,
        "change_records": CDC_RECORDS + CDC_RECORDS[:3],
    }
    data_dir = samples.write_tables(tmp_path_factory.mktemp("shop"), tables)
    return dict(
        zip(
            EXPECTED,
            run_in_parallel(
                spark, lambda name: QUERIES[name](spark, data_dir).collect(), EXPECTED
            ),
        )
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name])


def test_top_products_keeps_ties_at_rank_five_and_excludes_rank_six(spark, tmp_path):
    prices = dict(zip("abcdefg", [9, 8, 7, 6, 5, 5, 4]))
    tables = {
        "raw_stores": [("north", "North", None, None, 1, 1)],
        "raw_orders": [("one", None, None, "north", None, None, None, 1, 1)],
        "raw_products": [
            (sku, None, None, price, None, 1, ord(sku)) for sku, price in prices.items()
        ],
        "raw_items": [(sku, "one", sku, 1, ord(sku)) for sku in prices],
    }
    top_products_df = QUERIES["top_products_per_store"](
        spark, samples.write_tables(tmp_path, tables)
    )
    assert_same_rows(
        top_products_df.select("product_sku", "revenue_rank"),
        zip("abcdef", [1, 2, 3, 4, 5, 5]),
    )


def test_lag_is_floored_and_only_strictly_older_changes_are_stale(spark, tmp_path):
    def make_delayed_record(offset, lsn, delay_ms, customer_id="a"):
        topic, _, commit_ts, key, value = make_cdc_record(
            CUSTOMERS, offset, "u", lsn, at=day(2), customer_id=customer_id
        )
        return topic, offset, commit_ts + timedelta(milliseconds=delay_ms), key, value

    records = [
        make_delayed_record(1, 5, -0.5),
        make_delayed_record(2, 5, 10.9),
        make_delayed_record(3, 1, 31, "b"),
        *[make_delayed_record(4, 4, 3_600_000)] * 2,
    ]
    lag_df = streaming.cdc_replication_lag(
        spark, samples.write_tables(tmp_path, {"change_records": records})
    )
    expected_by_hour = {
        -1: (1, -1.0, -1, 0),
        0: (2, 20.5, 31, 0),
        1: (1, 3_600_000.0, 3_600_000, 1),
    }
    expected = [
        ("bronze_customers", day(2) + timedelta(hours=hour), *row)
        for hour, row in expected_by_hour.items()
    ]
    assert_same_rows(lag_df, expected)


def test_routing_preserves_records_and_excludes_unlisted_topics(
    spark, tmp_path, monkeypatch
):
    unlisted_record = f"{CDC_RECORDS[0][0]}_old", *CDC_RECORDS[0][1:]
    monkeypatch.setattr(
        streaming, "new_workspace", lambda _: str(tmp_path / "workspace")
    )
    streaming.cdc_route_topics(
        spark,
        samples.write_tables(
            tmp_path, {"change_records": [*CDC_RECORDS, unlisted_record]}
        ),
    )
    routed_df = spark.read.parquet(str(tmp_path / "workspace" / "routed"))
    assert_same_rows(
        routed_df, [(*record, record[0].rpartition(".")[2]) for record in CDC_RECORDS]
    )


def test_items_are_scanned_once_with_skewed_order_key(large_spark, odd_dir):
    plans = collect_job_metrics(
        large_spark, lambda: QUERIES["silver_items"](large_spark, odd_dir)
    ).plans
    assert "_slice" in plans and plans.count("raw_items.parquet") == 1
