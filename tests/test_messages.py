"""Tests for decoding and encoding JSON records. The corrupt records are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import samples
from tests.support import assert_same_rows, get_final_plan
from tillhouse.entities import CUSTOMERS, SUPPLIES
from tillhouse.functions.sql import literal
from tillhouse.sources.topics import from_kafka
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.decode import decode_change_log, parse_envelopes
from tillhouse.streaming.encode import change_records
from tillhouse.streaming.wire import SHOP_TABLES, TopicTable, WireColumn

NOON = datetime(2024, 2, 29, 12, 0, 0, 123000)

# Wire type -> (valid JSON value, expected decoded value, invalid JSON value).
WIRE_TYPE_CASES = {
    "string": (' \u00e9"\U0001f950', ' \u00e9"\U0001f950', 5),
    "boolean": (False, False, "true"),
    "int8": (-128, -128, 128),
    "int16": (300, 300, 1.5),
    "int32": (70_000, 70_000, 2**31),
    "int64": (2**63 - 1, 2**63 - 1, 2**63),
    "float": (0.5, 0.5, "0.5"),
    "double": (1e300, 1e300, True),
    "bytes": ("AAE=", b"\0\1", "%"),
    "decimal(9,4)": ("-0.0625", Decimal("-0.0625"), 0.0625),
    "Date": (-1, date(1969, 12, 31), "1970-01-01"),
    "Timestamp": (samples.to_epoch_micros(NOON) // 1000, NOON, 2**62),
    "MicroTimestamp": (samples.to_epoch_micros(NOON), NOON, "1"),
    "ZonedTimestamp": ("2024-02-29T12:00:00.123Z", NOON, "2024-02-29T12:00:00"),
}
ALL_TYPES_TABLE = TopicTable(
    "kinds",
    TopicTable.of(CUSTOMERS).topic,
    CUSTOMERS.key,
    tuple(WireColumn(k, k) for k in WIRE_TYPE_CASES),
)


def decode_changes(records_df):
    return decode_change_log(records_df, ALL_TYPES_TABLE).select(
        "customer_id", *(column.name for column in ALL_TYPES_TABLE.columns), "op"
    )


def reference_outcome(value):
    try:
        envelope = json.loads(value)
    except ValueError:
        return "bad_json"

    def get_field(document, name):
        return document.get(name) if isinstance(document, dict) else None

    if get_field(get_field(envelope, "payload"), "op") not in ("r", "c", "u", "d"):
        return "bad_op"
    return (
        "change"
        if type(get_field(get_field(get_field(envelope, "payload"), "source"), "lsn"))
        is int
        else "bad_lsn"
    )


def test_truncated_and_corrupt_record_outcomes_match_strict_parser(spark):
    topic, _, timestamp, key, value = samples.make_cdc_record(
        CUSTOMERS, 0, "c", 12, customer_id="a", customer_name='A"\\'
    )
    positions = range(len(value) + 1)
    mutations = [value[:pos] for pos in positions] + [
        value[:pos] + value[pos + 1 :] for pos in positions
    ]
    mutations += [
        value[:pos] + char + value[pos:]
        for pos in positions
        for char in "{}[],:\"\\' .\t"
    ]
    mutations += [
        f"{value},{value}",
        f"{value}{value}",
        f"[{value}]",
        value.replace('"', "'"),
        "1,2",
    ]
    mutations += [
        value + suffix
        for suffix in ('],"x":[1', '],"found":[{}', '],"ended":true}', ',"ended"', "]}")
    ]
    records_df = samples.records(
        spark, [(topic, n, timestamp, key, text) for n, text in enumerate(mutations)]
    )
    parsed_df = parse_envelopes(records_df, SHOP_TABLES)
    assert_same_rows(
        parsed_df.select("record_value", "outcome"),
        [(text, reference_outcome(text)) for text in mutations],
    )


def test_key_must_be_single_json_value_but_allows_duplicate_fields(spark):
    topic, _, timestamp, key, value = samples.make_cdc_record(
        CUSTOMERS, 0, "c", 1, customer_id="a"
    )
    outcomes = {
        key + suffix: "bad_key" for suffix in (',"ended"', '],"x":[1', "]}", f",{key}")
    }
    outcomes[key.replace("null", '{"type": 1, "type": 2}')] = "change"
    parsed_df = parse_envelopes(
        samples.records(
            spark, [(topic, 0, timestamp, text, value) for text in outcomes]
        ),
        SHOP_TABLES,
    )
    assert_same_rows(parsed_df.select("record_key", "outcome"), outcomes.items())


def test_lsn_must_be_64_bit_json_integer(spark):
    lsns = [0, -1, 2**63 - 1, 2**63, "5", 5.0, 1e22, True, None, [5]]
    records = [
        samples.make_cdc_record(CUSTOMERS, n, "c", lsn, customer_id="a")
        for n, lsn in enumerate(lsns)
    ]
    assert_same_rows(
        decode_change_log(samples.records(spark, records), ALL_TYPES_TABLE).select(
            "lsn"
        ),
        zip(lsns[:3]),
    )


def test_composite_key_fields_must_not_be_null(spark):
    records = [
        samples.make_cdc_record(SUPPLIES, 0, "c", 1, supply_id="cup", product_sku=sku)
        for sku in ("", None)
    ]
    parsed_df = parse_envelopes(samples.records(spark, records), SHOP_TABLES)
    assert_same_rows(
        parsed_df.select("key", "outcome"), [(["cup", ""], "change"), (None, "bad_key")]
    )


def test_values_decode_only_from_matching_json_type(spark):
    valid_values, decoded_values, invalid_values = (
        dict(zip(WIRE_TYPE_CASES, values)) for values in zip(*WIRE_TYPE_CASES.values())
    )
    rows = {"fits": valid_values, "does not fit": invalid_values, "missing": {}}
    records = [
        samples.make_cdc_record(CUSTOMERS, 0, "c", 1, customer_id=name, **row)
        for name, row in rows.items()
    ]
    nulls = [None] * len(WIRE_TYPE_CASES)
    expected = [
        ("fits", *decoded_values.values(), "c"),
        ("does not fit", *nulls, "c"),
        ("missing", *nulls, "c"),
    ]
    decoded_df = decode_changes(samples.records(spark, records))
    assert_same_rows(decoded_df, expected)
    assert [field.dataType for field in decoded_df.schema][:-1] == [
        field.dataType for field in ALL_TYPES_TABLE.fields
    ]


def test_encode_decode_round_trip(spark):
    row = {wire_type: values[0] for wire_type, values in WIRE_TYPE_CASES.items()}
    changes_df = decode_changes(
        samples.records(
            spark,
            [
                samples.make_cdc_record(CUSTOMERS, 0, op, 1, customer_id=op, **row)
                for op in "ud"
            ],
        )
    )
    encoded_df = materialize(
        change_records(changes_df, ALL_TYPES_TABLE, lsn=7, first_offset=100)
    )
    assert_same_rows(decode_changes(encoded_df), changes_df)
    is_tombstone = [
        record.record_value is None
        for record in encoded_df.orderBy("record_offset").collect()
    ]
    assert is_tombstone == [False, False, True]


def test_records_are_parsed_once_and_topic_filter_is_pushed_down(spark):
    records_df = materialize(
        samples.records(
            spark, [samples.make_cdc_record(CUSTOMERS, 0, "c", 1, customer_id="a")]
        )
    )
    plan = get_final_plan(
        decode_change_log(records_df, TopicTable.of(CUSTOMERS)).filter(
            "lsn > 0 AND customer_name IS NULL"
        )
    )
    assert plan.count("from_json(") == len(
        ["key", "value", "after", "value again, only if it has no operation"]
    )
    assert "EqualTo(topic," in plan


def test_sql_literal_preserves_special_characters(spark):
    text = "it's \\n \\u0041 ${spark.master} \U0001f950\n"
    assert spark.range(1).selectExpr(literal(text)).first() == (text,)


def test_kafka_offsets_map_to_unique_ordered_record_offsets(spark):
    messages_df = spark.sql("""
        SELECT 'orders' AS topic, partition, bigint(offset) AS offset, timestamp_micros(5) AS timestamp,
            binary('k') AS key, binary(NULL) AS value
        FROM VALUES (0, 0), (1, 0), (0, 1) AS messages (partition, offset)""")
    records = from_kafka(messages_df).collect()
    assert (
        records[0].record_offset < records[1].record_offset < records[2].record_offset
    )
    assert records[0][2:] == (datetime(1970, 1, 1, microsecond=5), "k", None)


@pytest.mark.parametrize(
    "fault", [{"key": []}, {"name": "../up"}, {"columns": {"price": "money"}}]
)
def test_invalid_table_config_is_rejected(fault):
    with pytest.raises(ValueError):
        TopicTable.from_config(
            {"name": "prices", "topic": "shop.prices", "key": ["sku"], **fault}
        )
