"""Tests that operations avoid a full shuffle when only a few rows are duplicated or changed."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, create_session, collect_job_metrics
from tillhouse.entities import ITEMS
from tillhouse.operators import key_filter
from tillhouse.operators.newest import get_latest_with_prefilter, get_latest_per_key
from tillhouse.operators.skew import MIN_TASK_ROWS_SETTING
from tillhouse.plans.bronze import BronzeTable
from tillhouse.quality.star_schema import ModelColumn, run_tests
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.publisher import validate_primary_key

NUM_ROWS = 20_000
ID_BYTES = 128 * NUM_ROWS


@pytest.fixture(scope="module")
def session(spark):
    return create_session(
        spark, {MIN_TASK_ROWS_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture(scope="module")
def lines(session):
    """Return raw items whose IDs total ``ID_BYTES`` when shuffled."""
    columns = (
        "sha2(string(id), 512) AS id",
        "'old' AS order_id",
        "'tea' AS sku",
        "1 AS load_no",
        "id AS line_no",
    )
    return materialize(session.range(NUM_ROWS, numPartitions=2).selectExpr(*columns))


def make_correction_load(raw_df):
    """Build a second load that moves 50 items to another order and inserts 50 new items."""
    id_expr = "IF(line_no < 50, id, id || '+') AS id"
    return raw_df.filter("line_no < 100").selectExpr(
        id_expr, "'new' AS order_id", "sku", "2 AS load_no", "line_no"
    )


@pytest.mark.parametrize("words", [1, 1 << 19], ids=["full filter", "roomy filter"])
def test_prefilter_does_not_change_latest_row_per_key(session, monkeypatch, words):
    monkeypatch.setattr(key_filter, "_WORDS", words)
    df = materialize(
        session.range(3000).selectExpr(
            "nullif(id % 2500, 7) AS a", "nullif(id % 2, 0) AS b", "id"
        )
    )
    assert_same_rows(
        get_latest_with_prefilter(df, ["a", "b"], ["id"]),
        get_latest_per_key(df, ["a", "b"], ["id"]),
    )


@pytest.mark.parametrize("key", ["id", "string(NULL)"])
def test_primary_key_validation_detects_single_invalid_key(lines, key):
    with pytest.raises(ValueError, match="null or repeated"):
        validate_primary_key(
            lines.select("id").union(lines.filter("line_no = 7").selectExpr(key)),
            ["id"],
        )


def test_merge_and_compaction_shuffle_only_duplicate_keys(session, lines, tmp_path):
    bronze = BronzeTable(session, str(tmp_path), ITEMS)

    def merge_and_compact():
        bronze.merge(lines.union(lines.filter("line_no < 10")))
        bronze.merge(make_correction_load(lines))
        bronze.compact(fully=True)

    assert collect_job_metrics(session, merge_and_compact).shuffled_bytes < ID_BYTES / 2
    assert_same_rows(
        bronze.rows().groupBy("order_id").count(),
        [("old", NUM_ROWS - 50), ("new", 100)],
    )


def test_uniqueness_check_shuffles_only_candidate_duplicates(session, lines):
    invalid_df = lines.filter("line_no < 5").selectExpr("IF(line_no < 3, id, NULL)")
    items_df = materialize(lines.select("id").union(invalid_df))
    results = []
    report_df = run_tests(lambda _: items_df, {ModelColumn("items", "id"): []}).select(
        "test", "failures"
    )
    assert (
        collect_job_metrics(
            session, lambda: results.extend(report_df.collect())
        ).shuffled_bytes
        < ID_BYTES / 2
    )
    assert_same_rows(results, [("not_null", 2), ("unique", 3)])
