"""Tests that skew-aware joins match plain joins and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_final_plan,
    create_session,
)
from tillhouse.functions.rows import create_literal_df
from tillhouse.operators import skew
from tillhouse.operators.joins import adaptive_join, salted_join
from tillhouse.operators.newest import get_latest_per_key
from tillhouse.storage.scratch import materialize

NO_COALESCE_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def sides(large_spark):
    left_keys = (
        ["hot"] * 40
        + [None] * 20
        + [f"warm {n % 6}" for n in range(30)]
        + ["unknown"] * 9
        + ["cold", "", "HOT"]
    )
    right_keys = [
        "hot",
        "cold",
        "cold",
        "",
        "idle",
        None,
        *(f"warm {n}" for n in range(6)),
    ]
    return (
        materialize(
            create_literal_df(large_spark, enumerate(left_keys), "id int, owner string")
        ),
        materialize(
            create_literal_df(
                large_spark, enumerate(right_keys), "tag int, owner string"
            )
        ),
    )


def make_skewed_tables(session):
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS id", "IF(id % 10 > 0, 0, id) AS owner"
    )
    return materialize(skewed_df), materialize(
        session.range(60_000).selectExpr("id AS owner", "-id AS tag")
    )


@pytest.mark.parametrize("how", ["left", "right", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(sides, how):
    left_df, right_df = sides
    salted_df = salted_join(left_df, right_df, "owner", how, key=["id"])
    assert "_salt" in get_final_plan(salted_df)
    assert_same_rows(salted_df, left_df.join(right_df, "owner", how))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_adaptive_join_matches_plain_join(sides, how):
    left_df, right_df = sides
    expected_df = left_df.join(right_df, "owner", how)
    assert_same_rows(
        adaptive_join(left_df, right_df, "owner", how).select(expected_df.columns),
        expected_df,
    )


def test_adaptive_join_supports_null_safe_equality(sides):
    assert (
        adaptive_join(*sides, "owner", "inner", nulls_match=True)
        .filter("owner IS NULL")
        .count()
        == 20
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    joined_df = salted_join(
        *make_skewed_tables(create_session(spark, NO_COALESCE_CONF)),
        "owner",
        "left",
        key=["id"],
    )
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(count("tag"))
            .collect()
        )
        < 60_000 / 3
    )


def test_broadcast_join_is_not_salted(spark):
    tables = make_skewed_tables(create_session(spark, {skew.MIN_TASK_ROWS_SETTING: 4}))
    plan = get_final_plan(salted_join(*tables, "owner", "left", key=["id"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_adaptive_join_allows_aqe_skew_split_after_grouping_by_join_key(spark):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    left_df, right_df = make_skewed_tables(
        create_session(
            spark,
            NO_COALESCE_CONF
            | {f"spark.sql.adaptive.{name}": "64k" for name in size_settings},
        )
    )
    latest_df = get_latest_per_key(right_df, ["owner"], ["tag"])
    assert "skew=true" not in get_final_plan(left_df.join(latest_df, "owner", "left"))
    assert "skew=true" in get_final_plan(adaptive_join(left_df, latest_df, "owner"))


def test_latest_per_key_partially_deduplicates_before_shuffle(sides):
    latest_df = get_latest_per_key(sides[0], ["owner"], ["id"])
    assert "row_number(), 1, Partial" in get_final_plan(latest_df)
    assert latest_df.filter("owner = 'hot'").collect() == [(39, "hot")]


def test_sampling_is_pushed_below_deduplication_shuffle(sides):
    sampled_df, _ = skew.sample(
        get_latest_per_key(sides[0], ["id"], ["owner"]), ["id"], task_rows=64
    )
    plan = get_final_plan(sampled_df)
    assert plan.index("xxhash64") > plan.index("Exchange")


def test_small_tables_are_not_sampled_or_materialized(spark):
    small_df = materialize(spark.range(1000).selectExpr("id", "0 AS owner"))
    assert skew.estimate_skew(small_df, ["id"], ["owner"]).hot_groups == []
    assert skew.materialize_if_large(small_df) is small_df


def test_highly_compressed_table_with_many_rows_is_not_small(spark, tmp_path):
    spark.range(3_000_000, numPartitions=2).selectExpr("0 AS value").write.parquet(
        str(tmp_path / "with blank")
    )
    assert not skew.is_small(spark.read.parquet(str(tmp_path / "with blank")))
