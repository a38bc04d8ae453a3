"""Sliced windows must match native Spark windows regardless of slice boundaries."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import assert_same_rows, get_final_plan, create_session
from tillhouse.functions.rows import create_literal_df
from tillhouse.operators import windows
from tillhouse.operators.skew import MIN_TASK_ROWS_SETTING
from tillhouse.operators.windows import with_window
from tillhouse.storage.scratch import materialize

WINDOW_FUNCTION_CASES = {
    "place": (windows.position(), "row_number() OVER ({rows})"),
    "so_far": (windows.running_sum("amount"), "sum(amount) OVER ({rows})"),
    "highest": (windows.running_max("amount"), "max(amount) OVER ({rows})"),
    "total": (windows.group_sum("amount"), "sum(amount) OVER ({group})"),
    "size": (windows.group_count(), "count(*) OVER ({group})"),
    "filled": (windows.group_count("amount"), "count(amount) OVER ({group})"),
    "before": (windows.lag("amount"), "lag(amount) OVER ({rows})"),
    "after": (windows.lead("amount"), "lead(amount) OVER ({rows})"),
}


@pytest.fixture(scope="module")
def rows(large_spark):
    rng = Random(1)
    owners = (
        ["hot"] * 40
        + [None] * 20
        + ['"\\\U0001f950'] * 20
        + [f"owner {number}" for number in range(20)]
    )
    timestamps = [
        None,
        *(
            (datetime(2024, 1, 1) + timedelta(microseconds=n)).isoformat()
            for n in range(25)
        ),
    ]
    amounts = [None] * 12 + ["0.00", "-3.50", "7.25"]
    values = [
        (f"\u00e9{n}", rng.choice(owners), rng.choice(timestamps), rng.choice(amounts))
        for n in range(600)
    ]
    schema = "id string, owner string, at timestamp_ntz, amount decimal(18,2)"
    return materialize(create_literal_df(large_spark, values, schema))


@pytest.mark.parametrize("group", [["owner"], []])
def test_sliced_windows_match_native_windows(rows, group):
    measures = {name: measure for name, (measure, _) in WINDOW_FUNCTION_CASES.items()}
    result = with_window(
        rows, measures, group=group, order=["at IS NULL", "at"], key=["id"]
    )
    partition_clause = "PARTITION BY owner" if group else ""
    ordered_window = f"{partition_clause} ORDER BY at NULLS LAST, id"
    native_exprs = (
        sql.format(group=partition_clause, rows=ordered_window)
        for _, sql in WINDOW_FUNCTION_CASES.values()
    )
    assert "_slice" in get_final_plan(result)
    assert_same_rows(result, rows.selectExpr("*", *native_exprs))


@pytest.mark.parametrize(
    "value", ["-zeroifnull(amount)", "hash(id) % 200", "length(id) div 9"]
)
@pytest.mark.parametrize("group", [["owner"], []])
def test_dense_rank_handles_ties_across_slice_boundaries(rows, group, value):
    result = with_window(
        rows,
        {"rank": windows.dense_rank(value)},
        group=group,
        order=[value],
        key=["id"],
    )
    partition_clause = "PARTITION BY owner" if group else ""
    assert_same_rows(
        result,
        rows.selectExpr(
            "*", f"dense_rank() OVER ({partition_clause} ORDER BY {value})"
        ),
    )


def test_sliced_parent_join_matches_left_join(rows, large_spark):
    parents = create_literal_df(
        large_spark,
        [("hot", 1), ("owner 3", 2), ("idle", 3), (None, 4)],
        "owner string, tag int",
    )
    result = with_window(
        rows,
        {"size": windows.group_count()},
        group=["owner"],
        key=["id"],
        parents=parents,
    )
    assert_same_rows(
        result.select("id", "tag"),
        rows.join(parents, "owner", "left").select("id", "tag"),
    )


@pytest.mark.parametrize("hot_share", [0, 0.9])
def test_rows_are_shuffled_once_into_balanced_partitions(spark, hot_share):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = create_session(spark, {MIN_TASK_ROWS_SETTING: 500, **settings})
    rows = materialize(
        session.range(40_000).selectExpr(
            "id", f"IF(id < {hot_share} * 40000, 0, id) AS owner"
        )
    )
    parents = materialize(session.range(40_000).selectExpr("id AS owner", "-id AS tag"))
    result = with_window(
        rows,
        {"place": windows.position()},
        group=["owner"],
        key=["id"],
        parents=parents,
    )
    assert get_final_plan(result).count("Exchange hashpartitioning(owner") == 2
    partition_stats = (
        result.groupBy(spark_partition_id()).agg(count("place"), F.sum("tag")).collect()
    )
    assert max(row[1] for row in partition_stats) < 40_000 / 3
