"""Test helpers for creating sessions, inspecting plans and comparing results with expected rows or reference SQL."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillhouse import expected_sql
from tillhouse.operators.skew import MIN_TASK_ROWS_SETTING

LARGE_DATA_CONF = {MIN_TASK_ROWS_SETTING: 4, "spark.sql.autoBroadcastJoinThreshold": -1}

# Maps DuckDB type names to their Spark equivalents where they differ.
SPARK_TYPE_NAMES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


class Stopped(Exception):
    """Raised by a test to stop a job at a chosen point."""


def stop(*_args: object, **_options: object) -> None:
    raise Stopped


def create_session(spark: SparkSession, conf: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, str(value))
    return session


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(
    data_dir: str, statement_name: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Register the named reference SQL statement as the view ``result`` and return the rows of ``query``."""
    with connect(data_dir) as connection:
        connection.execute(
            f"CREATE VIEW result AS {expected_sql.statement(statement_name)}"
        )
        return connection.execute(query).fetchall()


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, statement_name: str
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named reference SQL statement."""
    with connect(data_dir) as connection:
        expected = connection.sql(expected_sql.statement(statement_name))
        types = [
            SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        expected_rows = expected.fetchall()
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{statement_name}: {actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order. Only floats are compared with a tolerance."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for ours, theirs in zip(actual_rows, expected_rows):
        assert len(ours) == len(theirs) and all(
            map(_values_match, ours, theirs)
        ), f"{ours} != {theirs}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def row_sort_key(row: tuple) -> tuple:
        return _sort_key(
            [None if isinstance(value, float) else value for value in row]
        ), _sort_key(row)

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=row_sort_key,
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def shuffled_rows(df: DataFrame) -> int:
    """Run the query and return how many rows its shuffles wrote."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(
        int(float(count))
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan)
    )


class JobMetrics(NamedTuple):
    """Total input and shuffle write metrics for a set of jobs, with their initial physical plans."""

    read_rows: int
    shuffled_rows: int
    shuffled_bytes: int
    plans: str


def collect_job_metrics(
    spark: SparkSession, run_jobs: Callable[[], object]
) -> JobMetrics:
    """Call ``run_jobs`` with Spark event logging enabled and aggregate the metrics from the log."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            run_jobs()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line) for line in Path(log_dir, "log").read_bytes().splitlines()
        ]
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return JobMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
        "".join(
            event["physicalPlanDescription"]
            for event in events
            if event["Event"].endswith("SQLExecutionStart")
        ),
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (
        (1, [_sort_key(element) for element in value])
        if isinstance(value, list | tuple)
        else (1, value)
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11)
    return ours == theirs
