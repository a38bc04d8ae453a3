"""Detect skewed groups that are too large for a single task.

Sampling only determines how work is partitioned. Every row is still processed, and results never depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from tillhouse.functions.sql import Sql, comma_separated
from tillhouse.storage.files import PARQUET_OPTIONS, count_parquet_rows
from tillhouse.storage.scratch import materialize

MIN_TASK_ROWS_SETTING = "spark.tillhouse.skew.minTaskRows"
DEFAULT_MIN_TASK_ROWS = 100_000

# Maximum number of splits per table, which bounds the statistics collected to the driver.
MAX_SPLITS = 20_000

_SPLITS_PER_PARTITION = 2
_SAMPLES_PER_SPLIT = 32
_TYPICAL_ROW_BYTES = 50
# Sampling and splitting take several passes, which is not worthwhile for inputs that fit in this many tasks.
_SMALL_INPUT_TASKS = 4


class HotGroup(NamedTuple):
    """A skewed group's column ``values`` and the number of ``tasks`` needed to process its rows."""

    values: Row
    tasks: int


class SkewEstimate(NamedTuple):
    """The target row count per task (``task_rows``) and the ``hot_groups`` that exceed it."""

    task_rows: int
    hot_groups: list[HotGroup]


def estimate_skew(
    df: DataFrame, key: Sequence[str], group_cols: Sequence[str]
) -> SkewEstimate:
    """Find hot groups by estimating row counts per ``group_cols`` in one scan. ``key`` must uniquely identify a row."""
    min_rows = _get_min_task_rows(df)
    if is_small(df):
        return SkewEstimate(min_rows, [])
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(_SPLITS_PER_PARTITION * num_partitions, MAX_SPLITS)
    sample_df, samples_per_task = sample(df, key, min_rows)
    counts_df = (
        sample_df.selectExpr(f"{as_tuple(group_cols)} AS members")
        .rollup("members")
        .count()
    )
    top_counts = (
        counts_df.filter(f"count > {samples_per_task}")
        .orderBy(desc("count"))
        .take(num_splits + 1)
    )
    sizes = [
        (values, count * min_rows // samples_per_task) for values, count in top_counts
    ]
    # The row with null values is the rollup's grand total.
    task_rows = max(
        [min_rows, *(size // num_splits for values, size in sizes if values is None)]
    )
    groups = (
        HotGroup(values, math.ceil(size / task_rows))
        for values, size in sizes
        if values is not None
    )
    return SkewEstimate(task_rows, [group for group in groups if group.tasks > 1])


def sample(df: DataFrame, key: Sequence[str], task_rows: int) -> tuple[DataFrame, int]:
    """Return a deterministic sample and the expected number of sampled rows per ``task_rows`` input rows.

    Rows are selected by key hash. Unlike random sampling, this predicate can be pushed down through joins and
    latest-per-key deduplication, so sampling costs a table scan rather than a full shuffle.
    """
    samples_per_task = min(_SAMPLES_PER_SPLIT, task_rows)
    hash_threshold = (2**63 - 1) * samples_per_task // task_rows
    return (
        df.filter(
            f"shiftrightunsigned(xxhash64({comma_separated(key)}), 1) <= {hash_threshold}"
        ),
        samples_per_task,
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the combined input files of ``df`` are too small for skew to slow down a job.

    Small files can still contain many rows, so inputs that pass the size check are verified against the row counts
    in their Parquet footers.
    """
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        _estimate_size_bytes(scans.apply(index)) for index in range(scans.size())
    )
    min_rows = _get_min_task_rows(df)
    if size_bytes > min_rows * _TYPICAL_ROW_BYTES:
        return False
    return (
        _count_file_rows(df.sparkSession, frozenset(df.inputFiles()), size_bytes)
        <= _SMALL_INPUT_TASKS * min_rows
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast join threshold."""
    size_bytes = _estimate_size_bytes(df._jdf.queryExecution().optimizedPlan())
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame if it is large enough to be sampled and then read again."""
    return df if is_small(df) else materialize(df, **PARQUET_OPTIONS)


def as_tuple(exprs: Sequence[Sql]) -> Sql:
    """Combine expressions into a comparable struct that is never null, even if ``exprs`` is empty."""
    return f"struct({comma_separated(f'{expr} AS _{index}' for index, expr in enumerate(exprs or ['true']))})"


def _estimate_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


@lru_cache(maxsize=1024)
def _count_file_rows(spark: SparkSession, files: frozenset[str], _size: int) -> int:
    """Count rows in the Parquet files. ``_size`` is only part of the cache key, so that replaced files are recounted."""
    return sum(
        count_parquet_rows(spark, file) for file in files if file.endswith(".parquet")
    )


def _get_min_task_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_TASK_ROWS_SETTING, str(DEFAULT_MIN_TASK_ROWS))
    )
