"""Helpers for reading corpus tables and joining per-document results back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    transform,
    xxhash64,
)

from tillhouse.storage.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.tillhouse.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, so other columns are pruned and cannot collide with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_join_side(
    df: DataFrame, payload_bytes: Column | None = None
) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint if its measured size is within the limit.

    ``payload_bytes`` is the size of a row's strings and arrays. Above the limit the join shuffles; both sides are
    then plain scans, which lets adaptive query execution split skewed partitions.
    """
    materialized = materialize(df)
    row_bytes = lit(_ROW_OVERHEAD_BYTES) + (
        0 if payload_bytes is None else coalesce(payload_bytes, lit(0))
    )
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return broadcast(materialized) if total_bytes <= max_bytes else materialized


def text_hash(text: Column | str = "text") -> Column:
    """Together with ``doc_id`` this tells rows apart whose ids are null or repeated."""
    return xxhash64(text).alias("text_hash")


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build a null-safe condition joining ``docs`` to ``results`` on ``doc_id`` and ``text_hash``."""
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        xxhash64(docs["text"]) == results["text_hash"]
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it repeatedly or inside a loop."""
    return transform(array(value), func)[0]
