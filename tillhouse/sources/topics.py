"""Batch and streaming readers for message topics stored in Parquet files or Kafka."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import epoch

RECORD_SCHEMA = "topic string, record_offset bigint, appended_at timestamp_ntz, record_key string, record_value string"

CHANGE_RECORDS_FILE = "change_records.parquet"
ORDER_MESSAGES_FILE = "order_messages.parquet"

_MAX_KAFKA_PARTITIONS = 1 << 16
# Default micro-batch limits per shuffle partition, so that a failure reprocesses only part of a backlog.
_BATCH_BYTES_PER_PARTITION = 64 << 20
_BATCH_RECORDS_PER_PARTITION = 500_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records currently stored at ``path`` as a batch."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_records(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream existing and new records from ``path``. Options such as ``maxBytesPerTrigger`` set the batch size."""
    # The file source rejects the path of a single file but accepts a glob that matches it.
    glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    # By default it would also skip files that are a week older than the newest one, such as a restored backlog.
    defaults = {"maxFileAge": "36500d"}
    if "maxfilespertrigger" not in map(str.lower, options or {}):
        defaults["maxBytesPerTrigger"] = _get_batch_limit(
            spark, _BATCH_BYTES_PER_PARTITION
        )
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .options(**{**defaults, **(options or {})})
        .parquet(glob_pattern)
    )


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: Iterable[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Kafka topics from the earliest offset. Requires Spark's Kafka connector on the classpath."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    defaults["maxOffsetsPerTrigger"] = _get_batch_limit(
        spark, _BATCH_RECORDS_PER_PARTITION
    )
    return from_kafka(
        spark.readStream.format("kafka")
        .options(**{**defaults, **(options or {})})
        .load()
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the record schema.

    Kafka offsets are per partition. Encoding the partition in ``record_offset`` makes it unique within the topic
    and preserves per-key ordering, since records with the same key share a partition.
    """
    return kafka_df.selectExpr(
        "topic",
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS record_offset",
        f"{epoch.from_micros('unix_micros(timestamp)')} AS appended_at",
        "string(key) AS record_key",
        "string(value) AS record_value",
    )


def _get_batch_limit(spark: SparkSession, per_partition: int) -> str:
    return str(per_partition * int(spark.conf.get("spark.sql.shuffle.partitions")))
