"""Helpers for processing text with NumPy in size-limited chunks, and array utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Spark sends a task one batch at a time, which it processes in chunks. An oversized text is sent on its own.
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 256 << 10
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes as well as by rows, unless the session already sets a byte limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_texts(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting batches into chunks of about ``chunk_bytes`` of ``text``."""

    def process_chunks(batches: Batches) -> Batches:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], chunk_bytes)
        )

    limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(process_chunks, schema)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return runs(np.cumsum(sizes, dtype=np.int64) // chunk_bytes)


def runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
        )
    ]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within that group, given the group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the size of each list. Inverse of ``to_list_array``."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
