"""Block-wise processing of vector tables with ranked neighbour lists.

The neighbour graph and the search state share one schema: ``node``, ``code`` (the unit vector in half precision),
the best ``neighbours`` so far with their ``similarities``, and ``fresh`` (the neighbours added in the last
iteration). Node ids are hashes, and each node is assigned to block ``node mod num_blocks``. A vector is shuffled to
a block only once, no matter how many comparisons in that block use it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit, pmod

from tillhouse.llm.batches import (
    Batches,
    limit_arrow_batch_bytes,
    enumerate_groups,
    flatten_list_array,
    to_list_array,
    is_run_start,
    runs,
)
from tillhouse.llm.tables import get_shuffle_partitions

CANDIDATE_SCHEMA = "node long, neighbours array<long>, similarities array<float>"
_NEIGHBOUR_LIST_SCHEMA = f"{CANDIDATE_SCHEMA}, code binary, fresh array<long>"
_MAX_PENDING_CANDIDATES = 500_000
_ODD_MULTIPLIER = 0x2545F4914F6CDD1D


def init_neighbour_lists(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Encode each node's ``vector`` as ``code`` and add empty neighbour lists. Other columns are passed through."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            codes = normalise_vectors(batch["vector"], dimensions).astype(np.float16)
            yield batch.drop_columns("vector").append_column(
                "code", pa.array([row.tobytes() for row in codes])
            )

    limit_arrow_batch_bytes(vectors.sparkSession)
    encoded = vectors.mapInArrow(
        encode, vectors.drop("vector").withColumn("code", lit(b"")).schema
    )
    empty_lists = {
        "neighbours": array().cast("array<long>"),
        "similarities": array().cast("array<float>"),
    }
    return encoded.withColumns(empty_lists)


def normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalise non-zero vectors, then truncate or zero-pad them to ``dimensions``."""
    values, sizes = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), sizes.max(initial=dimensions)))
    matrix[enumerate_groups(sizes)] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimensions]


def decode(codes: pa.Array) -> np.ndarray:
    """Decode half-precision vectors into a matrix of L2-normalised rows. Zero vectors stay zero."""
    matrix = (
        np.frombuffer(b"".join(codes.to_pylist()), np.float16)
        .reshape(len(codes), -1)
        .astype(np.float32)
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-20)


def node_block_id(node_col: str, num_blocks: int) -> Column:
    """Return the block id for the node id in ``node_col``."""
    return pmod(node_col, lit(num_blocks)).alias("block")


def similarity_threshold(length: int) -> Column:
    """Return the similarity a candidate must exceed to enter a neighbour list capped at ``length`` entries."""
    return coalesce(get("similarities", length - 1), lit(-2).cast("float")).alias(
        "floor"
    )


def cogroup_by_block(
    nodes: DataFrame,
    messages: DataFrame,
    num_blocks: int,
    process_block: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Cogroup on ``block`` and call ``process_block`` with each block's nodes, sorted by ``node``, and its messages.

    Only the nodes are held in memory. Messages are streamed, so a skewed block can receive any number of them.
    """

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch[run]
            for batch in batches
            for run in runs(
                2 * np.asarray(batch["block"]) + np.asarray(batch["is_message"])
            )
        )
        for _, block_chunks in groupby(chunks, lambda chunk: chunk["block"][0].as_py()):
            node_chunks, first_message_chunk = [], []
            for chunk in block_chunks:
                if chunk["is_message"][0].as_py():
                    first_message_chunk.append(chunk)
                    break
                node_chunks.append(chunk)
            yield from process_block(
                pa.concat_batches(node_chunks), chain(first_message_chunk, block_chunks)
            )

    combined = nodes.withColumn("is_message", lit(False)).unionByName(
        messages.withColumn("is_message", lit(True)), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(
        min(num_blocks, get_shuffle_partitions(combined)), col("block").cast("int")
    )
    return partitioned.sortWithinPartitions("block", "is_message", "node").mapInArrow(
        process_partition, schema
    )


def merge_candidates(
    neighbour_lists: DataFrame, candidates: DataFrame, num_blocks: int, length: int
) -> DataFrame:
    """Merge candidates into each node's neighbour list, keeping the top ``length`` by similarity."""

    def merge_block(nodes: pa.RecordBatch, candidate_batches: Batches) -> Batches:
        node_ids = np.asarray(nodes["node"])
        top_k = TopKNeighbours(np.full(len(node_ids), -2, np.float32), length)
        for batch in chain([nodes], candidate_batches):
            neighbour_ids, sizes = flatten_list_array(batch["neighbours"])
            row_indices = np.repeat(np.searchsorted(node_ids, batch["node"]), sizes)
            top_k.offer(
                row_indices, neighbour_ids, flatten_list_array(batch["similarities"])[0]
            )
        row_indices, neighbour_ids, similarities = top_k.best()
        existing_ids, existing_sizes = flatten_list_array(nodes["neighbours"])
        existing_keys = pair_keys(enumerate_groups(existing_sizes)[0], existing_ids)
        is_new = ~np.isin(
            pair_keys(row_indices, neighbour_ids), existing_keys, assume_unique=True
        )
        sizes = np.bincount(row_indices, minlength=len(node_ids))
        yield pa.record_batch(
            {
                "node": node_ids,
                "neighbours": to_list_array(neighbour_ids, sizes),
                "similarities": to_list_array(similarities, sizes),
                "code": nodes["code"],
                "fresh": to_list_array(
                    neighbour_ids[is_new],
                    np.bincount(row_indices[is_new], minlength=len(node_ids)),
                ),
            }
        )

    block_id = node_block_id("node", num_blocks)
    return cogroup_by_block(
        neighbour_lists.drop("fresh").select("*", block_id),
        candidates.select("*", block_id),
        num_blocks,
        merge_block,
        _NEIGHBOUR_LIST_SCHEMA,
    )


def pair_keys(row_indices: np.ndarray, neighbour_ids: np.ndarray) -> np.ndarray:
    """Hash each (row index, neighbour id) pair into a single integer key."""
    return row_indices * _ODD_MULTIPLIER + neighbour_ids


class TopKNeighbours:
    """Track, for each of a fixed set of rows, the top ``length`` distinct neighbours above its similarity threshold."""

    def __init__(self, thresholds: np.ndarray, length: int):
        self.floors = thresholds.copy()
        self._length = length
        self._parts = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
        ]
        self._pending = 0

    def offer(
        self,
        row_indices: np.ndarray,
        neighbour_ids: np.ndarray,
        similarities: np.ndarray,
    ) -> None:
        """Add the candidates that exceed their row's threshold. ``row_indices`` index into ``self.floors``."""
        above_threshold = similarities > self.floors[row_indices]
        self._parts.append(
            (
                row_indices[above_threshold],
                neighbour_ids[above_threshold],
                similarities[above_threshold],
            )
        )
        self._pending += np.count_nonzero(above_threshold)
        if self._pending > _MAX_PENDING_CANDIDATES:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top entries, sorted by row index and descending similarity.

        Also raises the threshold of each full list to the similarity of its last entry.
        """
        row_indices, neighbour_ids, similarities = map(
            np.concatenate, zip(*self._parts)
        )
        keys = pair_keys(row_indices, neighbour_ids)
        order = np.argsort(keys)
        order = order[is_run_start(keys[order])]
        order = order[np.argsort(4.0 * row_indices[order] - similarities[order])]
        _, ranks = enumerate_groups(np.bincount(row_indices[order]))
        top_indices = order[ranks < self._length]
        cutoff_indices = order[ranks == self._length - 1]
        self.floors[row_indices[cutoff_indices]] = similarities[cutoff_indices]
        self._parts, self._pending = [
            (
                row_indices[top_indices],
                neighbour_ids[top_indices],
                similarities[top_indices],
            )
        ], 0
        return self._parts[0]

    def as_offers(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return the non-empty neighbour lists as a ``CANDIDATE_SCHEMA`` batch, given each row's node id."""
        row_indices, neighbour_ids, similarities = self.best()
        non_empty_rows, sizes = np.unique(row_indices, return_counts=True)
        columns = [
            node_ids[non_empty_rows],
            to_list_array(neighbour_ids, sizes),
            to_list_array(similarities, sizes),
        ]
        return pa.record_batch(columns, ["node", "neighbours", "similarities"])
