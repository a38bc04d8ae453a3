"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from tillhouse.operators.joins import adaptive_join
from tillhouse.storage.scratch import materialize

# Limits memory per task to about a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def connected_components(
    edges_df: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` that has an edge ``(a, b)`` to another node with a representative of its ``component``.

    Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): each iteration contracts
    every node into the node with the lowest hash in its neighbourhood. This removes a constant fraction of the nodes
    regardless of topology, so even long chains take a logarithmic number of progressively cheaper iterations.

    This implementation also considers all nodes reachable within a chunk of edges, which avoids a long tail of
    iterations. A node's edges can span any number of chunks and never have to be collected in one task.
    """
    mappings: list[DataFrame] = []
    edges_df = materialize(_to_undirected_edges(edges_df))
    while not edges_df.isEmpty():
        mappings.append(
            materialize(
                _choose_representatives(edges_df, len(mappings), batches_per_chunk)
            )
        )
        edges_df = materialize(
            _to_undirected_edges(
                _relabel(_relabel(edges_df, "a", mappings[-1]), "b", mappings[-1])
            )
        )

    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "leader")
    for mapping_df in reversed(mappings):
        labels_df = _relabel(mapping_df, "leader", labels_df)
    return labels_df.withColumnRenamed("leader", "component")


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(
    edges_df: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    node_type = edges_df.schema["a"].dataType.simpleString()
    hashed_df = edges_df.selectExpr(
        "a",
        "b",
        *(f"xxhash64({endpoint}, {seed}) AS hash_{endpoint}" for endpoint in "ab"),
    )
    candidates_df = hashed_df.mapInArrow(
        _make_chunk_labeler(batches_per_chunk),
        f"node {node_type}, leader {node_type}, hash bigint",
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "hash").alias("leader"))


def _make_chunk_labeler(
    batches_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that labels each node with the lowest-hash node reachable within its chunk.

    The closure is serialized by value, so executors do not need this package installed.
    """

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
            nodes = endpoints.dictionary
            indices = endpoints.indices.to_numpy()
            hashes = np.empty(len(nodes), np.int64)
            hashes[indices] = np.concatenate([chunk["hash_a"], chunk["hash_b"]])
            # Rank nodes by ascending hash, then run union-find with the lowest rank as each component's root.
            hash_order = np.argsort(hashes)
            a, b = np.split(np.argsort(hash_order)[indices], 2)
            roots = np.arange(len(nodes))
            while (roots[a] != roots[b]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[a], roots[b]),
                    np.minimum(roots[a], roots[b]),
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            leaders = hash_order[roots]
            yield pa.record_batch(
                {
                    "node": nodes.take(hash_order),
                    "leader": nodes.take(leaders),
                    "hash": hashes[leaders],
                }
            )

    return label_chunks


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined_df = adaptive_join(
        df, mapping_df.selectExpr(f"node AS {column}", "leader AS _leader"), column
    )
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")
