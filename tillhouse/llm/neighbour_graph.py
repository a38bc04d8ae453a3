"""Build a cosine-similarity nearest-neighbour graph using NN-descent.

Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures" (2011): a
neighbour of a neighbour is likely to be a neighbour. A node's *neighbourhood* is the node, its neighbours and its
reverse neighbours. Each iteration joins the neighbourhoods to their members' vectors, compares the members pairwise
(the local join), and keeps each node's top k. Neighbourhood size is bounded, so hub nodes do not cause task skew.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.batches import Batches, enumerate_groups, flatten_list_array
from tillhouse.llm.graph_blocks import (
    CANDIDATE_SCHEMA,
    TopKNeighbours,
    merge_candidates,
    node_block_id,
    decode,
    cogroup_by_block,
    similarity_threshold,
    init_neighbour_lists,
)
from tillhouse.storage.scratch import materialize, scratch_space

DEGREE = 32
MAX_PASSES = 12
# Stop once an iteration updates less than this fraction of the edges; graph search compensates for the rest.
MIN_CHANGE = 0.3
# Maximum number of neighbours that a graph search can request.
MAX_RESULTS = 16

_RANDOM_GROUPS_PER_NODE = 6
_BLOCK_BYTES = 160 << 20
_NEIGHBOURHOODS_PER_BATCH = 64


class NeighbourGraph(NamedTuple):
    """``nodes`` has each distinct ``vector`` and its smallest ``vec_ids``; ``links`` its ``code`` and neighbourhood."""

    nodes: DataFrame
    links: DataFrame
    dimensions: int
    blocks: int
    max_results: int


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return distinct ``vec_id`` and ``vector`` (doubles) for rows with an id and a finite, non-zero ``embedding``."""
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return valid_vectors.distinct()


def build_graph(
    df: DataFrame,
    degree: int = DEGREE,
    max_results: int = MAX_RESULTS,
    min_change: float = MIN_CHANGE,
) -> NeighbourGraph:
    """Build a nearest-neighbour graph over the valid vectors in ``df`` (``vec_id``, ``embedding``).

    Identical vectors share one node, which stores as many of their ids as a search could return. Vectors are
    zero-padded to the length of the longest. Duplicate rows are ignored.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    capped_vectors = (
        select_valid_vectors(df)
        .withColumn("copy_no", row_number)
        .filter(col("copy_no") <= max_results + 1)
    )
    distinct_vectors = capped_vectors.groupBy("vector").agg(
        collect_list("vec_id").alias("vec_ids")
    )
    nodes = materialize(distinct_vectors.withColumn("node", xxhash64("vector")))
    num_nodes, dimensions = nodes.agg(
        count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    neighbourhood_bytes = (2 * degree + 1) * dimensions * 4
    num_blocks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_nodes * neighbourhood_bytes / _BLOCK_BYTES),
    )

    with scratch_space() as checkpoint:
        graph = checkpoint(
            init_neighbour_lists(nodes.select("node", "vector"), dimensions)
        )
        neighbourhoods = checkpoint(
            _assign_random_groups(nodes, math.ceil(num_nodes / (2 * degree)))
        )
        for _ in range(MAX_PASSES):
            graph = checkpoint(
                merge_candidates(
                    graph,
                    _run_local_joins(graph, neighbourhoods, num_blocks, degree),
                    num_blocks,
                    degree,
                )
            )
            neighbourhoods = checkpoint(_build_neighbourhoods(graph, degree))
            if (
                graph.agg(F.sum(size("fresh"))).first()[0] or 0
            ) <= min_change * num_nodes * degree:
                break
        links = materialize(graph.select("node", "code").join(neighbourhoods, "node"))
    return NeighbourGraph(nodes, links, dimensions, num_blocks, max_results)


def _assign_random_groups(nodes: DataFrame, num_groups: int) -> DataFrame:
    """Hash each node into several random groups, which serve as the initial neighbourhoods."""
    replicated = nodes.select(
        "node", explode(sequence(lit(1), lit(_RANDOM_GROUPS_PER_NODE))).alias("deal")
    )
    group_id = xxhash64("deal", pmod(xxhash64("deal", "node"), lit(num_groups))).alias(
        "circle"
    )
    return (
        replicated.groupBy(group_id)
        .agg(collect_list("node").alias("members"))
        .toDF("node", "members")
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Group each node with its neighbours and its ``degree`` nearest reverse neighbours."""
    edges = graph.selectExpr(
        "node AS source",
        "inline(arrays_zip(neighbours, similarities)) AS (node, similarity)",
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("similarity"), "source")
    )
    top_edges = edges.withColumn("rank", rank).filter(col("rank") <= degree)
    reverse_neighbours = top_edges.groupBy("node").agg(
        collect_list("source").alias("sources")
    )
    members_sql = "array_union(array_prepend(neighbours, node), coalesce(sources, array())) AS members"
    return graph.join(reverse_neighbours, "node", "left").selectExpr(
        "node", members_sql
    )


def _run_local_joins(
    graph: DataFrame, neighbourhoods: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Compare neighbourhood members pairwise and return candidates that improve on a node's current neighbours."""

    def compare_members(block_nodes: pa.RecordBatch, batches: Batches) -> Batches:
        ids = np.asarray(block_nodes["node"])
        # Pad neighbourhoods with a sentinel node whose NaN vector never passes the similarity threshold.
        vectors = np.pad(
            decode(block_nodes["code"]), ((0, 1), (0, 0)), constant_values=np.nan
        )
        top_k = TopKNeighbours(np.pad(block_nodes["floor"], (0, 1)), degree)
        for batch in batches:
            for start in range(0, len(batch), _NEIGHBOURHOODS_PER_BATCH):
                members, sizes = flatten_list_array(
                    batch["members"][start : start + _NEIGHBOURHOODS_PER_BATCH]
                )
                width = sizes.max()
                member_indices = np.full((len(sizes), width), len(ids))
                member_indices[enumerate_groups(sizes)] = np.searchsorted(ids, members)
                member_vectors = vectors[member_indices]
                similarities = member_vectors @ member_vectors.transpose(0, 2, 1).copy()
                similarities[:, np.arange(width), np.arange(width)] = np.nan
                hits = np.flatnonzero(
                    similarities > top_k.floors[member_indices][:, :, None]
                )
                candidate_indices = member_indices[hits // width**2, hits % width]
                top_k.offer(
                    member_indices.ravel()[hits // width],
                    ids[candidate_indices],
                    similarities.ravel()[hits],
                )
        yield top_k.as_offers(ids)

    block_neighbourhoods = neighbourhoods.select(
        node_block_id("node", num_blocks), "members"
    )
    required_nodes = block_neighbourhoods.select(
        "block", explode("members").alias("node")
    ).distinct()
    block_nodes = required_nodes.join(
        graph.select("node", "code", similarity_threshold(degree)), "node"
    )
    return cogroup_by_block(
        block_nodes, block_neighbourhoods, num_blocks, compare_members, CANDIDATE_SCHEMA
    )
