"""Find nearest neighbours by walking a neighbour graph greedily, all queries at once.

A query keeps a beam of the best nodes that it has met. In each hop it follows the links of the nodes that are new
in its beam, and it stops once a hop brings nothing to the front of the beam.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    arrays_overlap,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sqrt,
    try_divide,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.batches import (
    Batches,
    enumerate_groups,
    flat_lists,
    lists_of,
    opens_run,
    runs,
)
from tillhouse.llm.graph_blocks import (
    OFFER_SCHEMA,
    Shortlists,
    accept_offers,
    block_of,
    decode,
    deliver,
    floor_of,
    without_neighbours,
)
from tillhouse.llm.neighbour_graph import NeighbourGraph, usable_vectors
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize, scratch_space

BEAM_WIDTH = 256
# A walk goes on for as long as new nodes reach the front of its beam: these first places, or this share if more.
FRONT_PLACES, FRONT_SHARE = 32, 1 / 8
ENTRY_POINTS = 8
_NODES_PER_STEP = 8192
# A walk asks a block about some of its nodes, the ``members``.
_REQUEST_SCHEMA = "node long, code binary, floor float, block long, members array<long>"


def nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int = 5, beam_width: int = BEAM_WIDTH
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for each of the ``queries``.

    A walk starts at a few fixed nodes and, if the query's vector is in the graph, at that node too. The front of
    its last beam is ranked by the exact cosine of the original vectors, ties going to the smaller id. A query
    never finds its own id, and gets fewer rows only if the graph has no more. Queries that are not usable
    vectors get no rows; repeated ones count once, and vectors that share a query id share its ``k`` places.
    """
    if not 0 < k <= graph.max_results:
        raise ValueError(
            f"k must lie between 1 and {graph.max_results}, the graph's max_results"
        )
    front = max(FRONT_PLACES, int(FRONT_SHARE * beam_width), 2 * (k + 1))
    width = max(beam_width, front)
    asked = materialize(
        usable_vectors(queries).selectExpr(
            "vec_id AS query_id", "vector", "xxhash64(vector) AS node"
        )
    )

    with scratch_space() as keep:
        beams = keep(without_neighbours(_starts(graph, asked), graph.dimensions))
        ended = beams.select("node", "neighbours").limit(0)
        beams = beams.filter("size(fresh) > 0")
        while not beams.isEmpty():
            beams = keep(
                accept_offers(beams, _hop(graph, beams, width), graph.blocks, width)
            )
            advanced = arrays_overlap(F.slice("neighbours", 1, front), "fresh")
            ended = ended.union(
                beams.filter(~advanced).select("node", F.slice("neighbours", 1, front))
            )
            beams = beams.filter(advanced)
        found = materialize(
            ended.select(
                col("node").alias("query"), explode("neighbours").alias("node")
            )
        )

    candidates = lookup(found, graph.nodes, "node", "inner").selectExpr(
        "query AS node", "vector AS other", "vec_ids"
    )
    return best_rows(
        lookup(asked, candidates, "node", "inner").withColumn(
            "score", _cosine("vector", "other")
        ),
        k,
    )


def best_rows(scored: DataFrame, k: int) -> DataFrame:
    """From nodes (``vec_ids``) with their ``score`` for a ``query_id``, the ``k`` best rows other than the query."""
    rows = scored.select(
        "query_id", explode("vec_ids").alias("vec_id"), "score"
    ).filter("vec_id <> query_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return rows.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _starts(graph: NeighbourGraph, asked: DataFrame) -> DataFrame:
    """One walk per distinct query vector, with the nodes where it begins as ``fresh``."""
    entries = [
        row.node
        for row in graph.nodes.select("node").orderBy("node").take(ENTRY_POINTS)
    ]
    indexed = graph.nodes.selectExpr("node", "node AS own")
    walks = asked.select("node", "vector").distinct().join(indexed, "node", "left")
    fresh = array_union(lit(entries).cast("array<long>"), array_compact(array("own")))
    return walks.select("node", "vector", fresh.alias("fresh"))


def _hop(graph: NeighbourGraph, beams: DataFrame, width: int) -> DataFrame:
    """Visit the blocks of the fresh nodes for their links, then the blocks of those for their similarity."""
    blocks = graph.blocks

    def follow(nodes: pa.RecordBatch, requests: Batches) -> Batches:
        for batch, request, position in _located(nodes, requests):
            linked, sizes = flat_lists(nodes["members"].take(position))
            address = np.repeat(request, sizes) * blocks + linked % blocks
            order = np.argsort(address)
            firsts = np.flatnonzero(opens_run(address[order]))
            sender, block = np.divmod(address[order[firsts]], blocks)
            wanted = lists_of(linked[order], np.diff(firsts, append=len(order)))
            forwarded = batch.select(["node", "code", "floor"]).take(sender)
            yield forwarded.append_column("block", pa.array(block)).append_column(
                "members", wanted
            )

    def measure(nodes: pa.RecordBatch, requests: Batches) -> Batches:
        ids = np.asarray(nodes["node"])
        vectors = decode(nodes["code"])
        for batch, request, position in _located(nodes, requests):
            walks, firsts, walk = np.unique(
                batch["node"], return_index=True, return_inverse=True
            )
            shortlists = Shortlists(np.asarray(batch["floor"])[firsts], width)
            similarities = np.einsum(
                "ij,ij->i", vectors[position], decode(batch["code"])[request]
            )
            shortlists.offer(walk[request], ids[position], similarities)
            yield shortlists.as_offers(walks)

    steps = beams.select(
        "node", "code", floor_of(width), explode("fresh").alias("step")
    )
    by_block = steps.groupBy("node", "code", "floor", block_of("step", blocks))
    requests = by_block.agg(collect_list("step").alias("members"))
    placed = graph.links.select("*", block_of("node", blocks))
    linked = deliver(placed.drop("code"), requests, blocks, follow, _REQUEST_SCHEMA)
    return deliver(placed.drop("members"), linked, blocks, measure, OFFER_SCHEMA)


def _located(
    nodes: pa.RecordBatch, requests: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A few requests at a time; for each node that they name, its request and its position among ``nodes``."""
    ids = np.asarray(nodes["node"])
    for batch in requests:
        for part in runs(
            np.cumsum(batch["members"].value_lengths()) // _NODES_PER_STEP
        ):
            named, sizes = flat_lists(batch["members"][part])
            yield batch[part], enumerate_groups(sizes)[0], np.searchsorted(ids, named)


def _cosine(left: str, right: str) -> Column:
    def dot(a: str, b: str) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: zeroifnull(x * y)),
            lit(0.0),
            lambda total, x: total + x,
        )

    return try_divide(dot(left, right), sqrt(dot(left, left)) * sqrt(dot(right, right)))
