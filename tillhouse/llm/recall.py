"""Measure the recall of a graph search against brute force, and widen its beam until the recall suffices.

The beam that a given recall takes grows with the table and with the vectors' intrinsic dimension, so no fixed
width serves all tables. A bounded sample of the queries, the *probes*, is compared with every node in one pass.
Its exact answers only judge the search; every returned row comes from the graph.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillhouse.llm.batches import Batches
from tillhouse.llm.graph_blocks import unit_rows
from tillhouse.llm.graph_search import BEAM_WIDTH, best_rows, nearest_neighbours
from tillhouse.llm.neighbour_graph import NeighbourGraph, usable_vectors
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

PROBES = 256
# Asked of the probes; it leaves room for their sampling error above a true recall of 0.9.
MIN_RECALL = 0.95
# Bounds a walk's state to about 200 KB.
MAX_BEAM_WIDTH = 1 << 14
_ROUNDING = 1e-12


class Search(NamedTuple):
    """The ``neighbours`` found with a beam of ``beam_width``, and their ``recall`` on the probes."""

    neighbours: DataFrame
    beam_width: int
    recall: float


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    min_recall: float = MIN_RECALL,
    beam_width: int = BEAM_WIDTH,
    max_beam_width: int = MAX_BEAM_WIDTH,
    probes: int = PROBES,
) -> Search:
    """``nearest_neighbours`` with ``beam_width`` doubled as often as the ``probes`` need to reach ``min_recall``.

    Wider beams are tried on the probes alone, so all queries are searched at most twice. If even a beam of
    ``max_beam_width`` or of the whole graph falls short, its rows are returned with a warning. Without any query
    that has a neighbour, the recall is 1.
    """
    found = materialize(nearest_neighbours(graph, queries, k, beam_width))
    sample = materialize(
        usable_vectors(queries).orderBy(xxhash64("vec_id"), "vector").limit(probes)
    )
    exact = materialize(_exact_neighbours(graph, sample.toArrow(), k))
    asked = sample.withColumnRenamed("vector", "embedding")

    width = beam_width
    widest = min(max_beam_width, graph.nodes.count())
    recall = recall_of(found, exact)
    while recall < min_recall and width < widest:
        width = min(2 * width, widest)
        recall = recall_of(nearest_neighbours(graph, asked, k, width), exact)
    if recall < min_recall:
        log.warning(
            "recall is only %.3f with a beam of %d; build the graph with a higher degree",
            recall,
            width,
        )
    return Search(
        found if width == beam_width else nearest_neighbours(graph, queries, k, width),
        width,
        recall,
    )


def recall_of(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that were ``found``. A row that ties with the last one is as good."""
    wanted = exact.groupBy("query_id").agg(F.min("score").alias("lowest"))
    hits = found.join(wanted, "query_id").filter(
        col("score") >= col("lowest") - _ROUNDING
    )
    total = exact.count()
    return hits.count() / total if total else 1.0


def _exact_neighbours(graph: NeighbourGraph, probes: pa.Table, k: int) -> DataFrame:
    """Each batch of nodes names its ``k + 1`` nearest for every probe, as one of them may be the probe's own."""
    ids = np.asarray(probes["vec_id"])
    directions = unit_rows(probes["vector"], graph.dimensions)

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            scores = directions @ unit_rows(batch["vector"], directions.shape[1]).T
            places = min(k + 1, len(batch))
            nearest = np.argpartition(scores, -places)[:, -places:]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(ids, places),
                    "vec_ids": batch["vec_ids"].take(nearest.ravel()),
                    "score": np.take_along_axis(scores, nearest, axis=1).ravel(),
                }
            )

    return best_rows(
        graph.nodes.mapInArrow(
            compare, "query_id long, vec_ids array<long>, score double"
        ),
        k,
    )
