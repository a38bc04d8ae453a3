"""Test neighbour graph construction and search against brute-force k-NN."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import create_df, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.graph_search import nearest_neighbours
from tillhouse.llm.neighbour_graph import build_graph
from tillhouse.llm.recall import search_with_target_recall
from tillhouse.llm.tables import read_table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows, query_rows, k=5):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    for query_id, query in query_rows:
        query = np.array(query, np.float32).astype(float)
        scores = (vectors * query).sum(axis=1) / (
            np.linalg.norm(vectors, axis=1) * np.linalg.norm(query)
        )
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, start=1)
        )


def test_recall_for_indexed_and_unseen_queries_with_heavily_duplicated_vector(
    shuffling_spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 16))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    query_rows = rows[::100] + [
        (-n, rng.normal(size=16).tolist()) for n in range(1, 40)
    ]
    graph = build_graph(create_df(shuffling_spark, rows, VECTOR_SCHEMA), degree=10)
    assert (
        graph.nodes.count() == 4001
        and graph.links.selectExpr("max(size(members))").first()[0] <= 21
    )
    result = nearest_neighbours(
        graph, create_df(shuffling_spark, query_rows, VECTOR_SCHEMA), beam_width=64
    )
    actual = {row[:3] for row in result.collect()}
    for query_group in (query_rows[:60], query_rows[60:]):
        assert (
            np.mean([row[:3] in actual for row in brute_force_knn(rows, query_group)])
            >= 0.9
        )
    assert {(300, rank, 3 * rank - 3) for rank in range(1, 6)} <= actual


def test_logs_low_recall_and_widens_beam_to_reach_target(spark, caplog):
    rng = np.random.default_rng(2)
    rows = list(enumerate(rng.normal(size=(1500, 48)).tolist()))
    query_rows = [(-n, rng.normal(size=48).tolist()) for n in range(1, 61)]
    graph = build_graph(create_df(spark, rows, VECTOR_SCHEMA), degree=8)
    query_df = create_df(spark, query_rows, VECTOR_SCHEMA)
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(rows, query_rows)
    }

    narrow = search_with_target_recall(
        graph, query_df, beam_width=32, max_beam_width=32
    )
    assert narrow.recall < 0.9 and "higher degree" in caplog.text
    widened = search_with_target_recall(graph, query_df, min_recall=0.9, beam_width=32)
    assert widened.recall >= 0.9 and 32 < widened.beam_width < len(rows)
    for result in (narrow, widened):
        actual = set(result.neighbours.select("query_id", "vec_id").collect())
        assert result.recall == pytest.approx(
            len(actual & ground_truth) / len(ground_truth)
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (3, [1, 0]),
        (4, [-1e38, 1e-38]),
        (5, [0, 1e-40]),
    ]
    invalid_rows = [
        *enumerate(
            [None, [0, 0], [1, None], [1, math.nan], [math.inf, 1], []], start=6
        ),
        (None, [1, 1]),
    ]
    df = with_conflicting_columns(
        create_df(
            spark,
            [*valid_rows, valid_rows[0], *invalid_rows, (12, [-3])],
            VECTOR_SCHEMA,
        )
    )
    graph = build_graph(df)
    padded_rows = [*valid_rows, (12, [-3, 0])]
    assert_same_rows(
        nearest_neighbours(graph, df, k=9), brute_force_knn(padded_rows, padded_rows, 9)
    )
    with pytest.raises(ValueError, match="max_results"):
        nearest_neighbours(graph, df, k=17)


def test_query_matches_brute_force_on_small_table(spark, corpus_dir):
    rows = (
        read_table(spark, corpus_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn(rows, [row for row in rows if row.vec_id % 50 == 0])
    assert_same_rows(queries.similar_embeddings(spark, corpus_dir), expected)
