"""Tests for the quality model's gradients, attention weights and accuracy on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm import attention, quality, queries
from tillhouse.llm.passages import build_char_class_table, extract_passage_features
from tillhouse.llm.tables import read_table

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic low-quality text.
SPAM = " BUY!!! NOW$$$" * 40


def make_document(seed, has_spam):
    return (
        generate_text(seed, 50 + seed % 5 * 100)
        + SPAM * has_spam
        + " "
        + generate_text(-seed, 450 - seed % 5 * 100)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_df(
        spark,
        [
            *((n, make_document(n, n % 2)) for n in [0, *range(80)]),
            (None, "no id"),
            (90, None),
        ],
    )
    labels = [
        *((n, 1 - n % 2) for n in range(80)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (90, 0),
        (999, 1),
    ]
    return quality.train_quality_model(
        with_conflicting_columns(docs_df), create_df(spark, labels, LABEL_SCHEMA)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in attention.init_weights(3, rng).items()
    }
    instances = rng.normal(size=(8, 3))
    bag_sizes = np.array([1, 4, 3])
    labels = np.array([1.0, 0, 1])

    def compute_loss(name, delta):
        probability = attention.forward(
            {**weights, name: weights[name] + delta}, instances, bag_sizes
        ).probability
        return -np.mean(np.log(np.where(labels, probability, 1 - probability)))

    for name, gradient in attention.compute_gradients(
        weights, instances, bag_sizes, labels
    ).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_features_do_not_depend_on_neighbouring_texts():
    texts = ["a a a b", None, "b a a a b", generate_text(1, 300), "", "a", "a"]
    char_classes = build_char_class_table()
    unbatched_features = [
        extract_passage_features(pa.array([text], pa.string()), char_classes)[0]
        for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts), char_classes)[0],
        np.concatenate(unbatched_features),
    )


def test_attention_concentrates_on_spam_passage(spark, model):
    texts = [generate_text("clean", 1500), generate_text("clean", 1500) + SPAM]
    clean_row, spam_row = (
        quality.score_quality(create_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert spam_row.score < 0.3 and clean_row.score > 0.9
    assert (
        sum(spam_row.attention) == pytest.approx(1)
        and sum(spam_row.attention[-2:]) > 0.5
    )


def test_scores_and_filters_edge_case_rows_preserving_columns(spark, model):
    clean_text = make_document(101, 0)
    rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (4, clean_text),
        (4, clean_text),
        (5, generate_text(5, 150_000)),
        (6, SPAM),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    scores = dict(
        quality.score_quality(docs_df, model).select("doc_id", "score").collect()
    )
    assert scores[1] == pytest.approx(scores[2], abs=1e-6) and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [[None], [4], [4], [5]])


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    monkeypatch.setattr(
        attention, "fit", lambda instances, bag_sizes, labels: bag_sizes.tolist()
    )
    docs_df = create_df(spark, [(n, f"{n:0500}") for n in range(30)])
    labels_df = create_df(spark, [(n, 1) for n in range(30)], LABEL_SCHEMA)
    assert quality.train_quality_model(docs_df, labels_df, max_documents=3) == [2] * 3
    assert quality.train_quality_model(docs_df, labels_df, max_passages=9) == [2] * 4


def test_score_defaults_to_half_without_labels(spark):
    docs_df = create_df(spark, [(1, "text")])
    assert (
        quality.score_quality(
            docs_df,
            quality.train_quality_model(docs_df, create_df(spark, [], LABEL_SCHEMA)),
        )
        .first()
        .score
        == 0.5
    )


def test_held_out_accuracy_meets_threshold(spark, corpus_dir):
    rows = (
        queries.document_quality(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )
