"""Test language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.language import (
    identify_languages,
    select_mixtures,
    train_language_model,
)
from tillhouse.llm.tables import read_table

SYLLABLES = {
    "soft": "la le li lo ma me mi",
    "hard": "krk tz grr pft sk",
    "east": "да ну ко ми ра",
}
EXAMPLE_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    return train_language_model(
        create_df(
            spark,
            [*rows, (None, "unlabelled"), ("soft", None), ("digits", "123")],
            EXAMPLE_SCHEMA,
        )
    )


def test_estimates_language_proportions_in_mixed_text(spark, model):
    text_by_lang = {
        lang: generate_text("new", 2000, syllables)
        for lang, syllables in SYLLABLES.items()
    }
    mixtures = [
        {"soft": 1},
        {"hard": 0.7, "soft": 0.3},
        {"east": 0.5, "hard": 0.4, "soft": 0.1},
    ]
    texts = [
        " ".join(
            text_by_lang[lang][: int(5000 * proportion)]
            for lang, proportion in mixture.items()
        )
        for mixture in mixtures
    ]
    for row in identify_languages(create_df(spark, enumerate(texts)), model).collect():
        expected = mixtures[row.doc_id]
        assert row.proportions == pytest.approx(expected, abs=0.03)
        assert (row.lang_pred, row.score) == (
            next(iter(expected)),
            pytest.approx(max(expected.values()), abs=0.03),
        )


def test_adds_language_only_if_likelihood_gain_exceeds_penalty():
    log_likelihoods = np.array([[0.0] * 9 + [-20], [-50.0] * 9 + [0]])
    assert select_mixtures(log_likelihoods, np.array([10]), penalty=10)[
        0
    ].ravel() == pytest.approx([0.9, 0.1])
    assert select_mixtures(log_likelihoods, np.array([10]), penalty=17)[
        0
    ].ravel() == pytest.approx([1, 0])


def test_tie_selects_first_language_with_half_score():
    proportions, score = select_mixtures(np.zeros((2, 3)), np.array([3]), penalty=1)
    assert (proportions.ravel().tolist(), score.tolist()) == ([1, 0], [0.5])


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = (
        generate_text(1, 20_000, SYLLABLES["soft"])
        + " "
        + generate_text(2, 90_000, SYLLABLES["east"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \U0001f950"),
        (None, "KRKTZ"),
        (5, long_mixed_text),
        (6, "Lala"),
        (6, "Lala"),
    ]
    predictions = identify_languages(
        with_conflicting_columns(create_df(spark, rows)), model
    ).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "hard"),
        (5, "east"),
        (6, "soft"),
        (6, "soft"),
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_language_model(create_df(spark, [], EXAMPLE_SCHEMA))
    assert identify_languages(
        create_df(spark, [(1, "words")]), untrained
    ).collect() == [(1, "und", 0, {})]


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    rows = queries.document_languages(spark, corpus_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97
