"""Identify the languages of a document, and their proportions, with a mixture model over character n-grams.

Based on Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual documents" (2014).
A text is modelled as a bag of short monolingual spans. Expectation-maximisation estimates the mixture weights for
a set of languages, and languages are added greedily while the penalised likelihood improves.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm.batches import Batches, enumerate_groups, map_texts, sizes_to_offsets
from tillhouse.llm.characters import to_code_points, build_case_folding_table
from tillhouse.llm.tables import select_text_columns

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 3, 5)
SPAN_CHARS = 32
# Log-likelihood gain required to add a language, on top of half the logarithm of the number of spans.
LANGUAGE_PENALTY = 8.0

# These two limits cap the model at 200 MB, since it is held on the driver and broadcast.
BUCKET_BITS = 17
MAX_LANGUAGES = 400

_NUM_BUCKETS = 1 << BUCKET_BITS
_MAX_LANGUAGES_IN_MEMORY = 100
_SMOOTHING = 0.02
_EM_STEPS = 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Log-probabilities of the hashed n-grams, with one row for each of the sorted ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text`` per ``lang``.

    Rows with no language or no letters are ignored.
    """

    def count_ngrams(batches: Batches) -> Batches:
        folding_table = build_case_folding_table(keep_digits=False)
        counts_by_language: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(_NUM_BUCKETS, np.int64)
        )
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                ngrams, _ = _hash_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    folding_table,
                )
                counts_by_language[language.as_py()] += np.bincount(
                    ngrams.ravel(), minlength=_NUM_BUCKETS
                )
                if len(counts_by_language) > _MAX_LANGUAGES_IN_MEMORY:
                    yield _counts_to_batch(*counts_by_language.popitem())
        yield from starmap(_counts_to_batch, counts_by_language.items())

    def estimate_log_probabilities(counts: pa.Table) -> pa.Table:
        frequencies = np.bincount(counts["bucket"], counts["n"], _NUM_BUCKETS) / np.sum(
            counts["n"]
        )
        weights = np.log(
            (1 - _SMOOTHING) * frequencies + _SMOOTHING / _NUM_BUCKETS
        ).astype(np.float32)
        return pa.table({"lang": counts["lang"][:1], "weights": [weights.tobytes()]})

    labelled = examples.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = map_texts(
        labelled, count_ngrams, "lang string, bucket long, n long"
    )
    counts = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # After aggregation, each language has at most one row per bucket regardless of its document count.
    rows = sorted(
        counts.groupBy("lang")
        .applyInArrow(estimate_log_probabilities, "lang string, weights binary")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it really a column of languages?"
        )
    weights = np.frombuffer(b"".join(row.weights for row in rows), np.float32).reshape(
        len(rows), _NUM_BUCKETS
    )
    return LanguageModel([row.lang for row in rows], weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Return ``doc_id``, the dominant language ``lang_pred``, its ``score`` and language ``proportions`` per row.

    The score is the dominant language's proportion times the probability that no language outside the mixture
    fits the text better. Ties are broken alphabetically. The prediction is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Batches) -> Batches:
        languages, log_probabilities = broadcast_model.value
        labels = pa.array([UNDETERMINED, *languages])
        folding_table = build_case_folding_table(keep_digits=False)
        for batch in batches:
            log_likelihoods, span_counts = _span_log_likelihoods(
                batch["text"], log_probabilities, folding_table
            )
            # Row 0 is "undetermined" and stays zero, so argmax selects it only when every language has zero weight.
            weights = np.zeros((len(labels), len(batch)))
            scores = np.zeros(len(batch))
            if log_likelihoods.size:
                weights[1:, span_counts > 0], scores[span_counts > 0] = select_mixtures(
                    log_likelihoods, span_counts[span_counts > 0], penalty
                )
            doc_indices, language_indices = np.nonzero(weights.T)
            offsets = sizes_to_offsets(np.count_nonzero(weights, axis=0)).astype(
                np.int32
            )
            proportions = pa.MapArray.from_arrays(
                offsets,
                labels.take(language_indices),
                pa.array(weights[language_indices, doc_indices]),
            )
            columns = [
                batch["doc_id"],
                labels.take(weights.argmax(axis=0)),
                scores,
                proportions,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "lang_pred", "score", "proportions"]
            )

    schema = (
        "doc_id long, lang_pred string, score double, proportions map<string,double>"
    )
    return map_texts(select_text_columns(docs), predict, schema)


def select_mixtures(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixture weights (languages by documents) and scores, choosing languages by greedy forward selection.

    ``log_likelihoods`` is languages by spans, with ``span_counts[i]`` consecutive columns for document ``i``. Each
    mixture starts with the most likely language, then repeatedly tries the language with the largest total gain
    on the spans it fits better, until the fitted gain no longer exceeds the penalty for adding it.
    """
    doc_indices = np.arange(len(span_counts))
    span_to_doc = np.repeat(np.arange(len(span_counts)), span_counts)
    monolingual_loglik = _sum_per_document(log_likelihoods, span_counts)
    best_language = monolingual_loglik.argmax(axis=0)
    weights = np.zeros_like(monolingual_loglik)
    weights[best_language, doc_indices] = 1
    mixture_loglik = log_likelihoods[
        best_language[span_to_doc], np.arange(len(span_to_doc))
    ]
    min_gain = penalty + np.log(span_counts) / 2

    active_docs = np.ones(len(span_counts), bool)
    while True:
        potential_gain = np.where(
            weights > 0,
            -np.inf,
            _sum_per_document(
                np.maximum(log_likelihoods - mixture_loglik, 0), span_counts
            ),
        )
        active_docs &= potential_gain.max(axis=0) > min_gain
        if not active_docs.any():
            break
        language_mask = weights > 0
        active_spans = active_docs[span_to_doc]
        language_mask[potential_gain.argmax(axis=0), doc_indices] = True
        new_weights = weights.copy()
        new_mixture_loglik = mixture_loglik.copy()
        new_weights[:, active_docs], new_mixture_loglik[active_spans] = (
            _fit_mixture_weights(
                log_likelihoods[:, active_spans],
                span_counts[active_docs],
                language_mask[:, active_docs],
            )
        )
        active_docs &= (
            _sum_per_document(new_mixture_loglik - mixture_loglik, span_counts)
            > min_gain
        )
        weights = np.where(active_docs, new_weights, weights)
        mixture_loglik = np.where(
            active_docs[span_to_doc], new_mixture_loglik, mixture_loglik
        )

    alternative_odds = np.exp(
        np.where(
            weights > 0,
            -np.inf,
            monolingual_loglik - _sum_per_document(mixture_loglik, span_counts),
        )
    ).sum(axis=0)
    return weights, np.minimum(weights.max(axis=0), 1) / (1 + alternative_odds)


def _fit_mixture_weights(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the weights of each document's selected languages and each span's log-likelihood."""
    masked_loglik = np.where(
        np.repeat(language_mask, span_counts, axis=1), log_likelihoods, -np.inf
    )
    max_loglik = masked_loglik.max(axis=0)
    scaled_likelihoods = np.exp(masked_loglik - max_loglik)
    weights = language_mask / language_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = scaled_likelihoods * np.repeat(weights, span_counts, axis=1)
        weights = (
            _sum_per_document(joint / joint.sum(axis=0), span_counts) / span_counts
        )
    return weights, max_loglik + np.log(
        (scaled_likelihoods * np.repeat(weights, span_counts, axis=1)).sum(axis=0)
    )


def _counts_to_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "n": counts[buckets],
        }
    )


def _sum_per_document(values: np.ndarray, span_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, sizes_to_offsets(span_counts)[:-1], axis=-1)


def _span_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's log-likelihood per language, averaged over n-gram orders, and the span count per text."""
    ngrams, sizes = _hash_ngrams(texts, folding_table)
    span_counts = -(-sizes // SPAN_CHARS)
    doc_indices, span_indices = enumerate_groups(span_counts)
    span_starts = (
        sizes_to_offsets(sizes)[doc_indices]
        + span_indices * sizes[doc_indices] // span_counts[doc_indices]
    )
    log_likelihoods = np.zeros((len(log_probabilities), len(span_starts)))
    for row, language_log_probs in zip(log_likelihoods, log_probabilities):
        row[:] = np.add.reduceat(
            language_log_probs.take(ngrams).sum(axis=0), span_starts
        ) / len(NGRAM_ORDERS)
    return log_likelihoods, span_counts


def _hash_ngrams(
    texts: pa.Array, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams that end at each letter or word end.

    Returns the hash buckets (orders by positions) and the position count per text. An n-gram never extends back
    past the start of its word.
    """
    code_points, offsets = to_code_points(texts)
    letters = folding_table.take(code_points, mode="clip")
    follows_letter = np.roll(letters, 1) != 0
    positions = np.flatnonzero((letters != 0) | follows_letter)
    hashes, buckets = np.zeros_like(letters), []
    for order in range(1, max(NGRAM_ORDERS) + 1):
        hashes = (
            np.roll(hashes, 1) * follows_letter + letters + np.uint32(order << 24)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if order in NGRAM_ORDERS:
            buckets.append(hashes[positions] >> (32 - BUCKET_BITS))
    return np.array(buckets, np.intp), np.diff(np.searchsorted(positions, offsets))
