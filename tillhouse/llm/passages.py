"""Split texts into passages and extract a fixed-length vector of language-agnostic surface features from each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import enumerate_groups, is_run_start
from tillhouse.llm.characters import (
    alphabet,
    to_code_points,
    extend_ngram_hashes,
    mix_hashes,
    word_bounds,
    hash_words,
)

PASSAGE_CHARS = 400

_SYMBOL, _SPACE, _BREAK, _LETTER, _CAPITAL, _DIGIT, _STOP, _EMPHASIS, _PAUSE = range(9)
_NUM_CHAR_CLASSES = 9
_PUNCTUATION = {
    _BREAK: "\n",
    _STOP: ".。",
    _EMPHASIS: "!?！？",
    _PAUSE: ",;:'\"()-’“”，、",
}
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 32
NUM_FEATURES = _NUM_CHAR_CLASSES**2 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 5
_PASSAGE_BITS = 24


def build_char_class_table() -> np.ndarray:
    """Build the lookup table from code point to character class used by ``extract_passage_features``."""
    symbols = alphabet()
    predicates = (
        np.strings.isspace,
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
    )
    table = np.select(
        [predicate(symbols) for predicate in predicates],
        [_SPACE, _CAPITAL, _LETTER, _DIGIT],
        _SYMBOL,
    ).astype(np.uint8)
    for char_class, chars in _PUNCTUATION.items():
        table[list(map(ord, chars))] = char_class
    return table


def extract_passage_features(
    texts: pa.Array, char_class_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix (passages by ``NUM_FEATURES``) and the number of passages in each text.

    Each text is split evenly into passages of at most ``PASSAGE_CHARS``; a null or empty text has one passage.
    Features are the frequencies of character-class bigrams, word lengths and hashed words, four repetition rates,
    and the passage length. A square-root transform stabilizes the variance across rare and common events.
    """
    code_points, offsets = to_code_points(texts)
    text_lengths = np.diff(offsets)
    passage_counts = -(-text_lengths // PASSAGE_CHARS)
    doc_indices, positions = enumerate_groups(passage_counts)
    passage_lengths = np.diff(
        offsets[doc_indices]
        + positions * text_lengths[doc_indices] // passage_counts[doc_indices],
        append=len(code_points),
    )
    char_passage_ids = np.repeat(np.arange(len(doc_indices)), passage_lengths)

    char_classes = char_class_table.take(code_points, mode="clip")
    starts, ends = word_bounds((char_classes != _SPACE) & (char_classes != _BREAK))
    word_passage_ids = char_passage_ids[starts]
    word_hashes = hash_words(code_points, starts, ends)
    doc_word_hashes = mix_hashes(
        word_hashes + doc_indices[word_passage_ids].astype(np.uint64)
    )
    trigram_hashes = extend_ngram_hashes(
        extend_ngram_hashes(doc_word_hashes, doc_word_hashes), doc_word_hashes
    )

    word_features = np.column_stack(
        [
            _compute_histograms(
                word_passage_ids,
                np.minimum(ends - starts, _WORD_LENGTH_BINS) - 1,
                len(doc_indices),
                _WORD_LENGTH_BINS,
            ),
            _compute_histograms(
                word_passage_ids,
                (word_hashes % _WORD_BUCKETS).astype(np.intp),
                len(doc_indices),
                _WORD_BUCKETS,
            ),
            np.bincount(
                word_passage_ids[~is_run_start(doc_word_hashes)],
                minlength=len(doc_indices),
            ),
            _count_duplicate_hashes(
                mix_hashes(word_hashes + word_passage_ids.astype(np.uint64)),
                word_passage_ids,
                len(doc_indices),
            ),
            _count_duplicate_hashes(
                doc_word_hashes, word_passage_ids, len(doc_indices)
            ),
            _count_duplicate_hashes(
                trigram_hashes,
                word_passage_ids[: len(trigram_hashes)],
                len(doc_indices),
            ),
        ]
    )
    char_features = _compute_histograms(
        char_passage_ids,
        np.roll(char_classes, 1) * _NUM_CHAR_CLASSES + char_classes,
        len(doc_indices),
        _NUM_CHAR_CLASSES**2,
    )
    word_counts = np.maximum(
        np.bincount(word_passage_ids, minlength=len(doc_indices)), 1
    )
    rates = np.column_stack(
        [
            char_features / passage_lengths[:, None],
            word_features / word_counts[:, None],
            passage_lengths / PASSAGE_CHARS,
        ]
    )
    return np.sqrt(rates, dtype=np.float32), passage_counts


def _compute_histograms(
    passage_ids: np.ndarray, values: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        passage_ids * num_bins + values, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)


def _count_duplicate_hashes(
    hashes: np.ndarray, passage_ids: np.ndarray, num_passages: int
) -> np.ndarray:
    """Count previously seen hashes per passage. The passage id is packed into the low bits, so one sort suffices."""
    keys = np.sort(hashes << _PASSAGE_BITS | passage_ids.astype(np.uint64))
    duplicates = keys[~is_run_start(keys >> _PASSAGE_BITS)]
    return np.bincount(
        (duplicates & (1 << _PASSAGE_BITS) - 1).astype(np.intp), minlength=num_passages
    )
