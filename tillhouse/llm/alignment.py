"""Smith-Waterman local alignment of two sequences of words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
# Sentinel for words missing from the passage. Word hashes are 32-bit, so it cannot collide with one.
_NO_MATCH_PENALTY = 1 << 32


class Alignment(NamedTuple):
    """The best local alignment's ``score`` and its word range ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end in the item, then in the passage."""
    return align_all([item], passage)[0]


def align_all(items: list[np.ndarray], passage: np.ndarray) -> list[Alignment]:
    """Align each item to the passage as ``align`` does, computing duplicate spans and shared prefixes only once.

    Each cell is encoded as ``score * width + start``, so a single maximum propagates both score and start position.
    The gap penalty is linear, so one cumulative maximum handles all gaps within a row.
    """
    vocabulary = set(passage.tolist())
    spans = [_matchable_span(item, vocabulary) for item in items]
    width = len(passage) + 1
    initial_row = np.arange(width)
    gap_penalties = initial_row * GAP * width
    states, prev_span, alignments = [(initial_row, Alignment(0, 0, 0))], (), {}
    for span in sorted(set(spans)):
        prefix_len = next(
            (i for i, (a, b) in enumerate(zip(prev_span, span)) if a != b),
            len(prev_span),
        )
        del states[prefix_len + 1 :]
        row, best = states[prefix_len]
        for word in span[prefix_len:]:
            cells = np.maximum(initial_row, row + GAP * width)
            cells[1:] = np.maximum(
                cells[1:],
                row[:-1] + np.where(passage == word, MATCH * width, MISMATCH * width),
            )
            row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
            end = int((row // width).argmax())
            score, start = divmod(int(row[end]), width)
            if score > best.score:
                best = Alignment(score, start, end)
            states.append((row, best))
        prev_span, alignments[span] = span, best
    return [alignments[span] for span in spans]


def _matchable_span(item: np.ndarray, vocabulary: set[int]) -> tuple[int, ...]:
    """Mask words missing from ``vocabulary`` and trim them from both ends, which does not affect the alignment."""
    words = [
        word if word in vocabulary else _NO_MATCH_PENALTY for word in item.tolist()
    ]
    positions = [i for i, word in enumerate(words) if word != _NO_MATCH_PENALTY]
    return tuple(words[positions[0] : positions[-1] + 1]) if positions else ()
