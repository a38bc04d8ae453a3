"""Vectorised code point conversion, character normalisation and word hashing for chunks of text."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import sizes_to_offsets, to_utf8_bytes

# Unicode has no letters or digits at or above this code point, so lookup tables end here and clip higher values.
TABLE_SIZE = 0x34000
# Lookup table sentinel for characters that are neither part of a word nor a word delimiter.
IGNORED = 1
# Combining accents; the soft hyphen, zero-width spaces and joiners, direction marks and the byte order mark.
_IGNORABLE_CODE_POINTS = [
    *range(0x300, 0x370),
    0xAD,
    *range(0x200B, 0x2010),
    0x2060,
    0xFEFF,
]
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class CodePoints(NamedTuple):
    """Concatenated code points, where text ``i`` is ``points[offsets[i]:offsets[i + 1]]``.

    A newline is appended to each text, so none is empty.
    """

    points: np.ndarray
    offsets: np.ndarray


def to_code_points(texts: pa.Array) -> CodePoints:
    """Decode texts to code points, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    decoded = [text.decode(errors="replace") + "\n" for text in to_utf8_bytes(texts)]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return CodePoints(code_points, sizes_to_offsets([len(text) for text in decoded]))


def alphabet() -> np.ndarray:
    """Return every character covered by the lookup tables, in code point order."""
    return np.arange(TABLE_SIZE, dtype=np.uint32).view("U1")


def build_case_folding_table(keep_digits: bool) -> np.ndarray:
    """Build a table mapping letters to lower case, digits to themselves if ``keep_digits``, and the rest to 0."""
    chars = alphabet()
    is_word_char = (
        np.strings.isalnum(chars) if keep_digits else np.strings.isalpha(chars)
    )
    is_upper = np.strings.isupper(chars)
    chars[is_upper] = np.strings.lower(chars[is_upper])
    return chars.view(np.uint32) * is_word_char


def build_normalisation_table() -> np.ndarray:
    """Build a case folding table that keeps digits and normalises accented, full-width and styled characters."""
    table = build_case_folding_table(keep_digits=True)
    ignorable_map = dict.fromkeys(_IGNORABLE_CODE_POINTS)
    for char in filter(
        unicodedata.decomposition, map(chr, np.flatnonzero(table).tolist())
    ):
        normalised = unicodedata.normalize("NFKD", char).translate(ignorable_map)
        if len(normalised) == 1:
            table[ord(char)] = table[ord(normalised)]
    table[_IGNORABLE_CODE_POINTS] = IGNORED
    return table


def word_bounds(is_word_char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end (exclusive) offsets of each run of true values. The last value must be false."""
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    return boundaries[::2], boundaries[1::2]


def hash_words(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each range using prefix sums. Each hash depends only on the content."""
    powers = np.cumprod(np.full(len(code_points) + 1, _ODD_MULTIPLIER, np.uint64))
    prefix_sums = np.zeros(len(powers), np.uint64)
    np.cumsum(code_points * powers[:-1], out=prefix_sums[1:])
    # Scale every range up to the highest power, then divide by that power to make the hash position-independent.
    mod_inverse = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(code_points) - starts]
        * mod_inverse
    )


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Compute all (n + 1)-gram hashes from the n-gram and word hashes of the same sequence."""
    return (
        mix_hashes(ngram_hashes[:-1])
        + word_hashes[len(word_hashes) - len(ngram_hashes) + 1 :]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that every output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_ODD_MULTIPLIER)
    return hashes ^ (hashes >> 29)
