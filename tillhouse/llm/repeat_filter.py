"""Detect possibly duplicated hashes with a pair of Bloom filters.

A hash is added to the seen-twice filter if it is already in the seen-once filter, so there are no false negatives.
All bits for a hash fall in one 64-bit word, so the filters can be partitioned at any word. One task builds each
slice from packed arrays of hashes, and no process needs a whole filter in memory. The seen-twice filter is stored
as a table of small blocks, each folded according to its fill ratio, so its size scales with the number of distinct
duplicates rather than the total hash count. It is broadcast if small enough; otherwise the join shuffles by block.
"""

from __future__ import annotations

import math
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, floor, get, shiftrightunsigned, size

from tillhouse.llm.batches import (
    Batches,
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
)
from tillhouse.llm.tables import get_shuffle_partitions, materialize_join_side

BITS_PER_HASH = 12
BLOCK_WORDS = 1 << 10
# Folding never raises a block's fill ratio above this value, at which the false positive rate is about 0.5%.
MAX_FILL_RATIO = 0.25

# The four lowest 6-bit groups of a hash select its bits within a word; the remaining bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_BATCHES_PER_CHUNK = 200
_MAX_SLICE_BLOCKS = 512


def find_duplicate_candidates(
    df: DataFrame, bits_per_hash: float = BITS_PER_HASH
) -> DataFrame:
    """Return the rows with a duplicated 64-bit ``hash``, plus a few false positives. Scans ``df`` twice."""
    num_words = BLOCK_WORDS * max(
        1, math.ceil(df.count() * bits_per_hash / 64 / BLOCK_WORDS)
    )
    bloom = materialize_join_side(
        build_duplicate_filter(df.select("hash"), num_words), 8 * size("bits")
    )
    word_index = shiftrightunsigned("hash", _WORD_SHIFT) % num_words
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    keyed_df = df.withColumn("_block", floor(word_index / BLOCK_WORDS))
    in_filter = (
        get(bloom["bits"], (word_index % size(bloom["bits"])).cast("int")).bitwiseAND(
            mask
        )
        == mask
    )
    return keyed_df.join(
        bloom, (keyed_df["_block"] == bloom["block"]) & in_filter, "left_semi"
    ).drop("_block")


def build_duplicate_filter(hashes: DataFrame, num_words: int) -> DataFrame:
    """Build a seen-twice filter of ``num_words`` 64-bit words, returning folded ``bits`` per non-empty ``block``."""
    slice_blocks = min(
        math.ceil(num_words / BLOCK_WORDS / get_shuffle_partitions(hashes)),
        _MAX_SLICE_BLOCKS,
    )
    slice_words = slice_blocks * BLOCK_WORDS

    def partition_hashes(batches: Batches) -> Batches:
        """Deduplicate the hashes in each chunk, flag the repeated ones and group them by filter slice."""
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            values, counts = np.unique(
                np.concatenate([batch["hash"] for batch in chunk]), return_counts=True
            )
            slice_ids = _word_index(values, num_words) // slice_words
            order = np.argsort(slice_ids)
            slices, sizes = np.unique(slice_ids, return_counts=True)
            columns = [
                slices,
                to_list_array(values[order], sizes),
                to_list_array(counts[order] > 1, sizes),
            ]
            yield pa.record_batch(columns, ["slice", "hashes", "repeated"])

    def build_slice(group: pa.Table) -> pa.Table:
        (values, sizes), (repeated, _) = flatten_list_array(
            group["hashes"]
        ), flatten_list_array(group["repeated"])
        seen_once, seen_twice = np.zeros((2, slice_words), np.int64)
        columns = (
            _word_index(values, num_words) % slice_words,
            _bit_mask(values),
            repeated,
        )
        for word, mask, is_duplicate in zip(
            *(np.split(column, sizes_to_offsets(sizes)[1:-1]) for column in columns)
        ):
            is_duplicate = is_duplicate | (seen_once[word] & mask == mask)
            np.bitwise_or.at(seen_twice, word[is_duplicate], mask[is_duplicate])
            np.bitwise_or.at(seen_once, word, mask)
        blocks = seen_twice.reshape(slice_blocks, BLOCK_WORDS)
        non_empty = np.flatnonzero(blocks.any(axis=1))
        bits = pa.array(
            [_fold_block(block) for block in blocks[non_empty]], pa.list_(pa.int64())
        )
        return pa.table(
            {
                "block": group["slice"][0].as_py() * slice_blocks + non_empty,
                "bits": bits,
            }
        )

    partitioned = hashes.mapInArrow(
        partition_hashes, "slice long, hashes array<long>, repeated array<boolean>"
    )
    return partitioned.groupBy("slice").applyInArrow(
        build_slice, "block long, bits array<long>"
    )


def _fold_block(block: np.ndarray) -> np.ndarray:
    """Shrink a sparse block by repeatedly ORing its halves. Word ``i`` maps to ``i`` modulo the new length."""
    bits_set = np.bitwise_count(block.view(np.uint64)).sum()
    while len(block) > 1 and bits_set <= MAX_FILL_RATIO * 64 * len(block) / 2:
        block = np.bitwise_or(*np.split(block, 2))
    return block


def _word_index(hashes: np.ndarray, num_words: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> _WORD_SHIFT).astype(np.int64) % num_words


def _bit_mask(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce([1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS])
