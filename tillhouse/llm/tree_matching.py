"""Simple tree matching (Yang, "Identifying syntactic differences between two programs", 1991), exact at any size.

A matching depends only on the *shapes* of two trees: their labels, sibling order and hierarchy. Pages repeat a few
shapes many times, so results are memoized per pair of shapes, and identical shapes are matched without a search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np

# Dynamic programming (DP) table rows held in memory at once. Earlier rows are recomputed from their block's first row.
_BLOCK_ROWS = 256

# Aligned children as (left index, right index, matching of their own children).
Matching = list[tuple[int, int, "Matching"]]


class Tree(Protocol):
    label: str
    children: Sequence[Tree]


class _Shape(NamedTuple):
    """A tree's ``label`` and the shape ids of its ``children``."""

    label: str
    children: tuple[int, ...]


def simple_tree_matching(left: Tree, right: Tree) -> tuple[int, Matching]:
    """Return ``(size, matching)`` for the maximum matching of same-label nodes that preserves order and hierarchy.

    Ties are broken in favour of the earliest children.
    """
    matcher = _Matcher()
    return matcher.match(matcher.number(left), matcher.number(right))


class _Matcher:
    """Assigns an id to each distinct shape and memoizes the matching for each pair of ids."""

    def __init__(self):
        self._numbers: dict[_Shape, int] = {}
        self._shapes: list[_Shape] = []
        self._known: dict[tuple[int, int], tuple[int, Matching]] = {}

    def number(self, tree: Tree) -> int:
        shape = _Shape(tree.label, tuple(map(self.number, tree.children)))
        shape_id = self._numbers.setdefault(shape, len(self._shapes))
        if shape_id == len(self._shapes):
            self._shapes.append(shape)
        return shape_id

    def match(self, left: int, right: int) -> tuple[int, Matching]:
        if (left, right) not in self._known:
            left_ids = self._shapes[left].children
            right_ids = self._shapes[right].children
            matches = [
                (i, j, *self.match(left_ids[i], right_ids[j]))
                for i, j in self._pairs(left_ids, right_ids)
            ]
            size = 1 + sum(size for _, _, size, _ in matches)
            self._known[left, right] = size, [
                (i, j, child_matching) for i, j, _, child_matching in matches
            ]
        return self._known[left, right]

    def _pairs(
        self, left: Sequence[int], right: Sequence[int]
    ) -> list[tuple[int, int]]:
        """Align two sequences of child shapes. Identical shapes match optimally, so the common prefix skips the DP.

        Children whose label does not occur on the other side are also excluded from the DP.
        """
        prefix_len = next(
            (index for index, (a, b) in enumerate(zip(left, right)) if a != b),
            min(len(left), len(right)),
        )
        pairs = [(index, index) for index in range(prefix_len)]
        left_labels, right_labels = (
            [self._shapes[shape].label for shape in side[prefix_len:]]
            for side in (left, right)
        )
        if shared := set(left_labels).intersection(right_labels):
            rows, columns = (
                [i for i, label in enumerate(side, prefix_len) if label in shared]
                for side in (left_labels, right_labels)
            )
            best_pairs = self._heaviest_pairs(
                [left[i] for i in rows], [right[j] for j in columns]
            )
            pairs += [(rows[i], columns[j]) for i, j in best_pairs]
        return pairs

    def _heaviest_pairs(
        self, left: list[int], right: list[int]
    ) -> list[tuple[int, int]]:
        """Find the maximum-weight alignment. DP cell ``(i, j)`` is the best size for ``left[:i]`` and ``right[:j]``."""
        shape_to_index: dict[int, int] = {}
        right_indices = np.array(
            [shape_to_index.setdefault(shape, len(shape_to_index)) for shape in right]
        )
        by_label = defaultdict(list)
        for shape in shape_to_index:
            by_label[self._shapes[shape].label].append(shape)

        def compute_block(start: int, row: np.ndarray) -> list[np.ndarray]:
            table, weights = [row], {}
            for shape in left[start : start + _BLOCK_ROWS]:
                if shape not in weights:
                    sizes = np.zeros(len(shape_to_index), np.int32)
                    for right_shape in by_label[self._shapes[shape].label]:
                        sizes[shape_to_index[right_shape]] = self.match(
                            shape, right_shape
                        )[0]
                    weights[shape] = sizes[right_indices]
                prev_row, row = row, row.copy()
                np.maximum.accumulate(
                    np.maximum(prev_row[1:], prev_row[:-1] + weights[shape]),
                    out=row[1:],
                )
                table.append(row)
            return table

        checkpoints, table = {}, [np.zeros(len(right) + 1, np.int32)]
        for start in range(0, len(left), _BLOCK_ROWS):
            checkpoints[start] = table[-1]
            table = compute_block(start, table[-1])

        pairs, i, j = [], len(left), len(right)
        while i and j:
            if i == start:
                start -= _BLOCK_ROWS
                table = compute_block(start, checkpoints[start])
            prev_row, row = table[i - start - 1], table[i - start]
            i -= 1
            if row[j] > prev_row[j]:
                j = int(row.searchsorted(row[j])) - 1
                pairs.append((i, j))
        return pairs[::-1]
