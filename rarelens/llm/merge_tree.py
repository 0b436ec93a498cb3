"""Byte-pair encoding (BPE) merges, using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds ``rank * width + i`` for the pair that starts at symbol ``i``, and each internal
node holds the minimum of its children, so the root is the leftmost pair of lowest rank. A merge
updates three leaves and their paths to the root, so a word of n symbols takes O(n log n).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rarelens.llm.texts import expand_counts, counts_to_offsets

# Words up to this width are merged in vectorised batches, with one array operation per step.
# Longer words are too rare to amortise the overhead, so they are merged one at a time.
LOCKSTEP_WIDTH = 256

_REMOVED = -1
_NO_RANK = 2**30


class Merges:
    """BPE merge rules, given as ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        pairs = sorted(self._rank)
        self._pairs = np.array([left << 32 | right for left, right in pairs] + [2**62])
        self._pair_ranks = np.array([self._rank[pair] for pair in pairs] + [_NO_RANK])

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word ``symbols[offsets[i]:offsets[i + 1]]``; return tokens and new offsets."""
        tokens = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        widths = 2 ** np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            word_indices = np.flatnonzero(widths == width)
            row, column = expand_counts(lengths[word_indices])
            positions = offsets[word_indices][row] + column
            # The extra last column is a sentinel neighbour for both ends of a word.
            grid = np.full((len(word_indices), width + 1), _REMOVED)
            grid[row, column] = tokens[positions]
            if width <= LOCKSTEP_WIDTH:
                self._merge_side_by_side(grid)
            else:
                grid = np.array([self._merge_alone(word.tolist()) for word in grid])
            tokens[positions] = grid[row, column]
        is_present = tokens != _REMOVED
        return tokens[is_present], counts_to_offsets(is_present)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _merge_side_by_side(self, grid: np.ndarray) -> None:
        n, width = len(grid), grid.shape[1] - 1
        next_pos = np.tile(np.arange(1, width + 2), (n, 1))
        prev_pos = next_pos - 2
        trees = np.empty((n, 2 * width), np.int64)
        trees[:, width:] = self._ranks(grid[:, :-1], grid[:, 1:]) * width + np.arange(
            width
        )
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        nodes = trees.ravel()

        def update_leaf(rows, leaf, rank):
            base = rows * (2 * width)
            node = leaf + width
            value = rank * width + leaf
            nodes[base + node] = value
            for _ in range(width.bit_length() - 1):
                value = np.minimum(value, nodes[base + (node ^ 1)])
                node = node >> 1
                nodes[base + node] = value

        rows = np.arange(n)
        while len(rows := rows[trees[rows, 1] < _NO_RANK * width]):
            rank, pos = np.divmod(trees[rows, 1], width)
            merged = self._merged[rank]
            removed_pos = next_pos[rows, pos]
            left_pos = prev_pos[rows, pos]
            right_pos = next_pos[rows, removed_pos]
            grid[rows, pos], grid[rows, removed_pos] = merged, _REMOVED
            next_pos[rows, pos], prev_pos[rows, right_pos] = right_pos, pos
            update_leaf(rows, removed_pos, _NO_RANK)
            update_leaf(rows, pos, self._ranks(merged, grid[rows, right_pos]))
            has_left = left_pos >= 0
            left = grid[rows[has_left], left_pos[has_left]]
            update_leaf(
                rows[has_left], left_pos[has_left], self._ranks(left, merged[has_left])
            )

    def _merge_alone(self, word: list[int]) -> list[int]:
        width = len(word) - 1
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))

        def get_leaf_value(pos):
            return (
                self._rank.get((word[pos], word[next_pos[pos]]), _NO_RANK) * width + pos
            )

        tree = [0] * width + [get_leaf_value(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < _NO_RANK * width:
            rank, pos = divmod(tree[1], width)
            removed_pos = next_pos[pos]
            word[pos], word[removed_pos] = int(self._merged[rank]), _REMOVED
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for leaf in (removed_pos, pos, max(prev_pos[pos], 0)):
                node, value = leaf + width, get_leaf_value(leaf)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return word
