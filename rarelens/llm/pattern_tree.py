"""An array-backed frequent-pattern tree (FP-tree; Han, Pei and Yin, 2000) for one batch of rows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rarelens.llm.texts import counts_to_offsets

ROOT = -1


class PatternTree(NamedTuple):
    """Per-node arrays: ``parent``, total row ``weight``, and an ``entry`` index into the items."""

    parent: np.ndarray
    weight: np.ndarray
    entry: np.ndarray

    def lineages(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (node, ancestor) pairs as arrays, moving up one level at a time."""
        nodes = np.arange(len(self.parent))
        ancestors = self.parent
        while (has_ancestor := ancestors != ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield nodes, ancestors
            ancestors = self.parent[ancestors]


def build_pattern_tree(
    items: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> PatternTree:
    """Build a tree from concatenated non-empty rows of small integers, weighted by ``weights``.

    Rows with a common prefix share nodes. All rows are inserted together, one level at a time.
    """
    offsets = counts_to_offsets(lengths)
    n_items = items.max() + 1
    rows = np.arange(len(lengths))
    parents = np.full(len(lengths), ROOT)
    levels, n_nodes = [], 0
    for depth in range(lengths.max()):
        is_active = lengths[rows] > depth
        rows = rows[is_active]
        parents = parents[is_active]
        entries = offsets[rows] + depth
        edges = parents * n_items + items[entries]
        _, first_idx, child_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        node_weights = np.zeros(len(first_idx), np.int64)
        np.add.at(node_weights, child_idx, weights[rows])
        levels.append((parents[first_idx], node_weights, entries[first_idx]))
        parents = n_nodes + child_idx
        n_nodes = n_nodes + len(first_idx)
    return PatternTree(*map(np.concatenate, zip(*levels)))
