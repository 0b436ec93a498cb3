"""A metric tree that partitions space into cells around pivots, with bounds for pruning a search.

Each node assigns a point to the child with the nearest pivot, so cells follow the data's clusters
across all dimensions. A search prunes a child if the query is too far from the bisector between
that child's pivot and the query's nearest pivot, or from the child's bounding ball (Uhlmann, 1991).
Every bound includes a rounding tolerance, and a bound that overflows prunes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_STEPS = 4
_SCORE_BATCH_SIZE = 2**21
_ROUNDING_TOLERANCE = 1e-12


class Split(NamedTuple):
    """The ``pivots`` of a node's children, centred on ``origin`` and divided by ``unit``."""

    origin: np.ndarray
    unit: float
    pivots: np.ndarray

    def localise(self, vectors: np.ndarray) -> np.ndarray:
        return np.nan_to_num(vectors - self.origin) / self.unit

    def in_reach(
        self, vectors: np.ndarray, radii: np.ndarray, extents: np.ndarray
    ) -> np.ndarray:
        """Return a (query, child) mask of children that may contain a point within the radius."""
        points = self.localise(vectors)
        pivots = self.pivots
        # Values below 1e-162 underflow when squared, so points that close are treated as equal.
        radii = (radii[:, None] * (1 + _ROUNDING_TOLERANCE) + 1e-150) / self.unit
        scores = _distance_scores(points, pivots)
        sq_norms = (points * points).sum(axis=1, keepdims=True)
        max_pivot_sq_norm = (pivots * pivots).sum(axis=1).max()
        tol = _ROUNDING_TOLERANCE * (max_pivot_sq_norm + sq_norms + radii**2)

        nearest, inverse = np.unique(scores.argmin(axis=1), return_inverse=True)
        pivot_dist = _distance_scores(pivots[nearest], pivots) + (
            pivots[nearest] ** 2
        ).sum(axis=1, keepdims=True)
        pivot_dist = np.sqrt(pivot_dist + _ROUNDING_TOLERANCE * max_pivot_sq_norm)[
            inverse
        ]
        beyond_bisector = (
            scores - scores.min(axis=1, keepdims=True) > 2 * radii * pivot_dist + tol
        )
        beyond_ball = scores + sq_norms > (radii + extents) ** 2 + tol
        return ~(beyond_bisector | beyond_ball)


class PivotTree:
    """A pivot tree with nodes numbered from 0. The first ``n_roots`` are roots; leaves are cells."""

    def __init__(self, n_roots: int = 1) -> None:
        self.parents = [-1] * n_roots
        self.splits: dict[int, Split] = {}
        self.first_child: dict[int, int] = {}

    def children(self, node: int) -> range:
        first = self.first_child[node]
        return range(first, first + len(self.splits[node].pivots))

    def graft(self, cell: int, splits: list[tuple]) -> None:
        """Expand a leaf cell into the subtree returned by ``split_sample``."""
        node_ids = [cell]
        for node, *split in splits:
            parent = node_ids[node]
            self.splits[parent], self.first_child[parent] = Split(*split), len(
                self.parents
            )
            node_ids += self.children(parent)
            self.parents += [parent] * len(self.children(parent))

    def cells(self, root: int) -> Iterator[int]:
        """Yield the cells under ``root`` depth-first, which keeps nearby cells together."""
        stack = [root]
        while stack:
            if (node := stack.pop()) in self.splits:
                stack += reversed(self.children(node))
            else:
                yield node

    def descend(self, roots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return each point's leaf cell by descending from its root."""
        node_ids = roots.copy()
        stack = _group_by_value(np.arange(len(roots)), roots)
        with np.errstate(all="ignore"):
            while stack:
                node, indices = stack.pop()
                if split := self.splits.get(node):
                    nearest = _find_nearest_pivots(
                        split.localise(vectors[indices]), split.pivots
                    )
                    node_ids[indices] = self.first_child[node] + nearest
                    stack += _group_by_value(indices, node_ids[indices])
        return node_ids

    def extent(self, cell: int, vectors: np.ndarray) -> float:
        """Return the maximum distance from a cell's pivot to its points, in its parent's unit."""
        if (parent := self.parents[cell]) < 0:
            return math.inf
        split = self.splits[parent]
        with np.errstate(all="ignore"):
            offsets = (
                split.localise(vectors) - split.pivots[cell - self.first_child[parent]]
            )
            return float(np.linalg.norm(offsets, axis=1).max())

    def cells_in_reach(
        self, root: int, vectors: np.ndarray, radii: np.ndarray, extents: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each unpruned cell with the indices of its query points, in ``cells`` order.

        ``extents`` holds the bounding radius of every node, or infinity if unknown.
        """
        stack = [(root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node not in self.splits:
                yield node, indices
                continue
            split, children = self.splits[node], self.children(node)
            with np.errstate(all="ignore"):
                mask = split.in_reach(
                    vectors[indices], radii[indices], extents[children]
                ).T
            candidates = np.flatnonzero(mask.any(axis=1))[::-1]
            stack += [(children[child], indices[mask[child]]) for child in candidates]


def split_sample(sample: np.ndarray, per_cell: float) -> list[tuple]:
    """Partition a sample into cells of about ``per_cell`` points, as ``(node, *split)`` tuples."""
    splits, stack, n_nodes = [], [(0, sample)], 1
    with np.errstate(all="ignore"):
        while stack:
            node, vectors = stack.pop()
            split = _fit_kmeans(vectors, max(2, math.ceil(len(vectors) / per_cell)))
            parts = _group_by_value(
                vectors, _find_nearest_pivots(split.localise(vectors), split.pivots)
            )
            if len(parts) > 1:
                splits.append((node, *split))
                stack += [
                    (n_nodes + i, part)
                    for i, part in parts
                    if len(part) > 1.5 * per_cell
                ]
                n_nodes += len(split.pivots)
    return splits


def _fit_kmeans(vectors: np.ndarray, n_pivots: int) -> Split:
    """Run a few Lloyd iterations with k-means++ seeding (Arthur and Vassilvitskii, 2007)."""
    origin = np.quantile(vectors, 0.5, axis=0, method="lower")
    split = Split(
        origin, np.abs(np.nan_to_num(vectors - origin)).max() or 1.0, vectors[:0]
    )
    points = split.localise(vectors)
    rng = np.random.default_rng(len(vectors))
    sq_norms = (points * points).sum(axis=1)
    seeds = [rng.integers(len(points))]
    min_sq_dist = np.full(len(points), np.inf)
    while len(seeds) < n_pivots:
        min_sq_dist = np.clip(
            _distance_scores(points, points[seeds[-1:]])[:, 0] + sq_norms,
            0,
            min_sq_dist,
        )
        if min_sq_dist.max() < _ROUNDING_TOLERANCE:
            break
        seeds.append(rng.choice(len(points), p=min_sq_dist / min_sq_dist.sum()))
    pivots = points[seeds]
    for _ in range(_LLOYD_STEPS):
        clusters = _group_by_value(points, _find_nearest_pivots(points, pivots))
        pivots = np.array([members.mean(axis=0) for _, members in clusters])
    return split._replace(pivots=_order_by_nearest_neighbour(pivots))


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by a greedy nearest-neighbour traversal, starting from the outermost."""
    scores = _distance_scores(pivots, pivots)
    order = [np.linalg.norm(pivots, axis=1).argmax()]
    while len(order) < len(pivots):
        scores[:, order[-1]] = np.inf
        order.append(scores[order[-1]].argmin())
    return pivots[order]


def _distance_scores(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return squared point-to-pivot distances minus each point's squared norm."""
    scores = points @ (-2 * pivots.T)
    scores += (pivots * pivots).sum(axis=1)
    return scores


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, 1 + len(points) * len(pivots) // _SCORE_BATCH_SIZE)
    return np.concatenate(
        [_distance_scores(batch, pivots).argmin(axis=1) for batch in batches]
    )


def _group_by_value(
    items: np.ndarray, values: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return list(zip(distinct.tolist(), np.split(items[order], starts[1:])))
