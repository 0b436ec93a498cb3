"""Array helpers for k-nearest-neighbour search. Each call handles one bounded block of points."""

from __future__ import annotations

import numpy as np

_DISTANCE_BATCH_SIZE = 2**20


def point_type(n_dims: int) -> np.dtype:
    """Return the structured dtype of a point: its id, neighbour search radius and vector."""
    return np.dtype(
        [("id", np.int64), ("radius", np.float64), ("vector", np.float64, (n_dims,))]
    )


def as_points(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    points = np.empty(len(ids), point_type(vectors.shape[1]))
    points["id"], points["radius"], points["vector"] = ids, np.inf, vectors
    return points


class Tile:
    """A group of cells keyed by slot, each with its reference points and their bounding ball."""

    def __init__(self, points_by_cell: dict[int, np.ndarray]) -> None:
        self._hosts, self._balls = points_by_cell, {}
        with np.errstate(all="ignore"):
            for cell, points in points_by_cell.items():
                centre = points["vector"].mean(axis=0)
                self._balls[cell] = (
                    centre,
                    np.linalg.norm(points["vector"] - centre, axis=1).max(),
                )

    def nearest(
        self, queries: np.ndarray, cell_mask: np.ndarray, k: int
    ) -> dict[str, np.ndarray]:
        """Run ``nearest`` on each query's selected cells, shrinking its radius after each cell.

        ``cell_mask`` selects the cells to search, with one row per query and one column per slot.
        """
        queries = queries.copy()
        id_order = np.argsort(queries["id"])
        # NaN marks unused entries and sorts last.
        distances = np.full((len(queries), 2 * k), np.nan)
        ids = np.zeros((len(queries), 2 * k), int)
        for cell, references in self._hosts.items():
            if not len(
                rows := self._within_ball(
                    cell, queries, np.flatnonzero(cell_mask[:, cell])
                )
            ):
                continue
            matches = nearest(queries[rows], references, k)
            row = id_order[
                np.searchsorted(queries["id"], matches["id"], sorter=id_order)
            ]
            col = k + np.arange(len(row)) - np.searchsorted(row, row)
            distances[row, col], ids[row, col] = (
                matches["distance"],
                matches["neighbour_id"],
            )
            rows = row[col == k]
            order = rows[:, None], np.lexsort((ids[rows], distances[rows]))
            distances[rows], ids[rows] = distances[order], ids[order]
            distances[rows, k:] = np.nan
            queries["radius"][rows] = np.fmin(
                queries["radius"][rows], distances[rows, k - 1]
            )
        filled = ~np.isnan(distances)
        query_ids = np.repeat(queries["id"], filled.sum(axis=1))
        return {
            "id": query_ids,
            "neighbour_id": ids[filled],
            "distance": distances[filled],
        }

    def _within_ball(
        self, cell: int, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        centre, extent = self._balls[cell]
        with np.errstate(all="ignore"):
            dist = np.linalg.norm(queries["vector"][rows] - centre, axis=1)
            pruned = np.isfinite(dist) & (
                dist > (queries["radius"][rows] + extent) * (1 + 1e-9)
            )
        return rows[~pruned]


def nearest(
    queries: np.ndarray, references: np.ndarray, k: int
) -> dict[str, np.ndarray]:
    """Find each query's ``k`` nearest reference points within its radius, excluding itself.

    Returns the columns ``id``, ``neighbour_id`` and ``distance``, sorted by position in
    ``queries``, then distance, then neighbour id.
    """
    step = max(1, _DISTANCE_BATCH_SIZE // len(references))
    with np.errstate(all="ignore"):
        batches = [
            _find_nearest_pairs(queries[i : i + step], references, k)
            for i in range(0, len(queries), step)
        ]
    return dict(
        zip(("id", "neighbour_id", "distance"), map(np.concatenate, zip(*batches)))
    )


def _find_nearest_pairs(
    queries: np.ndarray, references: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    query_idx, ref_idx = _find_candidate_pairs(queries, references, k)
    # Sum one dimension at a time so that a pair's distance is identical in every block.
    sq_dist = np.zeros(len(query_idx))
    for query_coords, ref_coords in zip(queries["vector"].T, references["vector"].T):
        sq_dist += (query_coords[query_idx] - ref_coords[ref_idx]) ** 2
    ids = queries["id"][query_idx]
    ref_ids = references["id"][ref_idx]
    distance = np.sqrt(sq_dist)

    order = np.lexsort((ref_ids, distance, query_idx))
    order = order[
        ((ref_ids != ids) & (distance <= queries["radius"][query_idx]))[order]
    ]
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < k]
    return ids[top_k], ref_ids[top_k], distance[top_k]


def _find_candidate_pairs(
    queries: np.ndarray, references: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find candidate (query, reference) index pairs by matrix product, allowing for rounding."""
    origin = np.median(references["vector"], axis=0)
    a = queries["vector"] - origin
    b = references["vector"] - origin
    sq_norms = (a * a).sum(axis=1)
    scores = a @ (-2 * b.T)
    scores += (b * b).sum(axis=1)

    def is_within(rows: np.ndarray | slice, limit: np.ndarray) -> np.ndarray:
        tolerance = 1e-10 * (np.abs(limit) + sq_norms[rows])
        # Negate the comparison so that pairs whose score overflowed to NaN remain candidates.
        return ~(scores[rows] > (limit - sq_norms[rows] + tolerance)[:, None])

    mask = is_within(slice(None), queries["radius"] ** 2)
    # Use a partial sort for queries with too many candidates in their radius. Select k + 1, since
    # a query may itself be one of the reference points.
    if len(dense := np.flatnonzero(np.count_nonzero(mask, axis=1) > 2 * (k + 1))):
        mask[dense] &= is_within(
            dense, np.partition(scores[dense], k, axis=1)[:, k] + sq_norms[dense]
        )
    return np.divmod(np.flatnonzero(mask), len(references))
