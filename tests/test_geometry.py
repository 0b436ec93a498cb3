"""Property-based tests for block-level neighbour search, using points with many ties."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from rarelens.functions import geometry
from rarelens.functions.pivot_tree import PivotTree, split_sample
from tests import brute_force as plain

coordinates = st.one_of(
    st.integers(-2, 2).map(float), st.floats(-1e12, 1e12), st.just(1e200)
)
array_shapes = st.tuples(st.integers(1, 40), st.integers(1, 4))
point_arrays = arrays(np.float64, array_shapes, elements=coordinates)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(point_arrays, st.integers(1, 6))
def test_candidate_pruning_preserves_nearest_neighbours(vectors, k):
    ids = np.arange(len(vectors))[::-1]
    points = geometry.as_points(ids, vectors)
    with np.errstate(over="ignore"):
        expected = plain.neighbours(ids, vectors, k)
    for name, column in geometry.nearest(points, points, k).items():
        assert list(column) == list(expected[name])


def partition(vectors):
    tree = PivotTree()
    tree.graft(0, split_sample(vectors[::2], per_cell=2))
    cells = tree.descend(np.zeros(len(vectors), int), vectors)
    extents = np.full(len(tree.parents), np.inf)
    for cell in set(cells):
        extents[cell] = tree.extent(cell, vectors[cells == cell])
    return tree, cells, extents


@settings(deterministic_settings, max_examples=400)
@given(point_arrays, st.integers(0, 39))
def test_radius_search_visits_every_cell_with_a_point_in_range(vectors, boundary_index):
    tree, cells, extents = partition(vectors)
    with np.errstate(over="ignore"):
        distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    # Each radius is the exact distance to another point, so the pruning bounds have no slack.
    radii = distances[:, boundary_index % len(vectors)]
    queries_by_cell = dict(tree.cells_in_reach(0, vectors, radii, extents))
    assert list(queries_by_cell) == [
        cell for cell in tree.cells(0) if cell in queries_by_cell
    ]
    assert all(
        i in queries_by_cell[cells[j]]
        for i, j in zip(*np.nonzero(distances <= radii[:, None]))
    )


@deterministic_settings
@given(point_arrays, st.integers(1, 6), st.integers(1, 8))
def test_merged_tile_results_match_brute_force(vectors, k, n_tiles):
    ids = np.arange(len(vectors))[::-1] * 3
    points, (_, cells, extents) = geometry.as_points(ids, vectors), partition(vectors)
    tile_results = []
    all_cells_mask = np.ones((len(points), len(extents)), bool)
    for tile in range(n_tiles):
        points_by_cell = {
            cell: points[cells == cell] for cell in set(cells) if cell % n_tiles == tile
        }
        tile_results.append(
            pd.DataFrame(
                geometry.Tile(points_by_cell).nearest(points, all_cells_mask, k)
            )
        )
    top_k = (
        pd.concat(tile_results)
        .sort_values(["distance", "neighbour_id"])
        .groupby("id")
        .head(k)
    )
    with np.errstate(over="ignore"):
        expected = plain.neighbours(ids, vectors, k)
    assert sorted(top_k.values.tolist()) == sorted(
        expected[top_k.columns].values.tolist()
    )
