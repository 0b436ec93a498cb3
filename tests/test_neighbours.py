import numpy as np
import pandas as pd
import pytest

from rarelens import frames
from rarelens.frames import create_local_dataframe
from rarelens.operators import neighbours, rebalance
from rarelens.queries import rebalancing
from rarelens.queries.common import read_labelled_payments
from tests import awkward_tables
from tests import brute_force as plain


def generate_points(scenario, size=900):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(size, 12))
    if scenario == "one wide feature":
        points[:, 0] *= 1e4
    elif scenario == "lattice":
        points = rng.integers(4, size=(size, 4)).astype(float)
    elif scenario == "a third are copies":
        points[::3] = points[0]
    elif scenario == "a third share the wide feature":
        points[:, :2] *= [1e5, 1e2]
        points[::3, 0] = 7.0
    elif scenario == "zeros of both signs":
        points[::3] *= 0.0
    elif scenario == "far clusters":
        points = points * 1e-3 + rng.integers(3, size=(size, 1)) * 1e9
    return rng.permutation(size) * 7 - 100, points


def search(spark, ids, points, groups=None, **options):
    groups = np.zeros(len(ids), int) if groups is None else groups
    rows = zip(groups.tolist(), ids.tolist(), points.tolist())
    df = create_local_dataframe(
        spark, rows, "group int, id bigint, vector array<double>"
    )
    return sort_neighbours(
        neighbours.find_nearest_neighbours(df, **options).drop("group").toPandas()
    )


def sort_neighbours(pdf):
    return pdf.sort_values(["id", "neighbour_rank"]).reset_index(drop=True)


def assert_neighbours_equal(actual, expected):
    pd.testing.assert_frame_equal(
        actual, sort_neighbours(expected), check_dtype=False, check_exact=True
    )


@pytest.mark.parametrize(
    "name",
    [
        "no wide feature",
        "one wide feature",
        "lattice",
        "a third are copies",
        "a third share the wide feature",
        "zeros of both signs",
        "far clusters",
    ],
)
def test_multi_cell_search_matches_brute_force(spark, name):
    ids, points = generate_points(name)
    assert_neighbours_equal(
        search(spark, ids, points, cell_rows=64), plain.neighbours(ids, points)
    )


def test_search_is_exact_with_repeated_splits_and_shuffle_joins(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_FAN_OUT", 3)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    ids, points = generate_points("lattice")
    assert_neighbours_equal(
        search(spark, ids, points, k=2, cell_rows=40), plain.neighbours(ids, points, 2)
    )


def test_groups_of_any_size_are_searched_independently(spark):
    ids, points = generate_points("one wide feature")
    groups = np.repeat([5, -3, 8, 9, 0], [600, 266, 30, 3, 1])
    expected_per_group = [
        plain.neighbours(ids[groups == g], points[groups == g]) for g in (5, -3, 8, 9)
    ]
    assert_neighbours_equal(
        search(spark, ids, points, groups, cell_rows=64), pd.concat(expected_per_group)
    )


def test_cells_do_not_exceed_row_limit(spark, monkeypatch):
    cell_sizes = []
    original_search = neighbours._search_own_cells

    def spy_search_own_cells(assigned_df, *args):
        cell_sizes.extend(
            row["count"]
            for row in assigned_df.groupBy("group", "cell").count().collect()
        )
        return original_search(assigned_df, *args)

    monkeypatch.setattr(neighbours, "_search_own_cells", spy_search_own_cells)
    search(spark, *generate_points("a third are copies", 6000), cell_rows=200)
    assert sum(cell_sizes) == 4000 + 6 and max(cell_sizes) <= 200


@pytest.mark.parametrize("n_clusters", [8, 32])
def test_shuffle_size_is_linear_for_clustered_high_dimensional_vectors(
    spark, monkeypatch, n_clusters
):
    rng = np.random.default_rng(5)
    size = 80 * n_clusters
    points = rng.normal(0, 4, (n_clusters, 64)).repeat(80, axis=0) + rng.normal(
        size=(size, 64)
    )
    shuffled_counts = []
    original_search = neighbours._search_tiles

    def spy_search_tiles(batches_df, tiling, point_type, k):
        shuffled_counts.append(
            batches_df.selectExpr("sum(length(points))").first()[0]
            / point_type.itemsize
        )
        assert len(tiling.value.n_slots) >= n_clusters / 2
        return original_search(batches_df, tiling, point_type, k)

    monkeypatch.setattr(neighbours, "_search_tiles", spy_search_tiles)
    monkeypatch.setattr(neighbours, "TILE_BYTES", 160 * 528)
    ids = np.arange(size)
    assert_neighbours_equal(
        search(spark, ids, points, cell_rows=128), plain.neighbours(ids, points)
    )
    assert shuffled_counts[0] < 2 * size


@pytest.mark.parametrize("stretch", [1, 30, 1e4])
def test_approximate_search_has_high_recall(spark, stretch):
    points = np.random.default_rng(6).normal(size=(1500, 30))
    points[:, 0] *= stretch
    ids = np.arange(len(points))
    actual = search(spark, ids, points, reach=0.4, cell_rows=128)
    true_distance = np.linalg.norm(
        points[actual.id] - points[actual.neighbour_id], axis=1
    )
    np.testing.assert_allclose(actual.distance, true_distance)
    assert len(actual.drop_duplicates(["id", "neighbour_id"])) == 5 * len(ids)
    assert (
        len(actual.merge(plain.neighbours(ids, points), on=["id", "neighbour_id"]))
        > 0.95 * 7500
    )


def test_rebalancing_queries_handle_positives_spanning_many_cells(spark, tmp_path):
    # Synthetic frauds, about 30 per second: too dense for time alone to determine the neighbours.
    rng, size = np.random.default_rng(8), 7000
    points = rng.normal(size=(size, 30))
    points[:, 0] = rng.uniform(0, size / 30, size)
    frauds = [dict(zip(plain.FEATURES, row)) | {"class": 1} for row in points.tolist()]
    rows = frauds + [frauds[0] | {"class": 0}] * 2 * size
    transactions = [row | {"txn_id": i} for i, row in enumerate(rows)]
    data_dir = awkward_tables.write({"card_txns": transactions}, tmp_path)
    expected = plain.neighbours(np.arange(size), points)

    def run_query(query):
        return query(spark, data_dir).withColumnRenamed("txn_id", "id").toPandas()

    assert_neighbours_equal(
        sort_neighbours(run_query(rebalancing.minority_neighbours)), expected
    )
    approx_pdf = run_query(rebalancing.minority_neighbours_approx)
    kth_distance = expected.groupby("id").distance.max()[approx_pdf.id].to_numpy()
    assert (
        len(approx_pdf) == 5 * size
        and 0.9 <= (approx_pdf.distance <= kth_distance).mean() < 1
    )
    synthetic_pdf = rebalance.synthesise(
        read_labelled_payments(spark, data_dir)
    ).toPandas()
    assert (
        len(synthetic_pdf)
        == rebalancing.smote_synthetic(spark, data_dir).count()
        == size
    )
    assert set(zip(synthetic_pdf.txn_id, synthetic_pdf.neighbour_id)) <= set(
        zip(expected.id, expected.neighbour_id)
    )
