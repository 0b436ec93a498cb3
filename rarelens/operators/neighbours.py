"""k-nearest-neighbour search for every point, implemented as a spatial self-join.

1. Among duplicate vectors, only the ``k + 1`` lowest ids can be neighbours of any point. The other
   duplicates are resolved by a lookup, so large numbers of identical rows cause no skew.
2. Sampled pivots partition the space into cells, which are split until exact counts confirm that
   all are within the size limit.
3. Each point searches its own cell, which bounds the distance to its k-th neighbour.
4. Nearby cells are grouped into tiles. Pivot bounds identify the cells within that distance, and a
   point is shuffled once to each tile containing any. It searches those cells with a running top
   ``k`` and a shrinking radius. A window then selects each point's top ``k`` across all tiles.

The same steps run at every data size. When the points are clustered, or a few features dominate the
distance, most are searched only in their own tile. Exact search has to compare nearly all pairs,
tile by tile, only for high-dimensional data without any structure.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rarelens.frames import create_local_dataframe, broadcast_if_fits
from rarelens.functions import geometry
from rarelens.functions.arrays import as_matrix
from rarelens.functions.draws import uniform
from rarelens.functions.pivot_tree import PivotTree, split_sample
from rarelens.session import SMALL_ARROW_BATCH_CONF, apply_conf_defaults
from rarelens.shared import CloudpickleBroadcast
from rarelens.sources.scratch import materialise, materialise_with_metrics

CELL_ROWS = 2048

# Maximum tile size held by a task; larger tiles mean fewer copies of each point in the shuffle.
TILE_BYTES = 64 * 2**20

# Broadcast size limit for the pivots; the cell size is increased to stay within it.
PIVOT_BYTES = 128 * 2**20

_SAMPLES_PER_CELL = 32
_MAX_FAN_OUT = 1024
_VISITORS_AT_ONCE = 4096

_CANDIDATES = "group bigint, id bigint, neighbour_id bigint, distance double"
_CELL = (
    "group bigint, cell bigint, size bigint, extent double, points binary, "
    "found array<struct<id: bigint, neighbour_id: bigint, distance: double>>"
)

# A batch of points packed into one row, which is far cheaper to shuffle than one row per point.
# ``visits`` is a bitmask with one bit per point and tile slot. ``slot`` is the slot of the points'
# own cell, or ``_VISITORS`` for query points from another tile.
_PARTY = "group bigint, tile bigint, slot bigint, points binary, visits binary"
_VISITORS = -1


class _SpatialPartition(NamedTuple):
    """The sorted ids of groups too large for one cell, and the pivot tree that partitions them.

    The i-th group's root is node i + 1; node 0 is the only cell of every other group.
    """

    large_groups: np.ndarray
    tree: PivotTree

    def roots(self, groups: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.large_groups, groups)
        return np.where(np.isin(groups, self.large_groups), indices + 1, 0)


class _Tiling(NamedTuple):
    """Each cell's ``tile`` (-1 if empty), ``slot`` in that tile and ``extent``, indexed by node."""

    tile: np.ndarray
    slot: np.ndarray
    extent: np.ndarray
    n_slots: Counter


def find_nearest_neighbours(
    points: DataFrame, k: int = 5, reach: float = 1.0, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Find each point's ``k`` nearest other points, ordered by Euclidean distance and then id.

    ``points`` has a unique integer ``id``, a ``vector`` of finite numbers and optionally a non-null
    integer ``group`` to search within. The result has ``group`` (0 by default), ``id``,
    ``neighbour_rank``, ``neighbour_id`` and ``distance``.

    ``reach`` below 1 makes the search approximate: only cells within that fraction of a point's
    search radius are searched. Returned distances are still computed exactly, and exceed those of
    the true nearest neighbours by a factor of at most ``1 / reach``.
    """
    if k < 1 or not 0 < reach <= 1:
        raise ValueError("k must be at least 1 and reach must lie in (0, 1]")
    apply_conf_defaults(points.sparkSession, SMALL_ARROW_BATCH_CONF)
    group = F.col("group") if "group" in points.columns else F.lit(0)
    points = points.select(
        group.cast("long").alias("group"),
        F.col("id").cast("long"),
        F.col("vector").cast("array<double>"),
    )
    sites, metrics = materialise_with_metrics(
        _limit_duplicate_vectors(points, k),
        sites=F.count("*"),
        full_sets=F.count("twins"),
        width=F.max(F.size("vector")),
    )
    n_dims = metrics["width"] or 1
    # Cells end up about a third full.
    max_cells = PIVOT_BYTES // (8 * n_dims)
    cell_rows = max(cell_rows, 4 * (k + 1), math.ceil(3 * metrics["sites"] / max_cells))
    large_groups = (
        _find_oversized_keys(sites, "group", cell_rows)
        if metrics["sites"] > cell_rows
        else []
    )
    partition = _partition_space(sites, large_groups, cell_rows)
    cells_df = _search_own_cells(_place(sites, partition), partition, k)
    if large_groups:
        cells_df = materialise(cells_df)
    candidates_df = cells_df.select("group", F.inline("found"))
    if large_groups:
        # Use the largest tiles a task can hold while still leaving one tile per core.
        point_type = geometry.point_type(n_dims)
        n_cores = points.sparkSession.sparkContext.defaultParallelism
        tile_rows = min(TILE_BYTES // point_type.itemsize, metrics["sites"] // n_cores)
        tiling = _assign_tiles(cells_df, partition.value, max(cell_rows, tile_rows))
        routed_df = _route_to_tiles(cells_df, partition, tiling, point_type, reach)
        candidates_df = candidates_df.unionByName(
            _search_tiles(routed_df, tiling, point_type, k)
        )

    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    neighbours_df = (
        candidates_df.withColumn("neighbour_rank", F.row_number().over(distance_window))
        .filter(F.col("neighbour_rank") <= k)
        .select("group", "id", "neighbour_rank", "neighbour_id", "distance")
    )
    if not metrics["full_sets"]:
        return neighbours_df
    duplicates_df = sites.filter(F.col("twins").isNotNull()).select(
        "group", "vector", "twins"
    )
    duplicates_df = broadcast_if_fits(duplicates_df, metrics["full_sets"], n_dims + k)
    return neighbours_df.unionByName(
        _find_excess_duplicate_neighbours(points, duplicates_df, k)
    )


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` lowest ids per group and vector; row ``k + 1`` lists them in ``twins``."""
    # Lead with a hash so that the sort avoids comparing whole vectors.
    vector_window = Window.partitionBy(F.xxhash64("vector"), "group", "vector").orderBy(
        "id"
    )
    duplicate_ids = F.collect_list("id").over(
        vector_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # Spark also applies the limit map-side, so a huge set of duplicates is never shuffled.
    return (
        points.withColumn("copy", F.row_number().over(vector_window))
        .filter(F.col("copy") <= k + 1)
        .select(
            "group",
            "id",
            "vector",
            F.when(F.col("copy") == k + 1, duplicate_ids).alias("twins"),
        )
    )


def _find_excess_duplicate_neighbours(
    points: DataFrame, full_sets: DataFrame, k: int
) -> DataFrame:
    return (
        points.join(full_sets, ["group", "vector"])
        .filter(F.col("id") > F.array_max("twins"))
        .select(
            "group",
            "id",
            F.posexplode(F.slice("twins", 1, k)).alias("place", "neighbour_id"),
        )
        .withColumns({"neighbour_rank": F.col("place") + 1, "distance": F.lit(0.0)})
        .drop("place")
    )


def _find_oversized_keys(sites: DataFrame, key: str, cell_rows: int) -> list[Row]:
    """Collect the keys with more than ``cell_rows`` points; there are fewer of them than pivots."""
    return sorted(
        sites.groupBy(key).count().filter(F.col("count") > cell_rows).collect()
    )


def _partition_space(
    sites: DataFrame, large_groups: list[Row], cell_rows: int
) -> CloudpickleBroadcast[_SpatialPartition]:
    """Split oversized cells until none holds more than ``cell_rows`` points."""
    groups = np.array([group for group, _ in large_groups], np.int64)
    tree = PivotTree(len(groups) + 1)
    partition = CloudpickleBroadcast(
        sites.sparkSession, _SpatialPartition(groups, tree)
    )
    oversized = [(root, size) for root, (_, size) in enumerate(large_groups, 1)]
    attempts = itertools.count()
    while oversized:
        subtrees = _split_cells(
            _place(sites, partition), oversized, cell_rows, next(attempts)
        )
        for cell, splits in subtrees:
            tree.graft(cell, pickle.loads(splits))
        partition = CloudpickleBroadcast(
            sites.sparkSession, _SpatialPartition(groups, tree)
        )
        oversized = _find_oversized_keys(_place(sites, partition), "cell", cell_rows)
    return partition


def _split_cells(
    placed: DataFrame, cells: list, cell_rows: int, attempt: int
) -> list[Row]:
    """Build a subtree for each oversized cell on the executors, using a bounded sample of it."""

    def get_sample_rate(size: int) -> float:
        fan_out = min(_MAX_FAN_OUT, math.ceil(2 * size / cell_rows))
        return fan_out * _SAMPLES_PER_CELL / size

    def build_subtree(sample: pa.Table) -> pa.Table:
        samples_per_cell = _SAMPLES_PER_CELL / max(1.0, sample["rate"][0].as_py())
        splits = split_sample(
            as_matrix(sample.sort_by("id")["vector"]), samples_per_cell
        )
        return pa.table({"cell": sample["cell"][:1], "tree": [pickle.dumps(splits)]})

    rates = [(cell, get_sample_rate(size)) for cell, size in cells]
    rates = create_local_dataframe(
        placed.sparkSession, rates, "cell bigint, rate double"
    )
    sample_df = placed.join(broadcast_if_fits(rates, len(cells), 2), "cell").filter(
        uniform(attempt, "cell sample", "id") < F.col("rate")
    )
    return sorted(
        sample_df.groupBy("cell")
        .applyInArrow(build_subtree, "cell bigint, tree binary")
        .collect()
    )


def _place(
    sites: DataFrame, partition: CloudpickleBroadcast[_SpatialPartition]
) -> DataFrame:
    """Add a ``cell`` column with each point's assigned cell."""
    if not partition.value.large_groups.size:
        return sites.withColumn("cell", F.lit(0).cast("long"))

    @F.arrow_udf("bigint")
    def assign_cell(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        roots = partition.value.roots(groups.to_numpy())
        return pa.array(partition.value.tree.descend(roots, as_matrix(vectors)))

    return sites.withColumn("cell", assign_cell("group", "vector"))


def _search_own_cells(
    placed: DataFrame, partition: CloudpickleBroadcast[_SpatialPartition], k: int
) -> DataFrame:
    """Return one row per cell with its packed points, search radii and within-cell neighbours."""

    def search_cell(cell_table: pa.Table) -> pa.Table:
        points = geometry.as_points(
            cell_table["id"].to_numpy(), as_matrix(cell_table["vector"])
        )
        neighbours = geometry.nearest(points, points, k)
        if len(points) > k:
            points["radius"] = neighbours["distance"][k - 1 :: k]
        pairs = pa.record_batch(neighbours).to_struct_array()
        extent = partition.value.tree.extent(
            cell_table["cell"][0].as_py(), points["vector"]
        )
        keys = {name: cell_table[name][:1] for name in ("group", "cell")}
        payload = {
            "size": [len(points)],
            "extent": [extent],
            "points": [points.tobytes()],
        }
        return pa.table(
            keys | payload | {"found": pa.ListArray.from_arrays([0, len(pairs)], pairs)}
        )

    grouped = placed.select("group", "cell", "id", "vector").groupBy("group", "cell")
    return grouped.applyInArrow(search_cell, _CELL)


def _assign_tiles(
    cells_df: DataFrame, partition: _SpatialPartition, tile_rows: int
) -> CloudpickleBroadcast[_Tiling]:
    """Pack each large group's cells, in tree order, into tiles of at most ``tile_rows`` points."""
    n_nodes = len(partition.tree.parents)
    sizes = np.zeros(n_nodes, int)
    extents = np.full(n_nodes, np.inf)
    stats = cells_df.filter("cell > 0").select("cell", "size", "extent").toArrow()
    cell_ids = stats["cell"].to_numpy()
    sizes[cell_ids], extents[cell_ids] = (
        stats["size"].to_numpy(),
        stats["extent"].to_numpy(),
    )

    tiles = np.full(n_nodes, -1)
    slots = np.zeros(n_nodes, int)
    n_slots = Counter()
    tile = -1
    for root in range(1, len(partition.large_groups) + 1):
        capacity = 0
        for cell in filter(sizes.item, partition.tree.cells(root)):
            if sizes[cell] > capacity:
                tile, capacity = tile + 1, tile_rows
            tiles[cell], slots[cell], capacity = (
                tile,
                n_slots[tile],
                capacity - sizes[cell],
            )
            n_slots[tile] += 1
    return CloudpickleBroadcast(
        cells_df.sparkSession, _Tiling(tiles, slots, extents, n_slots)
    )


def _route_to_tiles(
    cells_df: DataFrame,
    partition: CloudpickleBroadcast[_SpatialPartition],
    tiling: CloudpickleBroadcast[_Tiling],
    point_type: np.dtype,
    reach: float,
) -> DataFrame:
    """Route each cell to its own tile, and replicate points to other tiles within search range."""

    def route_cell(group: int, source_cell: int, packed: bytes) -> Iterator[tuple]:
        points = np.frombuffer(packed, point_type)
        tiles, slots, extents, n_slots = tiling.value
        root = int(partition.value.roots(group))
        radii = points["radius"] * reach
        in_range = partition.value.tree.cells_in_reach(
            root, points["vector"], radii, extents
        )
        targets = (
            (cell, nearby)
            for cell, nearby in in_range
            if cell != source_cell and tiles[cell] >= 0
        )
        source_tile = tiles[source_cell]
        source_mask = np.zeros((len(points), n_slots[source_tile]), bool)
        for tile, tile_targets in itertools.groupby(
            targets, lambda target: tiles[target[0]]
        ):
            search_mask = (
                source_mask
                if tile == source_tile
                else np.zeros((len(points), n_slots[tile]), bool)
            )
            for cell, nearby in tile_targets:
                search_mask[nearby, slots[cell]] = True
            if tile != source_tile:
                is_routed = search_mask.any(axis=1)
                yield tile, _VISITORS, points[is_routed], search_mask[is_routed]
        yield source_tile, slots[source_cell], points, source_mask

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, cell, packed in map(dict.values, _rows(batches)):
            for tile, slot, points, search_mask in route_cell(group, cell, packed):
                keys = {"group": group, "tile": tile, "slot": slot}
                payload = {
                    "points": points.tobytes(),
                    "visits": np.packbits(search_mask, axis=1).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([keys | payload])

    return (
        cells_df.filter("cell > 0")
        .select("group", "cell", "points")
        .mapInArrow(route_batches, _PARTY)
    )


def _search_tiles(
    parties: DataFrame,
    tiling: CloudpickleBroadcast[_Tiling],
    point_type: np.dtype,
    k: int,
) -> DataFrame:
    """Find candidate neighbours for each point in the cells it was routed to.

    Query points from other tiles are sorted after a tile's own cells and streamed, so a task holds
    only one tile and a few query batches in memory, regardless of the number of queries. Output
    batches are no larger than that.
    """

    def get_group_key(row: dict) -> tuple:
        return row["group"], row["tile"], row["slot"] == _VISITORS

    def unpack_row(row: dict) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer(row["points"], point_type)
        return points, np.frombuffer(row["visits"], np.uint8).reshape(len(points), -1)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (group, _, is_external), rows in itertools.groupby(
            _rows(batches), get_group_key
        ):
            if not is_external:
                rows = list(rows)
                tile = geometry.Tile({row["slot"]: unpack_row(row)[0] for row in rows})
            for points, packed_mask in _coalesce_batches(map(unpack_row, rows)):
                neighbours = tile.nearest(points, np.unpackbits(packed_mask, axis=1), k)
                yield pa.record_batch(
                    {"group": np.full(len(neighbours["id"]), group)} | neighbours
                )

    # Tiles are compute-heavy for their size, so partitions must not be coalesced by byte size.
    partitioned_df = parties.repartition(2 * len(tiling.value.n_slots), "tile")
    return partitioned_df.sortWithinPartitions("tile", F.desc("slot")).mapInArrow(
        search_partition, _CANDIDATES
    )


def _coalesce_batches(
    parties: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[Iterator[np.ndarray]]:
    """Concatenate small batches to amortise each cell search over many points."""
    pending, n_points = [], 0
    for batch in parties:
        pending.append(batch)
        n_points += len(batch[0])
        if n_points >= _VISITORS_AT_ONCE:
            yield map(np.concatenate, zip(*pending))
            pending, n_points = [], 0
    if pending:
        yield map(np.concatenate, zip(*pending))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
