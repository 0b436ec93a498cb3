"""Exact distribution drift metrics between the columns of two tables, without sorting the rows.

The first pass counts both tables' values in coarse ordered bins. The bin edges give a lower bound
on the Kolmogorov-Smirnov (KS) distance, and the counts give an upper bound within each bin. Later
passes subdivide only the bins that could contain a larger distance or that contain a decile. Only
bin counts are shuffled, and ties add no cost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.frames import create_local_dataframe, rescanned, broadcast_if_fits
from rarelens.functions.columns import nested_literal, is_finite, vector
from rarelens.operators.quantiles import round_to_significant_bits
from rarelens.sources.scratch import materialise

BINS = 10

# Floor for bin proportions, which keeps the population stability index finite for empty bins.
LEAST_SHARE = 1e-4

# Significant bits used for binning in each pass; bins with few values skip to full precision.
_BITS = (7, 17, 27, 37, 47, 53)
DIRECT_VALUES = 2048

_SIDES = ("old", "new")
_CONTEXT = ["series", "n_old", "n_new", "old_before", "new_before"]


def column_drift(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each table's finite and missing counts, ``ks_distance`` and ``psi`` per column.

    ``ks_distance`` is the maximum absolute difference between the tables' empirical CDFs. ``psi``,
    the population stability index, sums ``(n - o) * ln(n / o)`` over the new and old proportions in
    bins bounded by the old table's deciles. Both are null if either table has no finite value.
    """
    row_counts = old.count(), new.count()
    old, new = (
        df.select(F.lit(is_new).alias("is_new"), vector(columns).alias("values"))
        for df, is_new in ((old, False), (new, True))
    )
    with rescanned(old.union(new), sum(row_counts)) as combined_df:
        values_df = combined_df.select(
            "is_new", F.posexplode("values").alias("series", "value")
        )
        sizes, distances, decile_counts = _search_ks_distance(
            values_df.filter(is_finite("value")), len(columns)
        )

    records = []
    for series, name in enumerate(columns):
        counts = sizes.get(series, (0, 0))
        missing_counts = (total - count for total, count in zip(row_counts, counts))
        metrics = (
            (distances[series], _psi(decile_counts[series], counts))
            if all(counts)
            else (None, None)
        )
        records.append((name, *counts, *missing_counts, *metrics))
    schema = (
        "column_name string, n_old bigint, n_new bigint, missing_old bigint, missing_new bigint, "
        "ks_distance double, psi double"
    )
    return create_local_dataframe(old.sparkSession, records, schema)


def _search_ks_distance(
    values_df: DataFrame, n_series: int
) -> tuple[dict, list[float], dict]:
    """Return both sample sizes, the KS distance and cumulative counts at each decile per series."""
    sizes = {}
    distances = [0.0] * n_series
    decile_counts = defaultdict(list)
    preceding = {side: F.col(f"{side}_before") for side in _SIDES}
    cumulative = {side: preceding[side] + F.col(side) for side in _SIDES}

    def cdf_diff(old: Column, new: Column) -> Column:
        return F.try_divide(old, "n_old") - F.try_divide(new, "n_new")

    decile_ranks = F.expr(
        f"transform(sequence(1, {BINS - 1}), k -> (k * n_old + {BINS - 1}) div {BINS})"
    )
    n_deciles = F.size(
        F.filter(
            decile_ranks, lambda r: r.between(preceding["old"] + 1, cumulative["old"])
        )
    )
    is_single_value = F.col("low") == F.col("high")
    decile_boundary = F.when(
        is_single_value & (n_deciles > 0), F.struct(n_deciles, *cumulative.values())
    )
    upper_bound = F.greatest(
        cdf_diff(cumulative["old"], preceding["new"]),
        -cdf_diff(preceding["old"], cumulative["new"]),
    )

    series_window = Window.partitionBy("series")
    bins_df = _count_by_cell(
        values_df, ["series"], round_to_significant_bits(F.col("value"), _BITS[0])
    ).withColumns(
        {f"n_{side}": F.sum(side).over(series_window) for side in _SIDES}
        | {f"{side}_before": F.lit(0) for side in _SIDES}
    )
    for bits, next_bits in zip(_BITS, (*_BITS[1:], None)):
        bins_df = materialise(_with_counts_before(bins_df))
        summary_df = bins_df.groupBy("series", "n_old", "n_new").agg(
            F.max(F.abs(cdf_diff(*cumulative.values()))),
            F.collect_list(decile_boundary),
        )
        for series, n_old, n_new, distance, boundaries in summary_df.collect():
            sizes[series], distances[series] = (n_old, n_new), max(
                distances[series], distance or 0
            )
            decile_counts[series] += [
                counts for repeats, *counts in boundaries for _ in range(repeats)
            ]
        lower_bound = F.get(nested_literal(distances, "array<double>"), F.col("series"))
        candidates_df = bins_df.filter(
            ~is_single_value & ((upper_bound > lower_bound) | (n_deciles > 0))
        )
        if not (n_candidates := candidates_df.count()):
            break
        candidates_df = broadcast_if_fits(
            candidates_df, n_candidates, len(bins_df.columns)
        )
        bins_df = _subdivide_cells(values_df, candidates_df, bits, next_bits)
    return sizes, distances, decile_counts


def _count_by_cell(values_df: DataFrame, by: Sequence[str], cell: Column) -> DataFrame:
    return values_df.groupBy(*by, cell.alias("cell")).agg(
        F.count_if(~F.col("is_new")).alias("old"),
        F.count_if("is_new").alias("new"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _with_counts_before(bins_df: DataFrame) -> DataFrame:
    """Convert the counts preceding each bin's parent into the counts preceding the bin itself."""
    sibling_window = Window.partitionBy(*_CONTEXT).orderBy("low")
    offsets = {
        f"{side}_before": F.sum(side).over(sibling_window) - F.col(side)
        for side in _SIDES
    }
    return bins_df.withColumns(
        {name: F.col(name) + offset for name, offset in offsets.items()}
    )


def _subdivide_cells(
    values_df: DataFrame, bins_df: DataFrame, bits: int, next_bits: int
) -> DataFrame:
    value = F.col("value")
    binned_df = values_df.withColumn(
        "cell", round_to_significant_bits(value, bits)
    ).join(bins_df, ["series", "cell"])
    is_small = F.col("old") + F.col("new") <= DIRECT_VALUES
    child_bin = F.when(is_small, value).otherwise(
        round_to_significant_bits(value, next_bits)
    )
    return _count_by_cell(
        binned_df.filter(value.between(F.col("low"), F.col("high"))),
        _CONTEXT,
        child_bin,
    )


def _psi(cumulative_counts: list[list[int]], sizes: tuple[int, int]) -> float:
    bin_counts = np.diff([(0, 0), *sorted(cumulative_counts), sizes], axis=0)
    expected, actual = np.maximum(bin_counts / sizes, LEAST_SHARE).T
    return float((actual - expected) @ np.log(actual / expected))
