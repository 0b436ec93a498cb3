"""Exact quantiles of many series at once, without sorting or shuffling the rows.

Spark's ``percentile`` collects each series in one task. Instead, one pass builds a histogram with
the count, minimum and maximum of each bin; the counts identify the bins containing the target
ranks. Further passes subdivide only those bins, until each holds a single distinct value. Only
bin counts are shuffled and ties add no cost. Millions of values take two passes; each further
pass handles a few thousand times more.

Input is a long table of ``series`` (an integer, from a small known set) and finite ``value``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rarelens.functions.columns import is_finite, vector
from rarelens.frames import create_local_dataframe

# Bins with more values than this are split into equal-width sub-bins; the rest by distinct value.
DIRECT_VALUES = 200_000
PARTS = 4096

_OPEN_CELLS = (
    "series int, n bigint, before bigint, count bigint, low double, high double"
)


class Quantile(NamedTuple):
    """The two sorted values around position ``(n - 1) * level`` and the interpolation fraction."""

    below: float
    above: float
    fraction: float

    @property
    def value(self) -> float:
        if self.below == self.above:
            return self.below
        return (1 - self.fraction) * self.below + self.fraction * self.above


class SeriesQuantiles(NamedTuple):
    n: int
    quantiles: list[Quantile]


def unpivot_to_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the finite values of ``columns`` to a long table; ``series`` is the column index."""
    return df.select(F.posexplode(vector(columns)).alias("series", "value")).filter(
        is_finite("value")
    )


def build_histogram(values: DataFrame, cell: Column, *extra_aggs: Column) -> DataFrame:
    """Count each series' values per bin.

    The bin expression ``cell`` must be non-decreasing in ``value``.
    """
    return values.groupBy("series", cell.alias("cell")).agg(
        *_bin_aggregates(), *extra_aggs
    )


def find_quantiles(
    values: DataFrame,
    levels: Sequence[float],
    rank_error: float = 0.0,
    histogram: DataFrame | None = None,
) -> dict[int, SeriesQuantiles]:
    """Return the linearly interpolated quantiles of each non-empty series.

    With a ``rank_error``, refinement stops at bins holding at most that fraction of the series and
    interpolates within them. Pass a ``histogram`` from ``build_histogram`` to skip the first pass.
    """
    if histogram is None:
        histogram = build_histogram(
            values, round_to_significant_bits(F.col("value"), 7)
        )
    initial_counts = {
        "n": F.sum("count").over(Window.partitionBy("series")),
        "before": F.lit(0),
    }
    bins = _find_quantile_bins(histogram.withColumns(initial_counts), levels)

    resolved: dict[int, list[Row]] = defaultdict(list)
    while bins:
        unresolved = []
        for bin_row in bins:
            is_resolved = (
                bin_row.low == bin_row.high
                or bin_row["count"] <= rank_error * bin_row.n
            )
            (resolved[bin_row.series] if is_resolved else unresolved).append(bin_row)
        bins = (
            _find_quantile_bins(_subdivide_bins(values, unresolved), levels)
            if unresolved
            else []
        )

    return {
        series: SeriesQuantiles(
            series_bins[0].n,
            [_extract_quantile(series_bins, level) for level in levels],
        )
        for series, series_bins in resolved.items()
    }


def _bin_aggregates() -> list[Column]:
    return [
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def round_to_significant_bits(value: Column, bits: int) -> Column:
    """Round ``value`` to ``bits`` significant bits using Veltkamp's splitting.

    Seven bits give 64 bins per power of two at any scale, so no pass is needed to find the range.
    """
    if bits >= 53:
        return value
    clamped = F.least(F.greatest(value, F.lit(-1e290)), F.lit(1e290))
    scaled = clamped * float(2 ** (53 - bits) + 1)
    return scaled - (scaled - clamped)


def _subdivide_bins(values: DataFrame, bins: list[Row]) -> DataFrame:
    # Small enough to broadcast: at most two bins per series and level.
    bin_ranges = F.broadcast(
        create_local_dataframe(values.sparkSession, bins, _OPEN_CELLS)
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    equal_width_bin = F.rint((value - low) / (high - low) * PARTS)
    sub_bin = F.when(F.col("count") <= DIRECT_VALUES, value).otherwise(equal_width_bin)
    # The coalesce keeps Catalyst from inferring a null check that would compute ``value`` twice.
    in_range = values.join(bin_ranges, "series").filter(
        F.coalesce(value.between(low, high), F.lit(False))
    )
    return in_range.groupBy("series", "n", "before", sub_bin.alias("cell")).agg(
        *_bin_aggregates()
    )


def _find_quantile_bins(histogram: DataFrame, levels: Sequence[float]) -> list[Row]:
    """Collect the bins containing the ranks on either side of each quantile position.

    ``before`` is the number of values that precede the bin in its series.
    """
    cumulative_window = (
        Window.partitionBy("series", "before")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset, count = F.col("before"), F.col("count")

    def contains_target_rank(level: Column) -> Column:
        position = (F.col("n") - 1) * level
        return (F.ceil(position) >= offset) & (F.floor(position) < offset + count)

    return (
        histogram.withColumn(
            "before", offset + F.sum(count).over(cumulative_window) - count
        )
        .filter(
            F.exists(F.lit([float(level) for level in levels]), contains_target_rank)
        )
        .select("series", "n", "before", "count", "low", "high")
        .collect()
    )


def _extract_quantile(bins: list[Row], level: float) -> Quantile:
    def value_at(rank: int) -> float:
        bin_row = next(b for b in bins if b.before <= rank < b.before + b["count"])
        fraction = (rank - bin_row.before) / max(bin_row["count"] - 1, 1)
        return bin_row.low + (bin_row.high - bin_row.low) * fraction

    position = (bins[0].n - 1) * level
    lower_rank = math.floor(position)
    upper_rank = math.ceil(position)
    return Quantile(value_at(lower_rank), value_at(upper_rank), position - lower_rank)
