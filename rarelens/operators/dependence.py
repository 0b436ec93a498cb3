"""Partial dependence (Friedman, Annals of Statistics 29(5), 2001) and what-if scores.

Fixing a feature at a value splits the logit into a *base logit*, which depends only on the row, and
an *offset*, which depends only on the value. One scan therefore covers every feature and grid
point. Probability increases monotonically with the base logit, so its quantiles give the band at
every grid point; they are converted to probabilities before interpolation.

All functions require finite feature values.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rarelens.frames import cached, create_local_dataframe, rescanned
from rarelens.functions import moments
from rarelens.functions.arrays import as_matrix
from rarelens.functions.columns import (
    nested_literal,
    probability,
    quoted,
    share,
    vector,
)
from rarelens.operators.profile import collect_column_stats, aggregate_per_column
from rarelens.operators.quantiles import (
    Quantile,
    SeriesQuantiles,
    unpivot_to_series,
    build_histogram,
    find_quantiles,
)
from rarelens.operators.scoring import Coefficients, score_models
from rarelens.session import run_concurrently

# Grids span the mean plus or minus this many standard deviations, and bands span these quantiles.
# Both correspond to the central 95%.
GRID_DEVIATIONS = 1.96
BAND = (0.025, 0.975)

# Maximum rank error of approximate bands, as a fraction of the row count.
BAND_RANK_ERROR = 0.001

DEPENDENCE_SCHEMA = (
    "var_name string, grid_index int, var_value double, "
    "mean_prob double, lower double, upper double"
)


class Sweep(NamedTuple):
    """Model coefficients with the fixed features zeroed, and the logit offset for each scenario."""

    rest: list[float]
    shifts: list[float]


class Response(NamedTuple):
    """The mean probability for one scenario, and the band covering the central 95% of the rows."""

    mean_prob: float | None = None
    lower: float | None = None
    upper: float | None = None


class Grids(NamedTuple):
    n_rows: int
    values: dict[str, list[float]]


def resolve_sweep_features(
    features: Sequence[str], swept: Sequence[str] | None
) -> Sequence[str]:
    """Return the features to sweep (all by default), rejecting any that are not in the model."""
    unknown = set(swept or ()) - set(features)
    if unknown:
        raise ValueError(f"the model has no features {sorted(unknown)}")
    return swept or features


def build_sweep(
    features: Sequence[str],
    coefficients: Coefficients,
    scenarios: Sequence[Mapping[str, float]],
) -> Sweep:
    """Build a sweep over ``scenarios``, which must all assign values to the same features."""
    slopes = dict(zip(features, coefficients[1:], strict=True))
    offsets = [
        float(sum(slopes[name] * x for name, x in scenario.items()))
        for scenario in scenarios
    ]
    base_slopes = [
        0.0 if name in scenarios[0] else slope for name, slope in slopes.items()
    ]
    return Sweep([coefficients[0], *base_slopes], offsets)


def build_default_grids(rows: DataFrame, features: Sequence[str], points: int) -> Grids:
    """Build an evenly spaced grid over each feature's mean +/- 1.96 standard deviations.

    Grids are not clipped to the observed range, and are omitted if there are fewer than two rows.
    """
    return build_grids_from_spreads(collect_column_stats(rows, features), points)


def build_grids_from_spreads(stats: Sequence[Row], points: int) -> Grids:
    """Build the same grids as ``build_default_grids`` from ``collect_column_stats`` output."""
    z_scores = np.linspace(-GRID_DEVIATIONS, GRID_DEVIATIONS, points)
    # Compute at half scale so that a point overflows only if its final value is out of range.
    half_grids = {
        c.column_name: c.mean / 2 + c.deviation / 2 * z_scores for c in stats if c.n > 1
    }
    values = {name: (2 * half_grid).tolist() for name, half_grid in half_grids.items()}
    return Grids(stats[0].n if stats else 0, values)


def feature_grid(
    rows: DataFrame, features: Sequence[str], points: int = 100
) -> DataFrame:
    """Return the output of ``build_default_grids`` as a DataFrame."""
    grids = build_default_grids(rows, features, points).values
    records = [
        (name, i, x) for name, values in grids.items() for i, x in enumerate(values)
    ]
    schema = "var_name string, grid_index int, var_value double"
    return create_local_dataframe(rows.sparkSession, records, schema)


def compute_responses(
    rows: DataFrame,
    n_rows: int,
    features: Sequence[str],
    sweeps: Sequence[Sweep],
    bands: bool = True,
    approximate: bool = False,
) -> list[list[Response]]:
    """Compute the response over all rows for each scenario of each sweep.

    ``n_rows`` is only a sizing hint for execution, so an upper bound is sufficient.
    """
    means, series_quantiles = {}, {}
    if sweeps:
        with rescanned(rows.selectExpr(*map(quoted, features)), n_rows) as features_df:
            base_logits_df = score_models(
                features_df, features, [sweep.rest for sweep in sweeps], keep=[]
            )
            base_logits_df = base_logits_df.selectExpr(
                "model AS series", "logit AS value"
            )
            if approximate:
                means, series_quantiles = _estimate_from_histogram(
                    base_logits_df, sweeps
                )
            else:
                means, series_quantiles = run_concurrently(
                    rows.sparkSession,
                    lambda: _mean_probabilities(features_df, features, sweeps),
                    lambda: find_quantiles(base_logits_df, BAND) if bands else {},
                )

    def build_response(series: int, point: int, offset: float) -> Response:
        bounds = (
            series_quantiles[series].quantiles if series in series_quantiles else []
        )
        return Response(
            means.get((series, point)), *(_band_edge(q, offset) for q in bounds)
        )

    return [
        [
            build_response(series, point, offset)
            for point, offset in enumerate(sweep.shifts)
        ]
        for series, sweep in enumerate(sweeps)
    ]


def partial_dependence(
    rows: DataFrame,
    features: Sequence[str],
    coefficients: Coefficients,
    swept: Sequence[str] | None = None,
    points: int = 10,
    approximate: bool = False,
) -> DataFrame:
    """Compute the mean probability and band along the grid of each ``swept`` feature in turn.

    The band shows the spread across rows, not the uncertainty of the mean. With ``approximate``,
    the cost is independent of ``points``, and means are within 0.1% of the exact values.
    """
    grids = build_default_grids(rows, resolve_sweep_features(features, swept), points)
    return dependence_on_grids(rows, features, coefficients, [grids], approximate)[0]


def dependence_on_grids(
    rows: DataFrame,
    features: Sequence[str],
    coefficients: Coefficients,
    grid_sets: Sequence[Grids],
    approximate: bool = False,
) -> list[DataFrame]:
    """Return one ``partial_dependence`` DataFrame per set of grids, sharing the same scans."""
    sweeps = [
        build_sweep(features, coefficients, [{name: x} for x in values])
        for grids in grid_sets
        for name, values in grids.values.items()
    ]
    responses = iter(
        compute_responses(
            rows, grid_sets[0].n_rows, features, sweeps, approximate=approximate
        )
    )
    record_sets = [
        [
            (name, index, x, *response)
            for name, values in grids.values.items()
            for index, (x, response) in enumerate(zip(values, next(responses)))
        ]
        for grids in grid_sets
    ]
    return [
        create_local_dataframe(rows.sparkSession, records, DEPENDENCE_SCHEMA)
        for records in record_sets
    ]


def feature_influence(
    rows: DataFrame, features: Sequence[str], models: Mapping[str, Coefficients]
) -> DataFrame:
    """Rank each model's features by absolute change in mean probability between grid endpoints."""
    grids = build_default_grids(rows, features, 2)
    pairs = [(model, name) for model in models for name in grids.values]
    sweeps = [
        build_sweep(features, models[model], [{name: x} for x in grids.values[name]])
        for model, name in pairs
    ]
    responses = compute_responses(rows, grids.n_rows, features, sweeps, bands=False)
    records = [
        (*pair, low.mean_prob, high.mean_prob)
        for pair, (low, high) in zip(pairs, responses)
    ]
    schema = "model_name string, var_name string, low_prob double, high_prob double"
    # Round so that floating-point error does not determine the order of features with no effect.
    effect_size = F.round(F.abs(F.col("high_prob") - F.col("low_prob")), 9)
    rank_window = Window.partitionBy("model_name").orderBy(
        effect_size.desc(), "var_name"
    )
    influence_df = create_local_dataframe(rows.sparkSession, records, schema)
    return influence_df.withColumn("influence_rank", F.row_number().over(rank_window))


def logit_dependence(
    rows: DataFrame,
    features: Sequence[str],
    coefficients: Coefficients,
    swept: Sequence[str] | None = None,
    max_points: int = 51,
) -> DataFrame:
    """Compute the mean logit on an evenly spaced grid from each feature's minimum to its maximum.

    The number of points is the feature's distinct count, capped at ``max_points``. The logit is
    linear in the features, so its mean can be computed from the feature means alone.
    """
    swept = resolve_sweep_features(features, swept)
    stats_df = aggregate_per_column(
        rows,
        features,
        mean=moments.mean("value"),
        low=F.min("value"),
        high=F.max("value"),
        # A lower bound on the distinct count, since values may hash to the same one of 64 bits.
        at_least=F.expr("bit_count(bit_or(shiftleft(1L, hash(value))))"),
    )
    stats = {row.column_name: row for row in stats_df.collect()}
    available_features = [name for name in swept if name in stats]
    features_to_count = [
        name for name in available_features if stats[name].at_least < max_points
    ]
    distinct_counts = (
        _distinct_counts(rows, features_to_count) if features_to_count else {}
    )

    records = []
    for name in available_features:
        points = min(max_points, distinct_counts.get(name, max_points))
        values = (
            2 * np.linspace(stats[name].low / 2, stats[name].high / 2, points)
        ).tolist()
        (intercept, *slopes), offsets = build_sweep(
            features, coefficients, [{name: x} for x in values]
        )
        base_logit = intercept + math.fsum(
            slope * stats[feature].mean for slope, feature in zip(slopes, features)
        )
        records += [
            (name, i, x, base_logit + offset)
            for i, (x, offset) in enumerate(zip(values, offsets))
        ]
    schema = "var_name string, grid_index int, var_value double, mean_logit double"
    return create_local_dataframe(rows.sparkSession, records, schema)


def _distinct_counts(rows: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    counts = (
        unpivot_to_series(rows, columns).distinct().groupBy("series").count().collect()
    )
    return {columns[series]: count for series, count in counts}


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def _band_edge(base_quantile: Quantile, offset: float) -> float:
    below, above = _sigmoid(
        np.array([base_quantile.below, base_quantile.above]) + offset
    ).tolist()
    return Quantile(below, above, base_quantile.fraction).value


def _collect_means(partials_df: DataFrame) -> dict[tuple[int, int], float]:
    """Combine partial ``sum`` and ``count`` aggregates into one mean per sweep and scenario."""
    means_table = (
        partials_df.groupBy("series", "point")
        .agg(share(F.sum("sum"), F.sum("count")))
        .toArrow()
    )
    series, points, means = (column.to_pylist() for column in means_table.columns)
    return dict(zip(zip(series, points), means))


def _mean_probabilities(
    rows: DataFrame, features: Sequence[str], sweeps: Sequence[Sweep]
) -> dict[tuple[int, int], float]:
    """Compute the exact mean probability per sweep and scenario.

    Each row needs hundreds of exponentials, so the sums are vectorised per batch with NumPy.
    """
    base_models = np.array([sweep.rest for sweep in sweeps])
    offsets = [np.array(sweep.shifts)[:, None] for sweep in sweeps]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(len(offset)) for offset in offsets]
        counts = np.zeros(len(offsets), np.int64)
        for batch in filter(len, batches):
            values = as_matrix(batch[0])
            counts += len(values)
            for total, coefs, offset in zip(sums, base_models, offsets):
                total += _sigmoid(values @ coefs[1:] + coefs[0] + offset).sum(axis=1)
        yield pa.record_batch(
            {"series": np.arange(len(sums)), "count": counts, "sums": sums}
        )

    partials_df = rows.select(vector(features).alias("features")).mapInArrow(
        aggregate_partition, "series bigint, count bigint, sums array<double>"
    )
    return _collect_means(
        partials_df.select("*", F.posexplode("sums").alias("point", "sum"))
    )


def _estimate_from_histogram(
    base_logits_df: DataFrame, sweeps: Sequence[Sweep]
) -> tuple[dict[tuple[int, int], float], dict[int, SeriesQuantiles]]:
    """Estimate mean probabilities and band quantiles from one histogram of the base logits.

    Replacing the logits in a bin with their mean gives a relative probability error below
    width^2 / 8, wherever the bin lies. The bin width is 1/128 logit for bands and 1/16 for means.
    """
    offsets = nested_literal([sweep.shifts for sweep in sweeps], "array<array<double>>")
    histogram_df = build_histogram(
        base_logits_df, F.rint(F.col("value") * 128), F.sum("value").alias("total")
    )
    with cached(histogram_df) as bins_df:
        partials_df = (
            bins_df.groupBy("series", F.rint(F.col("cell") / 8))
            .agg(
                F.sum("count").alias("count"),
                (F.sum("total") / F.sum("count")).alias("mean"),
            )
            .select(
                "*",
                F.posexplode(F.get(offsets, F.col("series"))).alias("point", "shift"),
            )
            .withColumn(
                "sum", F.col("count") * probability(F.col("mean") + F.col("shift"))
            )
        )
        return _collect_means(partials_df), find_quantiles(
            base_logits_df, BAND, BAND_RANK_ERROR, bins_df
        )
