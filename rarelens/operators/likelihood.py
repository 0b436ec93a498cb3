"""Spark aggregations over the training rows for fitting logistic models.

Every row belongs to a *stratum*: one class within one subset of the training data. A model is
defined by a weight per stratum, so any number of models can share each pass. Each task reduces its
Arrow batches to a few ``features x features`` matrices; no input rows are shuffled or collected.

An *outlier* row has a value thousands of times its feature's typical magnitude, such as a sentinel.
It would overflow or dominate the *inlier* sums, so it is excluded here and handled in ``far_rows``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.arrays import as_matrix

# Rows per block within a task, sized to fit in the CPU cache.
BLOCK_ROWS = 2048

# Per-task sums are collected directly up to this total size, and aggregated by a shuffle above it.
COLLECT_BYTES = 32 * 2**20

# Magnitudes are counted in histogram bins that each span a factor of 16; bin b starts at
# 2 ** (4 * b - 1023). Outliers start _FAR_BANDS bins above the feature's median bin, or at about
# 1e60 if that is lower.
_BANDS = 512
_FAR_BANDS = 4
_ALWAYS_FAR_BAND = 306

# Eigenvalues of a unit-diagonal matrix below this are treated as zero.
_RANK_TOLERANCE = 1e-12


class Likelihood(NamedTuple):
    """Likelihood statistics for one model at given coefficients, over a subset of the rows."""

    deviance: float
    misclassified: float
    gradient: np.ndarray
    information: np.ndarray

    def plus(self, other: Iterable) -> Likelihood:
        return Likelihood(*(left + right for left, right in zip(self, other)))


def compute_block_likelihood(
    design: np.ndarray, weights: np.ndarray, margins: np.ndarray
) -> Likelihood:
    """Compute likelihood statistics for a block of rows.

    ``margins`` are the logits of each row's true class; ``design`` must be negated for class 0.
    """
    exp_neg_abs = np.exp(-np.abs(margins))
    error_prob = np.where(margins > 0, exp_neg_abs, 1.0) / (1 + exp_neg_abs)
    weighted_design = (
        design * (np.sqrt(weights * exp_neg_abs) / (1 + exp_neg_abs))[:, None]
    )
    return Likelihood(
        deviance=2 * weights @ (np.log1p(exp_neg_abs) + np.maximum(-margins, 0)),
        misclassified=weights @ (margins <= 0),
        gradient=(weights * error_prob) @ design,
        information=weighted_design.T @ weighted_design,
    )


def balance(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale a symmetric matrix to a unit diagonal; return it as float64 with the column scales."""
    diagonal = np.diag(matrix)
    min_diagonal = 1e8 * np.finfo(matrix.dtype).tiny
    scale = np.where(
        diagonal > min_diagonal, 1 / np.sqrt(np.maximum(diagonal, min_diagonal)), 0
    )
    return (matrix * scale * scale[:, None]).astype(float), scale


def invert_symmetric(matrix: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the (pseudo-)inverse of a symmetric matrix and whether it has full rank.

    The matrix is equilibrated first, so the rank test does not depend on feature scale.
    """
    if not np.isfinite(matrix).all():
        return np.zeros_like(matrix), False
    scaled, scale = balance(matrix)
    eigenvalues, eigenvectors = np.linalg.eigh(scaled)
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    if is_nonzero.all():
        # Unlike eigendecomposition, elimination preserves off-diagonals far below rounding error.
        return np.linalg.inv(scaled) * scale * scale[:, None], True
    basis = eigenvectors[:, is_nonzero] * scale[:, None]
    return (basis / eigenvalues[is_nonzero]) @ basis.T, False


def encode_stratum(subset_id, label):
    """Return the stratum index for a subset and label, given as integers or Spark columns."""
    return 2 * subset_id + label


def read_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract and validate the strata, weights and features of a non-empty training batch."""
    strata = batch["stratum"].to_numpy(zero_copy_only=False)
    weights = batch["weight"].to_numpy(zero_copy_only=False)
    features = as_matrix(batch["features"])
    if (
        not all(np.isfinite(a).all() for a in (strata, weights, features))
        or weights.min() < 0
    ):
        raise ValueError(
            "training rows need a 0/1 label, finite features and a weight >= 0"
        )
    return strata, weights, features


class TrainingRows:
    """Aggregations over a (cached) table of ``stratum``, ``weight`` and a ``features`` array.

    The design matrix is an intercept column followed by the features minus ``centre``, a robust
    location estimate that keeps the sums well conditioned. ``moments[stratum]`` is the weighted
    Gram matrix of the inlier design, and ``weights[stratum]`` is the total weight including
    outliers. ``magnitudes`` approximates each column's maximum absolute value. If there are
    outliers, ``far_from`` holds the per-feature thresholds and initialisation takes a second pass.

    Set ``bounded`` to skip outlier detection for bounded features, such as standardised ones.
    """

    def __init__(
        self, rows: DataFrame, n_features: int, n_strata: int, bounded: bool = False
    ) -> None:
        self.rows = rows
        self.n_tasks = 0
        self.far_from: np.ndarray | None = None
        self.width = n_features + 1
        self.centre = np.zeros(n_features)

        def add_moments(totals, stratum, weights, design):
            moments, median_sums, histogram = totals
            moments[stratum] += (design.T * weights) @ design
            median_sums += len(design) * np.median(
                design[:: 1 + len(design) // 64], axis=0
            )
            bins = (design.view(np.int64) >> 54 & _BANDS - 1) + _BANDS * np.arange(
                design.shape[1]
            )
            histogram += np.bincount(bins.ravel(), minlength=histogram.size).reshape(
                histogram.shape
            )

        shapes = (n_strata, self.width, self.width), (self.width,), (self.width, _BANDS)
        moments, median_sums, histogram = self._add_up(add_moments, *shapes)
        self.weights = moments[:, 0, 0]
        histogram[:, 0] = 0
        cum_counts = histogram.cumsum(axis=1)
        median_bin, max_bin = (
            (cum_counts >= q * cum_counts[:, -1:]).argmax(axis=1) for q in (0.5, 1)
        )
        self.magnitudes = 2.0 ** (4 * max_bin - 1022)
        first_outlier_bin = np.minimum(median_bin + _FAR_BANDS, _ALWAYS_FAR_BAND)
        if not bounded and (max_bin >= first_outlier_bin).any():
            self.far_from = 2.0 ** (4 * first_outlier_bin[1:] - 1023)
            moments, median_sums, _ = self._add_up(add_moments, *shapes)

        if median_sums[0] > 0:
            self.centre = median_sums[1:] / median_sums[0]
        shift = np.eye(self.width)
        shift[1:, 0] = -self.centre
        self.raw_moments = moments
        self.moments = shift @ moments @ shift.T

    def likelihoods(
        self, weight_matrix: np.ndarray, coefficients: np.ndarray
    ) -> list[Likelihood]:
        """Evaluate all models on the inliers in one pass. Both arguments have one row per model."""

        def add_likelihoods(totals, stratum, weights, design):
            signed_design = design if stratum % 2 else np.negative(design, out=design)
            for model in np.flatnonzero(weight_matrix[:, stratum]):
                model_weights = weights * weight_matrix[model, stratum]
                margins = signed_design @ coefficients[model]
                for total, partial in zip(
                    totals,
                    compute_block_likelihood(signed_design, model_weights, margins),
                ):
                    total[model] += partial

        n, width = len(weight_matrix), self.width
        totals = self._add_up(
            add_likelihoods, (n,), (n,), (n, width), (n, width, width)
        )
        return [Likelihood(*stats) for stats in zip(*totals)]

    def _add_up(
        self, accumulate: Callable, *shapes: tuple[int, ...]
    ) -> list[np.ndarray]:
        """Reduce each partition's blocks to arrays with ``accumulate``, then sum the results."""
        centre = self.centre
        outlier_thresholds = self.far_from
        end_offsets = np.cumsum([np.prod(shape) for shape in shapes])
        size = int(end_offsets[-1])

        def unflatten(total: np.ndarray) -> list[np.ndarray]:
            return [
                part.reshape(shape)
                for part, shape in zip(np.split(total, end_offsets), shapes)
            ]

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The extra trailing element counts the tasks.
            total = np.append(np.zeros(size), 1.0)
            totals = unflatten(total)
            with np.errstate(all="ignore"):
                for batch in filter(len, batches):
                    for block in _iter_inlier_blocks(batch, centre, outlier_thresholds):
                        accumulate(totals, *block)
            yield pa.record_batch({"sums": [total]})

        partial_sums_df = self.rows.mapInArrow(
            aggregate_partition, "sums array<double>"
        )
        if 0 < self.n_tasks * size * 8 <= COLLECT_BYTES:
            total = as_matrix(partial_sums_df.toArrow()["sums"]).sum(axis=0)
        else:
            nonzero_df = partial_sums_df.select(F.posexplode("sums")).filter("col != 0")
            positions, sums = nonzero_df.groupBy("pos").sum("col").toArrow()
            total = np.zeros(size + 1)
            total[positions.to_numpy()] = sums.to_numpy()
        self.n_tasks = int(total[-1])
        return unflatten(total)


def _iter_inlier_blocks(
    batch: pa.RecordBatch, centre: np.ndarray, outlier_thresholds: np.ndarray | None
) -> Iterator[tuple]:
    """Yield a batch's inliers in single-stratum blocks of ``(stratum, weights, design)``."""
    strata, weights, features = read_batch(batch)
    is_inlier = outlier_thresholds is None or (
        np.abs(features) < outlier_thresholds
    ).all(axis=1)
    for stratum in np.unique(strata):
        row_indices = np.flatnonzero((strata == stratum) & is_inlier)
        for start in range(0, len(row_indices), BLOCK_ROWS):
            block = row_indices[start : start + BLOCK_ROWS]
            design = np.ones((len(block), len(centre) + 1))
            np.subtract(features[block], centre, out=design[:, 1:])
            yield stratum, weights[block], design
