"""Detect aliased features: those that are constant or a linear combination of earlier ones.

The Gram matrix squares the condition number, so it can rule out aliasing but cannot distinguish
exact from near collinearity. When it is inconclusive, an extra pass factorises the design matrix
with tall-skinny QR (TSQR): each task reduces its rows to an R factor, and the factors are merged by
further QR decompositions (Demmel et al., 2012).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rarelens.frames import tree_aggregate_batches
from rarelens.operators.likelihood import TrainingRows, balance, read_batch

# A feature is aliased if its least-squares residual on the earlier features is below either
# tolerance, relative to the feature's norm and its mean-centred norm respectively.
NORM_TOLERANCE = 2e-11
SPREAD_TOLERANCE = 5e-6

# If all eigenvalues of the unit-diagonal Gram matrix exceed this, every residual is above 3e-5.
_MIN_EIGENVALUE = 1e-9


class LinearDependence(NamedTuple):
    """The linear relationship between one column and the others.

    An aliased column has a ``formula``: its coefficients as a linear combination of earlier
    columns, keyed by index. Any other column has an ``inflation``: its variance inflation factor.
    """

    formula: dict[int, float] | None
    inflation: float | None


def find_aliased_columns(
    training: TrainingRows, stratum_weights: np.ndarray
) -> np.ndarray:
    """Flag the aliased design columns for each row of ``stratum_weights``, over the strata it uses.

    Among linearly dependent columns the earliest are kept, so the intercept is never aliased.
    """
    active_strata = stratum_weights > 0
    has_outliers = training.far_from is not None
    aliased = np.zeros((len(stratum_weights), training.width), bool)
    models_to_check = [
        model
        for model, strata in enumerate(active_strata)
        if training.weights[strata].any()
        and (
            has_outliers
            or not _is_well_conditioned(training.raw_moments[strata].sum(axis=0))
        )
    ]
    if models_to_check:
        r_factors = _compute_r_factors(training)
        for model in models_to_check:
            aliased[model] = _flag_dependent_columns(
                np.concatenate(r_factors[active_strata[model]]), training
            )
    return aliased


def find_linear_dependences(training: TrainingRows) -> list[LinearDependence]:
    """Return each feature's ``LinearDependence`` over all rows. Requires at least one row."""
    matrix = np.concatenate(_compute_r_factors(training))
    scales = training.magnitudes
    independent_cols = np.flatnonzero(
        np.logical_not(_flag_dependent_columns(matrix, training))
    )
    q, r = np.linalg.qr(matrix[:, independent_cols])
    r_inv = np.linalg.inv(r)
    norms = np.linalg.norm(matrix, axis=0)
    vifs = dict(
        zip(independent_cols, (r[1:] ** 2).sum(axis=0) * (r_inv**2).sum(axis=1))
    )

    def solve_formula(column: int) -> dict[int, float]:
        coefficients = zip(independent_cols.tolist(), r_inv @ (q.T @ matrix[:, column]))
        return {
            other: float(coefficient * scales[column] / scales[other])
            for other, coefficient in coefficients
            if abs(coefficient) * norms[other] > SPREAD_TOLERANCE * norms[column]
        }

    return [
        (
            LinearDependence(None, float(vifs[i]))
            if i in vifs
            else LinearDependence(solve_formula(i), None)
        )
        for i in range(1, training.width)
    ]


def _is_well_conditioned(gram_matrix: np.ndarray) -> bool:
    return np.linalg.eigvalsh(balance(gram_matrix)[0])[0] > _MIN_EIGENVALUE


def _compute_r_factors(training: TrainingRows) -> np.ndarray:
    """Compute a square R factor per stratum, preserving the design's column norms and angles."""
    shape = (len(training.weights), training.width, training.width)
    scales = training.magnitudes

    def factorise(batch: pa.RecordBatch) -> np.ndarray:
        strata, weights, values = read_batch(batch)
        design = (
            np.column_stack([np.ones(len(values)), values])
            / scales
            * np.sqrt(weights)[:, None]
        )
        r_factors = np.zeros(shape)
        for stratum in np.unique(strata):
            r = np.linalg.qr(design[strata == stratum], mode="r")
            r_factors[stratum, : len(r)] = r
        return r_factors

    def merge(*r_factors: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.concatenate(r_factors, axis=1), mode="r")

    return tree_aggregate_batches(training.rows, factorise, merge, training.n_tasks)


def _flag_dependent_columns(matrix: np.ndarray, training: TrainingRows) -> list[bool]:
    """Run Gram-Schmidt in column order, flagging and skipping columns with negligible residuals."""
    # A single outlier row would dominate the spread of its features and make them look collinear.
    spread_tolerance = SPREAD_TOLERANCE if training.far_from is None else 0
    basis = matrix[:, :1] / np.linalg.norm(matrix[:, 0])
    is_dependent = [False]
    for column in matrix.T[1:]:
        residual = column - basis[:, 0] * (basis[:, 0] @ column)
        norm, spread = np.linalg.norm([column, residual], axis=1)
        threshold = max(NORM_TOLERANCE * norm, spread_tolerance * spread)
        # Reorthogonalise: the second projection removes the rounding error of the first.
        for _ in range(2):
            residual = residual - basis @ (basis.T @ residual)
        is_dependent.append(np.linalg.norm(residual) <= threshold)
        if not is_dependent[-1]:
            basis = np.column_stack([basis, residual / np.linalg.norm(residual)])
    return is_dependent
