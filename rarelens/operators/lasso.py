"""Logistic regression with an L1 penalty, which drops weak features (Tibshirani, 1996).

The objective is the weighted mean loss plus ``penalty * sum(|coefficient| * sd)``, so it is
invariant to feature scale. Each proximal Newton step is one Spark pass shared by all penalties;
only a small penalised quadratic subproblem is solved between passes. Unlike an unpenalised fit, a
solution exists even when the classes are separable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.errors import ClassBalanceError, UnusableInput
from rarelens.functions.columns import as_column
from rarelens.layout import Layout
from rarelens.operators.likelihood import Likelihood, TrainingRows, invert_symmetric
from rarelens.operators.logistic import (
    MAX_PASSES,
    StratumWeights,
    build_weight_matrix,
    run_solvers,
    training_rows,
)
from rarelens.operators.profile import collect_column_stats

# Convergence tolerance on the largest KKT violation, measured on standardised features.
TOLERANCE = 1e-11

# Coordinate descent limit. An unconverged subproblem still gives a descent step for the next pass.
_MAX_SWEEPS = 100


class SparseFit(NamedTuple):
    """A lasso fit. ``coefficients`` holds the intercept, then the slopes on the original scale."""

    penalty: float
    objective: float
    coefficients: tuple[float, ...]

    @property
    def n_selected(self) -> int:
        return sum(slope != 0 for slope in self.coefficients[1:])


def fit_lasso_path(
    df: DataFrame,
    layout: Layout,
    stratum_weights: StratumWeights,
    penalty_ratios: Sequence[float],
    cache: bool = True,
) -> list[SparseFit]:
    """Fit one model per penalty ratio, relative to the smallest penalty that drops every feature.

    Constant features get a coefficient of 0. Raises ``UnusableInput`` if there is no such penalty
    because no feature is predictive of the label.
    """
    if min(penalty_ratios) <= 0:
        raise ValueError("penalties must be above 0")
    column_stats = collect_column_stats(df, layout.features)
    weight_matrix = build_weight_matrix([stratum_weights])
    # Standardised values are bounded by sqrt(row count), so no outlier handling is needed.
    standardised_df = df.withColumns(
        {
            name: (
                (as_column(name) / 2 - mean / 2) / (stddev / 2)
                if stddev
                else F.lit(0.0)
            )
            for name, mean, stddev in (
                (c.column_name, c.mean, c.deviation) for c in column_stats
            )
        }
    )
    with training_rows(
        standardised_df, layout, weight_matrix, cache, bounded=True
    ) as training:
        null_model, max_penalty = _fit_intercept_only(training, weight_matrix[0])
        solvers = {
            r: _ProximalSolver(training, weight_matrix[0], null_model, r * max_penalty)
            for r in penalty_ratios
        }
        run_solvers(training, solvers, MAX_PASSES)

    means, stddevs = np.array([(c.mean, c.deviation or 1.0) for c in column_stats]).T
    fits = []
    for solver in map(solvers.get, penalty_ratios):
        intercept = solver.best[0]
        slopes = solver.best[1:]
        intercept -= slopes @ (training.centre + means / stddevs)
        coefficients = float(intercept), *(slopes / stddevs + 0.0).tolist()
        fits.append(SparseFit(solver.penalty, float(solver.objective), coefficients))
    return fits


def _fit_intercept_only(
    training: TrainingRows, stratum_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the null model's coefficients and the largest absolute entry of its loss gradient."""
    negative_sums, positive_sums = (
        stratum_weights[y::2] @ training.moments[y::2, 0] for y in (0, 1)
    )
    if not negative_sums[0] or not positive_sums[0]:
        raise ClassBalanceError("a penalised fit needs rows of both classes")
    total = negative_sums + positive_sums
    max_penalty = float(
        np.abs(positive_sums - positive_sums[0] / total[0] * total).max() / total[0]
    )
    if max_penalty < 1e-13:
        raise UnusableInput("no feature tells the classes apart")
    return (
        np.append(
            math.log(positive_sums[0] / negative_sums[0]), np.zeros(len(total) - 1)
        ),
        max_penalty,
    )


class _ProximalSolver:
    """Proximal Newton solver for one penalty.

    A step that increases the objective is retried with the curvature doubled.
    """

    def __init__(
        self,
        training: TrainingRows,
        stratum_weights: np.ndarray,
        start: np.ndarray,
        penalty: float,
    ) -> None:
        self.mix = stratum_weights
        self.penalty = penalty
        self.weight = stratum_weights @ training.weights
        self.penalties = np.append(0, np.full(len(start) - 1, penalty))
        self.best = self.trial = start
        self.objective, self.finished = math.inf, False

    def advance(self, likelihood: Likelihood) -> None:
        objective = likelihood.deviance / 2 / self.weight + self.penalties @ np.abs(
            self.trial
        )
        if objective <= self.objective * (1 + 1e-12):
            self.best, self.objective = self.trial, objective
            self.pull = likelihood.gradient / self.weight
            self.curvature = likelihood.information / self.weight
            self.finished = (
                _kkt_violation(self.best, self.pull, self.penalties) < TOLERANCE
            )
        else:
            self.curvature = 2 * self.curvature
        if not self.finished:
            self.trial = _solve_quadratic_subproblem(
                self.best, self.pull, self.curvature, self.penalties
            )


def _kkt_violation(
    beta: np.ndarray, neg_gradient: np.ndarray, penalties: np.ndarray
) -> float:
    """Return the largest violation of the KKT conditions, which is 0 at the optimum."""
    violations = np.where(
        beta == 0,
        np.abs(neg_gradient) - penalties,
        np.abs(neg_gradient - penalties * np.sign(beta)),
    )
    return violations.max()


def _solve_quadratic_subproblem(
    start: np.ndarray,
    neg_gradient: np.ndarray,
    curvature: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation of the loss.

    Coordinate descent finds the signs; a linear solve on the active set then speeds up convergence.
    """
    beta, neg_gradient = start.copy(), neg_gradient.copy()

    def apply_step(step: np.ndarray) -> None:
        np.add(beta, step, out=beta)
        np.subtract(neg_gradient, curvature @ step, out=neg_gradient)

    for _ in range(_MAX_SWEEPS):
        for j, axis in enumerate(np.eye(len(beta))):
            if curvature[j, j] > 0:
                unpenalised = beta[j] + neg_gradient[j] / curvature[j, j]
                thresholded = math.copysign(
                    max(abs(unpenalised) - penalties[j] / curvature[j, j], 0),
                    unpenalised,
                )
                apply_step(axis * (thresholded - beta[j]))
        active = (beta != 0) | (penalties == 0)
        step = invert_symmetric(curvature * np.outer(active, active))[0] @ (
            neg_gradient - penalties * np.sign(beta)
        )
        zero_crossings = np.where(
            (beta * step < 0) & (penalties > 0), -beta / step, np.inf
        )
        step_size = min(1, zero_crossings.min())
        apply_step(np.where(zero_crossings == step_size, -beta, step_size * step))
        if _kkt_violation(beta, neg_gradient, penalties) < TOLERANCE / 100:
            break
    return beta
