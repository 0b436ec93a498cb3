"""Logistic fitting with outlier rows, such as sentinel values, without clipping or dropping them.

An outlier's log-likelihood is poorly approximated by a quadratic in the coefficients. It acts as a
barrier: flat on one side and almost vertical on the other. Newton's method overshoots the barrier,
then recovers by one logit per pass, which can take hundreds of passes. So after each pass, the
quadratic approximation for the inliers is maximised together with the *exact* likelihood of the
outliers. These inner iterations read only the outliers: they stop at the first barrier, move along
it, and extrapolate to where the gradient of its rows cancels that of all other rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rarelens.errors import PassLimitError
from rarelens.frames import tree_aggregate_batches
from rarelens.functions.columns import nested_literal
from rarelens.functions.pivoting import SATURATED_MARGIN, Basis, choose_basis
from rarelens.operators.likelihood import (
    Likelihood,
    TrainingRows,
    balance,
    compute_block_likelihood,
    invert_symmetric,
    read_batch,
)
from rarelens.sources.scratch import materialise_with_metrics

# Maximum number of distinct outliers to collect to the driver; larger tables are scanned each step.
FETCHED_ROWS = 4096

# Safety limit on inner iterations; reaching it raises PassLimitError.
MAX_STEPS = 5000

# A row is a barrier if a step would reduce its margin by more than _STEEP logits. The step stops
# short by a relative gap of _WALL_GAP, so that rounding error cannot cross the barrier.
_STEEP = 30
_WALL_GAP = 1e-11

# Candidate step sizes evaluated in a single scan, for Newton and extrapolation steps respectively.
_STEP_LENGTHS = 2.0 ** np.arange(-20, 1)
_STRIDE_LENGTHS = 1 / (1 + 2.0 ** np.arange(-12, 13))

# Directional derivatives of the likelihood below this are treated as rounding error.
_NO_GAIN = 1e-18


class SolverState(NamedTuple):
    """Coefficients as ``coordinates`` in a ``basis``, and the outlier likelihood ``far`` in it."""

    basis: Basis
    coordinates: np.ndarray
    far: Likelihood

    @property
    def axes(self) -> np.ndarray:
        """The change-of-basis matrix from coordinates to coefficients."""
        return self.basis.express(
            np.eye(len(self.coordinates), dtype=self.coordinates.dtype)
        )

    @property
    def coefficients(self) -> np.ndarray:
        return (self.axes @ self.coordinates).astype(float)

    def rounded_safely(self) -> np.ndarray:
        """Return the coefficients, adjusted so rounding cannot flip the sign of a pivot margin."""
        coordinates = self.coordinates.copy()
        magnitudes = np.abs(self.axes @ self.coordinates)
        for column, pivot in zip(*self.basis):
            roundoff = (
                4 * len(pivot) * np.finfo(float).eps * (np.abs(pivot) @ magnitudes)
            )
            if 0 < coordinates[column] < roundoff:
                coordinates[column] = roundoff
            magnitudes[column] = abs(coordinates[column])
        return self._replace(coordinates=coordinates).coefficients


class NoOutlierRows:
    """Replacement for ``OutlierRows`` that takes a plain Newton step when there are no outliers."""

    def locate(self, coefficients: np.ndarray) -> SolverState:
        return SolverState(
            Basis(), coefficients, Likelihood(0.0, 0.0, np.zeros(1), np.zeros((1, 1)))
        )

    def maximise(
        self, start: SolverState, inliers: Likelihood, precision: float
    ) -> SolverState:
        return self.locate(
            start.coordinates
            + invert_symmetric(inliers.information)[0] @ inliers.gradient
        )


class OutlierTable:
    """The deduplicated outlier rows of a training table, materialised once."""

    def __init__(self, training: TrainingRows) -> None:
        thresholds = nested_literal(training.far_from.tolist(), "array<double>")
        is_extreme = F.zip_with(
            "features", thresholds, lambda value, limit: F.abs(value) >= limit
        )
        outliers_df = training.rows.filter(F.array_contains(is_extreme, True))
        distinct_df = outliers_df.groupBy("stratum", "features").agg(
            F.sum("weight").alias("weight")
        )
        self._rows, metrics = materialise_with_metrics(distinct_df, size=F.count("*"))
        self._fetched = None
        if metrics["size"] <= FETCHED_ROWS:
            self._fetched = pa.concat_batches(self._rows.toArrow().to_batches())

    def fold(self, aggregate_batch: Callable, merge: Callable) -> tuple:
        if self._fetched is not None:
            return aggregate_batch(self._fetched)
        return tree_aggregate_batches(
            self._rows, aggregate_batch, merge, len(self._rows.inputFiles())
        )


class OutlierRows:
    """One model's outlier rows, weighted by ``stratum_weights`` and restricted to ``columns``."""

    def __init__(
        self,
        table: OutlierTable,
        training: TrainingRows,
        stratum_weights: np.ndarray,
        columns: np.ndarray | slice = slice(None),
    ) -> None:
        self._table = table
        self._view = (stratum_weights, training.centre, columns)
        # Use extended precision when squaring the largest values could overflow a double.
        self._real = np.longdouble if training.magnitudes.max() > 1e60 else np.float64
        sum_squares = np.diag(np.tensordot(stratum_weights, training.moments, 1))[
            columns
        ]
        self._usual = np.where(
            sum_squares > 0, np.sqrt(sum_squares / sum_squares[0]), 1.0
        )
        self._usual[0] = np.inf

    def locate(self, coefficients: np.ndarray) -> SolverState:
        return self._settle_at(Basis(), coefficients.astype(self._real))

    def state(self, coordinates: np.ndarray, basis: Basis = Basis()) -> Likelihood:
        def compute_likelihood(rows: np.ndarray, weights: np.ndarray) -> tuple:
            rows = basis.express(rows)
            return tuple(compute_block_likelihood(rows, weights, rows @ coordinates))

        return Likelihood(
            *self._fold(
                compute_likelihood, lambda *partials: tuple(map(sum, zip(*partials)))
            )
        )

    def maximise(
        self, start: SolverState, inliers: Likelihood, precision: float
    ) -> SolverState:
        """Maximise the outlier likelihood plus the quadratic model of ``inliers`` around ``start``.

        Converges when a full step changes each unsaturated pivot margin, and the outlier margins
        in aggregate, by less than ``precision`` logits.
        """
        current = start
        initial_coefficients = start.coefficients

        def compute_inlier_gradient(
            axes: np.ndarray, coordinates: np.ndarray
        ) -> np.ndarray:
            return axes.T @ (
                inliers.gradient
                - inliers.information @ (axes @ coordinates - initial_coefficients)
            )

        for _ in range(MAX_STEPS):
            (basis, at, outliers), axes = current, current.axes
            curvature = axes.T @ inliers.information @ axes
            inlier_gradient = compute_inlier_gradient(axes, at)
            gradient = inlier_gradient + outliers.gradient
            roundoff = (
                1e-14
                * np.abs(axes.T)
                @ (np.abs(inliers.information) @ np.abs(axes @ at))
            )
            gradient[np.abs(gradient) <= roundoff] = 0
            step = _solve_newton_step(curvature + outliers.information, gradient)
            initial_slope = gradient @ step
            step_size = self._step_length(
                basis, at, step, inlier_gradient, curvature, initial_slope
            )
            at = at + step_size * step

            active_pivots = np.isin(np.arange(len(at)), basis.columns) & (
                np.abs(at) < SATURATED_MARGIN
            )
            if step_size == 1:
                directions = _extrapolate_steps(
                    np.where(active_pivots, step, 0),
                    outliers.gradient,
                    compute_inlier_gradient(axes, at),
                )
                for direction in directions:
                    inlier_gradient = compute_inlier_gradient(axes, at)
                    slopes, _ = self._probe(
                        basis,
                        at,
                        direction,
                        inlier_gradient,
                        curvature,
                        _STRIDE_LENGTHS,
                    )
                    fraction = _STRIDE_LENGTHS[slopes >= 0].max(initial=0)
                    at = at + fraction * direction
                    if fraction >= 1 / 2:
                        break
            current = self._settle_at(basis, at)
            step_norm = np.sqrt(
                abs(step @ outliers.information @ step) / (1 + outliers.deviance)
            )
            if (
                step_size == 1
                and np.abs(step[active_pivots]).max(initial=step_norm) < precision
            ):
                return current
        raise PassLimitError(
            f"the extreme rows have not settled after {MAX_STEPS} steps"
        )

    def _settle_at(self, basis: Basis, at: np.ndarray) -> SolverState:
        """Choose a basis at ``at`` by tournament pivoting and evaluate the likelihood in it."""
        inlier_scales = self._usual

        def select_pivots(rows: np.ndarray, margins: np.ndarray) -> tuple:
            _, pivot_indices = choose_basis(rows, margins, inlier_scales)
            return rows[pivot_indices], margins[pivot_indices]

        candidates, margins = self._fold(
            lambda rows, _: select_pivots(rows, basis.express(rows) @ at),
            lambda *partials: select_pivots(*map(np.concatenate, zip(*partials))),
        )
        new_basis, pivot_indices = choose_basis(candidates, margins, inlier_scales)
        coordinates = basis.express(np.eye(len(at), dtype=at.dtype)) @ at
        coordinates[list(new_basis.columns)] = margins[pivot_indices]
        return SolverState(new_basis, coordinates, self.state(coordinates, new_basis))

    def _step_length(
        self,
        basis: Basis,
        at: np.ndarray,
        step: np.ndarray,
        inlier_gradient: np.ndarray,
        curvature: np.ndarray,
        initial_slope: float,
    ) -> float:
        """Line-search a Newton step, stopping at a barrier or once the likelihood stops rising."""
        if not initial_slope > 0:
            return 1
        slopes, barrier_step = self._probe(
            basis, at, step, inlier_gradient, curvature, _STEP_LENGTHS, initial_slope
        )
        max_step = _STEP_LENGTHS[slopes >= -initial_slope / 4 - _NO_GAIN].max(
            initial=_STEP_LENGTHS[0]
        )
        return barrier_step if barrier_step < min(1, 2 * max_step) else max_step

    def _probe(
        self,
        basis: Basis,
        at: np.ndarray,
        step: np.ndarray,
        inlier_gradient: np.ndarray,
        curvature: np.ndarray,
        step_sizes: np.ndarray,
        initial_slope: float = 1.0,
    ) -> tuple[np.ndarray, float]:
        """Return the likelihood's slope at each step size, and the step size to the first barrier.

        A barrier is where the directional derivative of one steep row cancels ``initial_slope``.
        """

        def evaluate_batch(rows: np.ndarray, weights: np.ndarray) -> tuple:
            margins, deltas = (basis.express(rows) @ np.column_stack([at, step])).T
            slopes = [
                (weights * deltas) @ (1 / (1 + np.exp(margins + t * deltas)))
                for t in step_sizes
            ]
            min_margins = np.maximum(
                np.log(-deltas * weights / initial_slope), _WALL_GAP * margins
            )
            is_barrier = (
                (deltas < -_STEEP)
                & (-deltas * weights > initial_slope)
                & (margins > min_margins)
            )
            return np.array(slopes), ((min_margins - margins) / deltas)[is_barrier].min(
                initial=np.inf
            )

        outlier_slopes, barrier_step = self._fold(
            evaluate_batch, lambda a, b: (a[0] + b[0], min(a[1], b[1]))
        )
        return (
            inlier_gradient @ step
            - step_sizes * (step @ curvature @ step)
            + outlier_slopes,
            barrier_step,
        )

    def _fold(self, kernel: Callable, merge: Callable) -> tuple:
        """Aggregate ``kernel`` over each batch's design rows (negated for class 0) and weights."""
        (stratum_weights, centre, columns), dtype = self._view, self._real

        def aggregate_batch(batch: pa.RecordBatch) -> tuple:
            strata, weights, features = read_batch(batch)
            weights = weights * stratum_weights[strata]
            design = np.column_stack([np.ones(len(features)), features - centre])[
                :, columns
            ]
            signed_design = design * (2 * (strata % 2) - 1)[:, None]
            with np.errstate(all="ignore"):
                return kernel(
                    signed_design[weights > 0].astype(dtype), weights[weights > 0]
                )

        return self._table.fold(aggregate_batch, merge)


def _solve_newton_step(information: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Compute a Newton step, lightly damped to stay finite when the pivots are about to change."""
    scaled, scale = balance(information)
    return scale * (
        np.linalg.inv(scaled + 1e-13 * np.eye(len(scale))) @ (scale * gradient)
    )


def _extrapolate_steps(
    step: np.ndarray, outlier_gradient: np.ndarray, inlier_gradient: np.ndarray
) -> list[np.ndarray]:
    """Return candidate extrapolation steps if any pivot is moving away from its barrier.

    Such a pivot moves by about one logit per step. Its gradient decays by a factor of e per logit,
    which predicts where it cancels the inlier gradient. If both point the same way, the pivot is
    extrapolated to saturation. The second candidate keeps the step's direction, because pivots
    can only move together when there are more active barriers than dimensions.
    """
    leaving_barrier = np.abs(np.abs(step) - 1) < 0.3
    if not leaving_barrier.any():
        return []
    equilibrium_distance = np.fmax(
        np.log(np.abs(outlier_gradient))
        - np.log(np.abs(inlier_gradient))
        - np.abs(step),
        0,
    )
    logits = np.where(
        np.sign(inlier_gradient) == -np.sign(step),
        equilibrium_distance,
        SATURATED_MARGIN,
    )
    joint_step = np.where(np.abs(step) < _STEEP, step * SATURATED_MARGIN, 0)
    return [np.where(leaving_barrier, np.sign(step) * logits, 0), joint_step]
