"""Unpenalised maximum-likelihood logistic regression, fitting multiple models at once.

Each Newton step is one Spark pass (see ``likelihood``) shared by all unfinished models, so six
strategies or twenty resamples need no more scans than one. MLlib needs separate passes for each
model, and reports neither the deviance per step nor whether the classes were separable.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Collection, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.errors import ConvergenceError, PassLimitError
from rarelens.frames import cached, create_local_dataframe
from rarelens.functions.columns import as_column, binary_label, vector
from rarelens.layout import INTERCEPT, Layout
from rarelens.operators.aliasing import find_aliased_columns
from rarelens.operators.far_rows import (
    OutlierRows,
    OutlierTable,
    NoOutlierRows,
    SolverState,
)
from rarelens.operators.likelihood import (
    Likelihood,
    TrainingRows,
    invert_symmetric,
    encode_stratum,
)

Name = TypeVar("Name", bound=Hashable)

# A model's training weight for each (part, label) stratum; omitted strata are excluded.
StratumWeights = Mapping[tuple[int, int], float]

# Convergence threshold on the root mean square change in the logits per step. Newton's method
# converges quadratically, so the coefficients are then accurate to about twelve digits.
STEP_TOLERANCE = 1e-6

# A safeguard only: a fit that reaches it raises instead of returning unfinished coefficients.
MAX_PASSES = 200

# Partial separation: a step affects only rows whose probabilities are this close to 0 or 1.
_SATURATED = 1e-22

# Step tolerances for outlier rows, in logits: between passes, and for the final step.
_ROUGHLY, _FINELY = 0.3, 1e-4


def build_class_stratum_weights(
    negative_weight: float = 1.0, positive_weight: float = 1.0
) -> StratumWeights:
    """Return stratum weights for training on the whole table (part 0), one per class."""
    return {(0, 0): negative_weight, (0, 1): positive_weight}


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model; ``coefficients`` holds the intercept, then the features, in original units.

    ``converged`` means that a unique finite optimum was reached. Separable classes have none; the
    coefficients are then only usable for scoring and have no standard errors. ``aliased`` features
    get a zero coefficient and no standard error, and prevent convergence unless the layout sets
    ``drop_aliased``. ``class_rows`` (the sum of row weights) and ``class_weight`` (that sum after
    applying stratum weights) are indexed by label.
    """

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    std_errors: tuple[float | None, ...] | None
    deviance: float
    converged: bool
    passes: int
    class_rows: tuple[float, float]
    class_weight: tuple[float, float]
    aliased: tuple[str, ...] = ()

    @property
    def terms(self) -> tuple[str, ...]:
        return (INTERCEPT, *self.features)

    @property
    def n_estimated(self) -> int:
        return len(self.terms) - len(self.aliased)

    @property
    def train_rows(self) -> int:
        return round(sum(self.class_rows))

    @property
    def null_deviance(self) -> float:
        """The deviance of the intercept-only model with the same weights."""
        return _null_deviance(self.class_weight)

    @property
    def aic(self) -> float | None:
        """The AIC, treating row weights as counts, or ``None`` if class weights were applied."""
        unweighted = self.class_weight == self.class_rows
        return self.deviance + 2 * self.n_estimated if unweighted else None

    def reweighted(self, factor: float) -> LogisticFit:
        """Return the equivalent fit with every weight multiplied by ``factor``."""
        std_errors = self.std_errors and tuple(
            e and e / math.sqrt(factor) for e in self.std_errors
        )
        weights = tuple(weight * factor for weight in self.class_weight)
        deviance = self.deviance * factor
        return replace(
            self, std_errors=std_errors, deviance=deviance, class_weight=weights
        )

    def require_converged(self, name: str = "the model") -> LogisticFit:
        if not self.converged:
            cause = (
                f"aliased: {', '.join(self.aliased)}"
                if self.aliased
                else "none aliased"
            )
            details = f"{self.passes} passes; {cause}"
            raise ConvergenceError(f"{name} has no unique finite optimum ({details})")
        return self


class TraceStep(NamedTuple):
    iteration: int
    deviance: float
    converged: bool


def fit_logistic(
    rows: DataFrame,
    layout: Layout,
    weight: str | None = None,
    start: Sequence[float] | None = None,
) -> LogisticFit:
    """Fit one model on valid rows, optionally with a column of row weights."""
    return fit_models(
        rows, layout, {0: build_class_stratum_weights()}, weight=weight, start=start
    )[0]


def fit_models(
    rows: DataFrame,
    layout: Layout,
    mixes: Mapping[Name, StratumWeights],
    part: str | None = None,
    weight: str | None = None,
    start: Sequence[float] | None = None,
    cache: bool = True,
    max_passes: int = MAX_PASSES,
) -> dict[Name, LogisticFit]:
    """Fit one model for each set of stratum weights in ``mixes``.

    ``part`` names an integer column; without it all rows are part 0. ``start`` is a warm start,
    such as a previous run's coefficients, which saves passes but does not change the optimum.
    Without ``cache``, every pass rereads ``rows`` from the source. Every returned fit is at its
    optimum or known to have no unique one; otherwise ``PassLimitError`` is raised.
    """
    matrix = build_weight_matrix(mixes.values())
    with training_rows(rows, layout, matrix, cache, part, weight) as training:
        aliased = np.zeros((len(matrix), training.width), bool)
        # An extreme outlier makes real differences between features look like rounding error.
        if layout.drop_aliased or training.far_from is None:
            aliased = find_aliased_columns(training, matrix)
        outliers = _find_outlier_rows(training, matrix, ~aliased)
        solvers = {
            name: _NewtonSolver(training, *model_args, start)
            for name, *model_args in zip(mixes, matrix, ~aliased, outliers)
        }
        run_solvers(training, solvers, max_passes)
        return {name: solver.result(layout) for name, solver in solvers.items()}


def run_solvers(training: TrainingRows, solvers: Mapping, max_passes: int) -> None:
    """Run the solvers to completion, evaluating all active solvers' ``trial`` in each pass."""
    for _ in range(max_passes):
        if not (
            active := [solver for solver in solvers.values() if not solver.finished]
        ):
            return
        weights, trials = map(
            np.array, zip(*((solver.mix, solver.trial) for solver in active))
        )
        for solver, state in zip(active, training.likelihoods(weights, trials)):
            solver.advance(state)
    if unfinished := [name for name, solver in solvers.items() if not solver.finished]:
        raise PassLimitError(
            f"the fits {unfinished} are unfinished after {max_passes} passes"
        )


def compute_class_quadratics(
    rows: DataFrame, layout: Layout, coefficients: Sequence[float]
) -> np.ndarray:
    """Approximate each class's log-likelihood as a quadratic around ``coefficients``.

    Returns one linear system ``[A | b]`` per class. Systems from different rows and classes can be
    weighted and summed; the solution of ``A x = b`` then approximates their joint optimum. Outlier
    rows are excluded from the approximation.
    """
    with training_rows(rows, layout, np.eye(2), cache=False) as training:
        to_centred = np.eye(training.width)
        to_centred[0, 1:] = training.centre
        centred = to_centred @ coefficients
        systems = []
        for state in training.likelihoods(np.eye(2), np.array([centred] * 2)):
            information = state.information
            rhs = state.gradient + information @ centred
            systems.append(
                to_centred.T @ np.column_stack([information @ to_centred, rhs])
            )
        return np.array(systems)


def trace_irls(
    rows: DataFrame,
    layout: Layout,
    mixes: Mapping[Name, StratumWeights],
    max_iterations: int = 25,
    tolerance: float = 1e-8,
    strict: bool = False,
    cache: bool = True,
) -> dict[Name, list[TraceStep]]:
    """Trace standard iteratively reweighted least squares (IRLS), as statistics packages run it.

    Rows start at probability ``(weight * label + 0.5) / (weight + 1)``, steps are undamped, and a
    model stops when the relative change in its deviance is below ``tolerance``. With ``strict``,
    a model that fails to converge raises ``ConvergenceError``.
    """
    matrix = build_weight_matrix(mixes.values())
    traces: list[list[TraceStep]] = [[] for _ in matrix]
    with training_rows(rows, layout, matrix, cache) as training:
        outliers = None if training.far_from is None else OutlierTable(training)

        def evaluate(
            weights: np.ndarray, coefficients: np.ndarray
        ) -> Iterator[Likelihood]:
            states = training.likelihoods(weights, coefficients)
            for state, model_weights, beta in zip(states, weights, coefficients):
                yield (
                    state.plus(
                        OutlierRows(outliers, training, model_weights).state(beta)
                    )
                    if outliers
                    else state
                )

        coefficients, prev_deviances = _first_irls_steps(evaluate, matrix, training)
        active = list(range(len(matrix)))
        for iteration in range(1, max_iterations + 1):
            for i, state in zip(active, evaluate(matrix[active], coefficients[active])):
                deviance = float(state.deviance)
                relative_change = abs(deviance - prev_deviances[i]) / (deviance + 0.1)
                traces[i].append(
                    TraceStep(iteration, deviance, relative_change < tolerance)
                )
                prev_deviances[i] = deviance
                coefficients[i] += (
                    invert_symmetric(state.information)[0] @ state.gradient
                )
            active = [i for i in active if not traces[i][-1].converged]
            if not active:
                break
    if strict and active:
        names = [list(mixes)[i] for i in active]
        raise ConvergenceError(
            f"{names} did not converge in {max_iterations} iterations"
        )
    return dict(zip(mixes, traces))


def two_sided_p(z: float | None) -> float | None:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return None if z is None else math.erfc(abs(z) / math.sqrt(2))


def build_coefficient_table(
    spark: SparkSession, fits: Mapping[str, LogisticFit]
) -> DataFrame:
    """Return the estimate, standard error and Wald test (``z``, two-sided ``p``) per model term.

    These are null for ``aliased`` terms, except that the estimate is 0 in an unconverged fit.
    """
    rows = []
    for name, fit in fits.items():
        std_errors = fit.std_errors or [None] * len(fit.terms)
        for term, estimate, std_error in zip(fit.terms, fit.coefficients, std_errors):
            aliased = term in fit.aliased
            z = estimate / std_error if std_error else None
            wald = (
                None if aliased and fit.converged else estimate,
                std_error,
                z,
                two_sided_p(z),
            )
            rows.append((name, term, fit.train_rows, fit.converged, aliased, *wald))
    schema = (
        "strategy string, term string, train_rows bigint, converged boolean, aliased boolean, "
        "estimate double, std_error double, z double, p double"
    )
    return create_local_dataframe(spark, rows, schema)


class _NewtonSolver:
    """Newton solver for one model, with step halving whenever the deviance would increase.

    Operates on the ``free`` columns of the centred design matrix. ``best`` is the best point so
    far, ``usual`` the likelihood of the non-outlier rows at that point, and ``next`` the point to
    evaluate in the next pass.
    """

    def __init__(
        self,
        training: TrainingRows,
        weights: np.ndarray,
        free_mask: np.ndarray,
        outliers: OutlierRows | NoOutlierRows,
        start: Sequence[float] | None,
    ) -> None:
        self.mix = weights
        self.free = free_mask
        self.far = outliers
        self.centre = training.centre
        self.class_weight, self.class_rows = (
            tuple(float((factor * training.weights)[y::2].sum()) for y in (0, 1))
            for factor in (weights, weights > 0)
        )
        self.passes = 0
        self.damping = 1
        self.covariance = None
        self.deviance = _null_deviance(self.class_weight)
        null_coefficients = np.zeros(free_mask.sum())
        # There is nothing to optimise when only one class is present.
        self.finished = min(self.class_weight) <= 0
        if self.finished:
            self.best = NoOutlierRows().locate(null_coefficients)
            return

        null_coefficients[0] = math.log(self.class_weight[1] / self.class_weight[0])
        moments = training.moments[:, free_mask][:, :, free_mask]
        class_moments = [np.tensordot(weights[y::2], moments[y::2], 1) for y in (0, 1)]
        self.squares = sum(class_moments)
        guesses = [null_coefficients + _fit_linear_discriminant(*class_moments)]
        if start is not None:
            guesses.append(
                np.array([start[0] + self.centre @ start[1:], *start[1:]])[free_mask]
            )
        # Try starting points last to first, accepting one that beats the intercept-only model.
        candidates = [
            point
            for point in map(outliers.locate, guesses)
            if point.far.deviance < self.deviance
        ]
        self.untried = [outliers.locate(null_coefficients), *candidates]
        self.next = self.untried.pop()
        self.best = None

    @property
    def trial(self) -> np.ndarray:
        return self._in_all_columns(self.next.coefficients)

    def advance(self, state: Likelihood) -> None:
        """Accept the evaluated point unless the deviance increased, then choose the next point."""
        self.passes += 1
        deviance = float(state.deviance + self.next.far.deviance)
        is_last_start = self.best is None and not self.untried
        if deviance <= self.deviance * (1 + 1e-10) or is_last_start:
            self._accept(state, deviance)
        elif self.untried:
            self.next = self.untried.pop()
        else:
            self.damping *= 2
            damped = self.usual._replace(
                information=self.damping * self.usual.information
            )
            self.next = self.far.maximise(self.best, damped, _ROUGHLY)

    def _accept(self, state: Likelihood, deviance: float) -> None:
        has_plateaued = self.best is not None and deviance > self.deviance * (1 - 1e-13)
        self.best, self.deviance, self.damping, self.untried = (
            self.next,
            deviance,
            1,
            [],
        )
        information = state.information[np.ix_(self.free, self.free)]
        self.usual = state._replace(
            gradient=state.gradient[self.free], information=information
        )
        if state.misclassified + self.best.far.misclassified == 0:
            # Complete separation: larger coefficients would always fit better.
            self.finished = True
            return

        # Test convergence on step size, because deviance also plateaus under partial separation.
        # Ignore noise in a coefficient's last digits, since a large offset would magnify it.
        self.next = self.far.maximise(self.best, self.usual, _ROUGHLY)
        step = self.next.coefficients - self.best.coefficients
        delta = np.where(
            np.abs(step) > 1e-10 * np.abs(self.best.coefficients), step, 0.0
        )
        squared_change = abs(delta @ self.squares @ delta)
        if squared_change < STEP_TOLERANCE**2 * sum(self.class_weight):
            self.best, self.finished = (
                self.far.maximise(self.best, self.usual, _FINELY),
                True,
            )
            self.deviance = float(state.deviance + self.best.far.deviance)
            self.covariance = self._covariance_at(self.best)
        else:
            is_flat = has_plateaued and self._covariance_at(self.next) is None
            self.finished = (
                is_flat
                or abs(delta @ information @ delta) < _SATURATED * squared_change
            )

    def _covariance_at(self, point: SolverState) -> np.ndarray | None:
        axes = point.axes
        inverse, full_rank = invert_symmetric(
            axes.T @ self.usual.information @ axes + point.far.information
        )
        return axes @ inverse @ axes.T if full_rank else None

    def _in_all_columns(self, values: np.ndarray) -> np.ndarray:
        padded = np.zeros(len(self.free))
        padded[self.free] = values
        return padded

    def result(self, layout: Layout) -> LogisticFit:
        to_uncentred = np.eye(len(self.free))
        to_uncentred[0, 1:] = -self.centre
        to_uncentred = to_uncentred[:, self.free]
        aliased = tuple(itertools.compress(layout.features, ~self.free[1:]))
        std_errors = None
        if self.covariance is not None and (layout.drop_aliased or not aliased):
            raw_errors = np.sqrt(
                np.diag(to_uncentred @ self.covariance @ to_uncentred.T)
            ).astype(float)
            if np.isfinite(raw_errors).all():
                std_errors = tuple(
                    e if is_free else None
                    for e, is_free in zip(raw_errors.tolist(), self.free)
                )
        return LogisticFit(
            features=layout.features,
            coefficients=tuple((to_uncentred @ self.best.rounded_safely()).tolist()),
            std_errors=std_errors,
            deviance=self.deviance,
            converged=std_errors is not None,
            passes=self.passes,
            class_rows=self.class_rows,
            class_weight=self.class_weight,
            aliased=aliased,
        )


def _find_outlier_rows(
    training: TrainingRows, mixes: np.ndarray, free_masks: np.ndarray
) -> list[OutlierRows | NoOutlierRows]:
    if training.far_from is None:
        return [NoOutlierRows()] * len(mixes)
    outliers = OutlierTable(training)
    return [
        OutlierRows(outliers, training, *model_args)
        for model_args in zip(mixes, free_masks)
    ]


def build_weight_matrix(mixes: Collection[StratumWeights]) -> np.ndarray:
    """Build a matrix with one row of stratum weights per model."""
    max_part = max(part for weights in mixes for part, _ in weights)
    matrix = np.zeros((len(mixes), encode_stratum(max_part, 1) + 1))
    for row, weights in zip(matrix, mixes):
        for (part, label), weight in weights.items():
            row[encode_stratum(part, label)] = weight
    return matrix


@contextmanager
def training_rows(
    rows: DataFrame,
    layout: Layout,
    matrix: np.ndarray,
    cache: bool,
    part: str | None = None,
    weight: str | None = None,
    bounded: bool = False,
) -> Iterator[TrainingRows]:
    """Yield the training rows for the strata in ``matrix``, optionally cached until exit."""
    n_strata = matrix.shape[1]
    if part is not None:
        rows = rows.filter(as_column(part).between(0, n_strata // 2 - 1))
    stratum = encode_stratum(as_column(part) if part else 0, binary_label(layout.label))
    design_df = rows.select(
        stratum.alias("stratum"),
        (as_column(weight) if weight else F.lit(1)).cast("double").alias("weight"),
        vector(layout.features).alias("features"),
    )
    with cached(design_df) if cache else nullcontext(), np.errstate(all="ignore"):
        yield TrainingRows(design_df, len(layout.features), n_strata, bounded)


def _null_deviance(class_weight: Sequence[float]) -> float:
    return -2 * math.fsum(
        w * math.log(w / sum(class_weight)) for w in class_weight if w > 0
    )


def _fit_linear_discriminant(
    neg_moments: np.ndarray, pos_moments: np.ndarray
) -> np.ndarray:
    """Fit Fisher's linear discriminant from class moments, as an initial guess near the optimum."""
    if not neg_moments[0, 0] or not pos_moments[0, 0]:
        return np.zeros(len(neg_moments))
    normalised = [moments / moments[0, 0] for moments in (neg_moments, pos_moments)]
    neg_mean, pos_mean = (moments[0, 1:] for moments in normalised)
    pooled_cov = sum(m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:]) for m in normalised) / 2
    # Regularise so that a feature that is constant within each class gets a bounded slope.
    pooled_cov += 1e-3 * np.diag((pos_mean - neg_mean) ** 2)
    slopes = invert_symmetric(pooled_cov)[0] @ (pos_mean - neg_mean)
    return np.array([-slopes @ (pos_mean + neg_mean) / 2, *slopes])


def _first_irls_steps(
    evaluate: Callable, mixes: np.ndarray, training: TrainingRows
) -> tuple[np.ndarray, list[float]]:
    """Return each model's coefficients after the first IRLS step, and its initial deviance.

    All rows of a stratum start at the same probability, so the step is a least-squares fit with one
    weight and response per stratum. The two sides of its normal equations are an information matrix
    and a gradient, both evaluated at zero.
    """
    label_prob = (mixes + 0.5) / (mixes + 1)
    working_weight = mixes * label_prob * (1 - label_prob)
    working_response = np.log(label_prob / (1 - label_prob)) + 1 / label_prob
    stacked_weights = np.vstack(
        [4 * working_weight, 2 * working_weight * working_response]
    )
    states = list(
        evaluate(stacked_weights, np.zeros((len(stacked_weights), training.width)))
    )
    equations = zip(states, states[len(mixes) :])
    steps = [
        invert_symmetric(lhs.information)[0] @ rhs.gradient for lhs, rhs in equations
    ]
    return (
        np.array(steps, float),
        (-2 * (mixes * np.log(label_prob)) @ training.weights).tolist(),
    )
