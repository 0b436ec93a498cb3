"""Select a rebalancing strategy by stratified cross-validation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rarelens.frames import fits_in_cache, union_all
from rarelens.functions.draws import DEFAULT_SEED
from rarelens.operators.labelled import Labelled
from rarelens.operators.ordering import with_row_numbers
from rarelens.plans.strategies import (
    STRATEGIES,
    validate_strategies,
    evaluate_fits,
    fit_strategies,
    fit_strategy,
)
from rarelens.session import run_concurrently
from rarelens.sources.saved_models import model_terms
from rarelens.sources.scratch import scratch_scope
from rarelens.sources.stored import publish

log = logging.getLogger(__name__)


def select_strategy(
    data: Labelled,
    output: str,
    strategies: Sequence[str] = STRATEGIES,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Store and return held-out metrics as ``folds``, flagging the best strategy as ``selected``.

    The best strategy has the highest mean average precision among those that converge in every
    fold. It is refitted on all rows and, if that converges, stored as ``model`` in saved-model format.
    """
    results = cross_validate(data, strategies, folds, seed)
    best_strategy = _select_best_strategy(results.collect())
    refit = best_strategy and fit_strategy(data, best_strategy, seed)
    if refit and refit.converged:
        terms = model_terms(
            data.spark, best_strategy, data.layout.features, refit.coefficients
        )
        publish(terms, f"{output}/model")
    else:
        log.warning(
            "no model is saved: %s",
            f"{best_strategy} has no optimum" if best_strategy else "no winner",
        )
    is_selected = F.col("strategy").eqNullSafe(F.lit(best_strategy))
    return publish(
        results.withColumn("selected", is_selected).coalesce(1), f"{output}/folds"
    )


def cross_validate(
    data: Labelled,
    strategies: Sequence[str] = STRATEGIES,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return held-out metrics, with one row per strategy and ``fold``.

    Rows of each class are assigned to folds round-robin in id order. Class totals, weights, samples
    and neighbours are computed from the training folds only, to prevent data leakage.
    Folds run concurrently only if the executors can cache the training rows of all of them.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    layout = data.layout
    class_counts = (data.n_positives, data.n_negatives)
    test_counts = [
        [len(range(fold, n, folds)) for n in class_counts] for fold in range(folds)
    ]
    train_counts = [
        [n - n_test for n, n_test in zip(class_counts, counts)]
        for counts in test_counts
    ]
    validate_strategies(Labelled(data.rows, layout, *class_counts), strategies)
    validate_strategies(Labelled(data.rows, layout, *train_counts[0]), strategies)
    Labelled(data.rows, layout, *test_counts[-1]).require()
    numbered = with_row_numbers(
        data.rows, [layout.id], within=layout.label, n_rows=data.n_rows
    )

    def evaluate_fold(fold: int) -> DataFrame:
        in_fold = (F.col("within_number") - 1) % folds == fold
        train = Labelled(
            numbered.filter(~in_fold)[list(layout.columns)], layout, *train_counts[fold]
        )
        test = Labelled(
            numbered.filter(in_fold)[list(layout.columns)], layout, *test_counts[fold]
        )
        with scratch_scope(data.spark):
            metrics = evaluate_fits(test, fit_strategies(train, strategies, seed))
        return metrics.withColumn("fold", F.lit(fold))

    tasks = [partial(evaluate_fold, fold) for fold in range(folds)]
    can_cache_folds = fits_in_cache(
        data.spark, 2 * folds * data.n_rows, len(layout.columns)
    )
    results = (
        run_concurrently(data.spark, *tasks)
        if can_cache_folds
        else [task() for task in tasks]
    )
    column_renames = {"n_rows": "test_rows", "n_positives": "test_positives"}
    return union_all(results).withColumnsRenamed(column_renames).drop("n_negatives")


def _select_best_strategy(results: Sequence[Row]) -> str | None:
    """Return the converged strategy with the highest mean average precision, if any.

    Means are rounded to six decimals, and ties are broken alphabetically.
    """
    candidates = {r.strategy for r in results} - {
        r.strategy for r in results if not r.converged
    }

    def mean_average_precision(strategy: str) -> float:
        return round(
            fmean(r.average_precision for r in results if r.strategy == strategy), 6
        )

    return max(sorted(candidates), key=mean_average_precision, default=None)
