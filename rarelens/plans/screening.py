"""Feature screening: collinearity checks, lasso feature selection and drift detection."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.frames import create_local_dataframe
from rarelens.layout import INTERCEPT, Layout
from rarelens.operators.aliasing import find_linear_dependences
from rarelens.operators.curves import model_metrics
from rarelens.operators.drift import column_drift
from rarelens.operators.labelled import Labelled
from rarelens.operators.lasso import fit_lasso_path
from rarelens.operators.logistic import (
    build_class_stratum_weights,
    build_coefficient_table,
    build_weight_matrix,
    training_rows,
)
from rarelens.operators.scoring import Coefficients, score
from rarelens.operators.verdicts import get_new_records
from rarelens.plans import diagnostics
from rarelens.plans.strategies import fit_strategies, score_rows, get_strategy_weights
from rarelens.session import run_concurrently
from rarelens.sources.saved_models import TERMS_SCHEMA
from rarelens.sources.scratch import materialise
from rarelens.sources.stored import publish


def check_collinearity(data: Labelled) -> DataFrame:
    """Report whether each ``var_name`` is ``aliased``, with its ``formula`` if so, else its ``vif``.

    The formula expresses the feature as a linear combination, mapping earlier terms to their
    coefficients. The variance inflation factor is ``1 / (1 - R^2)`` from regressing the feature on
    all other unaliased features.
    """
    layout, dependences = data.layout, []
    if data.n_rows:
        with training_rows(
            data.rows,
            layout,
            build_weight_matrix([build_class_stratum_weights()]),
            cache=False,
        ) as training:
            dependences = find_linear_dependences(training)
    terms = (INTERCEPT, *layout.features)
    records = [
        (
            name,
            formula is not None,
            formula and {terms[i]: x for i, x in formula.items()},
            vif,
        )
        for name, (formula, vif) in zip(layout.features, dependences)
    ]
    schema = "var_name string, aliased boolean, formula map<string, double>, vif double"
    return create_local_dataframe(data.spark, records, schema)


def summarise_without_aliases(
    df: DataFrame,
    layout: Layout,
    output: str,
    strategies: Sequence[str] = ("base", "weight_down"),
) -> DataFrame:
    """Fit on the features that are neither constant nor a linear combination of earlier ones.

    Stores each model's ``coefficients`` and ``summary`` and returns them joined. Dropped features
    are flagged as ``aliased`` and excluded from the degrees of freedom; the stored ``collinearity``
    table gives their formulas. If a fit still fails to converge, ``ConvergenceError`` is raised
    before anything is stored.
    """
    data = Labelled.of(df, dataclasses.replace(layout, drop_aliased=True))
    fits = {
        s: fit.require_converged(s)
        for s, fit in fit_strategies(data, strategies).items()
    }
    summary, terms, _ = run_concurrently(
        data.spark,
        lambda: publish(
            diagnostics.summarise_fits_with_residuals(data, fits), f"{output}/summary"
        ),
        lambda: publish(
            build_coefficient_table(data.spark, fits), f"{output}/coefficients"
        ),
        lambda: publish(check_collinearity(data), f"{output}/collinearity"),
    )
    # Broadcast ``summary``, which has only one row per strategy.
    return terms.join(F.broadcast(summary.drop("train_rows", "converged")), "strategy")


def evaluate_lasso_path(data: Labelled, output: str, steps: int = 10) -> DataFrame:
    """Fit and evaluate class-weighted lasso models, halving the penalty at each step.

    Saves the ``models`` as ``step_1``, ``step_2`` and so on. Stores and returns ``path``, with each
    step's penalty, objective, coefficients, number of selected features, AUC and average precision.
    """
    data.require()
    layout = data.layout
    spark = data.spark
    stratum_weights = get_strategy_weights(data, "weight_down")
    penalty_ratios = [2.0**-step for step in range(1, steps + 1)]
    fits = fit_lasso_path(
        data.fitting_rows, layout, stratum_weights, penalty_ratios, data.cacheable
    )
    terms = [
        (f"step_{step}", *term)
        for step, fit in enumerate(fits, 1)
        for term in zip((INTERCEPT, *layout.features), fit.coefficients)
    ]
    publish(create_local_dataframe(spark, terms, TERMS_SCHEMA), f"{output}/models")

    metrics = model_metrics(
        score_rows(data, [fit.coefficients for fit in fits]), layout, "logit"
    )
    records = [
        (step, *fit, fit.n_selected, metrics_row.auc, metrics_row.average_precision)
        for step, (fit, metrics_row) in enumerate(
            zip(fits, sorted(metrics.collect())), 1
        )
    ]
    schema = (
        "step int, penalty double, objective double, coefficients array<double>, n_selected int, "
        "auc double, average_precision double"
    )
    return publish(create_local_dataframe(spark, records, schema), f"{output}/path")


def compute_feature_drift(
    history: DataFrame,
    feed: DataFrame,
    layout: Layout,
    model: Coefficients | None = None,
) -> DataFrame:
    """Compute history-to-feed ``column_drift`` for each feature and an optional ``model``'s logit.

    The feed is deduplicated, and rows already in the history are excluded from it.
    """
    new_records = get_new_records(
        feed.select(layout.id, *layout.features), history, layout
    )
    dfs, columns = [history, materialise(new_records)], layout.features
    if model is not None:
        dfs, columns = [score(df, columns, model) for df in dfs], (*columns, "logit")
    return column_drift(*dfs, columns)
