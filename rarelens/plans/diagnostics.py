"""Goodness-of-fit and convergence diagnostics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.frames import create_local_dataframe, rescanned, union_all
from rarelens.functions.draws import DEFAULT_SEED
from rarelens.operators.labelled import Labelled
from rarelens.operators.logistic import LogisticFit, trace_irls
from rarelens.operators.quantiles import find_quantiles
from rarelens.operators.scoring import (
    lookup_by_model,
    score_models,
    score_named_models,
    find_suspect_scores,
)
from rarelens.plans.strategies import (
    ORIGINAL,
    WEIGHTINGS,
    fit_strategies,
    get_strategy_weights,
    training_table,
)
from rarelens.sources.scratch import materialise

SUMMARY_SCHEMA = (
    "train_rows bigint, converged boolean, passes int, deviance double, null_deviance double, "
    "df_null bigint, df_residual bigint, aic double"
)
RESIDUAL_LEVELS = {
    "resid_min": 0.0,
    "resid_q1": 0.25,
    "resid_median": 0.5,
    "resid_q3": 0.75,
    "resid_max": 1.0,
}


def fit_statistics(
    data: Labelled, strategies: Sequence[str] = WEIGHTINGS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit the strategies and summarise them with ``summarise_fits_with_residuals``."""
    return summarise_fits_with_residuals(
        data, fit_strategies(data, strategies, seed), seed
    )


def summarise_fits_with_residuals(
    data: Labelled, fits: Mapping[str, LogisticFit], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Extend ``summarise_fits`` with exact deviance residual quartiles on each training table."""
    residuals = [
        materialise(
            _compute_deviance_residuals(
                training_table(data, name, seed), data, fits, [name]
            )
        )
        for name in fits
        if name not in WEIGHTINGS
    ]
    with rescanned(data.rows, data.n_rows) as df:
        if weightings := [name for name in fits if name in WEIGHTINGS]:
            residuals.append(_compute_deviance_residuals(df, data, fits, weightings))
        residual_stats = find_quantiles(
            union_all(residuals), list(RESIDUAL_LEVELS.values())
        )

    records = [
        (
            name,
            *summary(name, fit),
            *(quantile.value for quantile in residual_stats[series].quantiles),
        )
        for series, (name, fit) in enumerate(fits.items())
    ]
    quartile_schema = ", ".join(f"{column} double" for column in RESIDUAL_LEVELS)
    return create_local_dataframe(
        data.spark, records, f"strategy string, {SUMMARY_SCHEMA}, {quartile_schema}"
    )


def summarise_fits(spark: SparkSession, fits: Mapping[str, LogisticFit]) -> DataFrame:
    """Return convergence, passes, deviances, degrees of freedom and AIC per fit, without a scan."""
    records = [(name, *summary(name, fit)) for name, fit in fits.items()]
    return create_local_dataframe(spark, records, f"strategy string, {SUMMARY_SCHEMA}")


def summary(strategy: str, fit: LogisticFit) -> tuple:
    """Return a fit's values for ``SUMMARY_SCHEMA``.

    AIC is null for the class-weighted strategies because their weights are not row counts.
    """
    dof = fit.train_rows - 1, fit.train_rows - fit.n_estimated
    aic = None if strategy in ("weight_down", "weight_up") else fit.aic
    return (
        fit.train_rows,
        fit.converged,
        fit.passes,
        fit.deviance,
        fit.null_deviance,
        *dof,
        aic,
    )


def suspect_rows(
    df: DataFrame,
    features: Sequence[str],
    fits: Mapping[str, LogisticFit],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return rows of any class whose predicted probability is exactly 0, exactly 1 or missing."""
    models = {name: fit.coefficients for name, fit in fits.items()}
    scored = score_named_models(df, features, models, keep_columns)
    return find_suspect_scores(scored).withColumnRenamed("model_name", "strategy")


def trace_convergence(
    data: Labelled, strategies: Sequence[str] = WEIGHTINGS, strict: bool = False
) -> DataFrame:
    """Return the deviance after each of up to 25 standard IRLS iterations.

    With ``strict``, raise if a fit does not converge.
    """
    if not set(strategies) <= set(WEIGHTINGS):
        raise ValueError(f"only {WEIGHTINGS} can be traced")
    data.require()
    stratum_weights = {
        strategy: get_strategy_weights(data, strategy) for strategy in strategies
    }
    traces = trace_irls(
        data.fitting_rows,
        data.layout,
        stratum_weights,
        strict=strict,
        cache=data.cacheable,
    )
    records = [
        (name, *iteration)
        for name, iterations in traces.items()
        for iteration in iterations
    ]
    schema = "strategy string, iteration int, deviance double, converged boolean"
    return create_local_dataframe(data.spark, records, schema)


def _compute_deviance_residuals(
    df: DataFrame, data: Labelled, fits: Mapping[str, LogisticFit], names: Sequence[str]
) -> DataFrame:
    """Compute the signed square root of each row's deviance, with one ``series`` per named fit."""
    layout = data.layout
    label = F.col(layout.label).cast("int")
    stratum_weights = [get_strategy_weights(data, name) for name in names]
    class_weights = [
        [weights.get((ORIGINAL, y), 1.0) for y in (0, 1)] for weights in stratum_weights
    ]
    weight = F.get(lookup_by_model(class_weights, "array<double>"), label)
    sign = 2 * label - 1
    margin = sign * F.col("logit")
    # Compute -ln(probability of the true class) in a numerically stable form to avoid overflow.
    log_loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(-margin, F.lit(0.0))
    models = [fits[name].coefficients for name in names]
    return score_models(df, layout.features, models, [layout.label]).select(
        lookup_by_model([list(fits).index(name) for name in names], "int").alias(
            "series"
        ),
        (sign * F.sqrt(2 * weight * log_loss)).alias("value"),
    )
