"""Model fitting queries: coefficient tables, fit diagnostics and saved model refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rarelens.layout import PAYMENTS
from rarelens.operators.logistic import build_coefficient_table
from rarelens.operators.verdicts import upsert_feed, initialise_history
from rarelens.plans import diagnostics, upkeep
from rarelens.plans.strategies import RESAMPLINGS, fit_strategies
from rarelens.queries.common import CHAMPION, read_labelled_payments, with_output_schema
from rarelens.sources.scratch import new_scratch_path
from rarelens.sources.tables import read_table

_INFERENCE_SCHEMA = "estimate double, std_error double, z double, p double"
_FIT_STATISTICS_SCHEMA = (
    "strategy string, deviance double, null_deviance double, df_null bigint, df_residual bigint, "
    "aic double, resid_min double, resid_q1 double, resid_median double, resid_q3 double, "
    "resid_max double"
)


def _fit_coefficient_table(
    spark: SparkSession, folder: str, strategies: Sequence[str]
) -> DataFrame:
    return build_coefficient_table(
        spark, fit_strategies(read_labelled_payments(spark, folder), strategies)
    )


@with_output_schema(f"term string, {_INFERENCE_SCHEMA}")
def base_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline model's coefficients with standard errors, z-scores and p-values."""
    return _fit_coefficient_table(spark, folder, ["base"])


@with_output_schema(f"strategy string, term string, {_INFERENCE_SCHEMA}")
def weighted_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both class-weighted models, which have equal estimates but different standard errors."""
    return _fit_coefficient_table(spark, folder, ["weight_down", "weight_up"])


@with_output_schema(
    f"strategy string, term string, train_rows bigint, converged boolean, {_INFERENCE_SCHEMA}"
)
def resampled_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficients fitted after oversampling, undersampling and SMOTE."""
    return _fit_coefficient_table(spark, folder, RESAMPLINGS)


@with_output_schema(_FIT_STATISTICS_SCHEMA)
def fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return deviance, degrees of freedom, AIC and residual quartiles of base and weighted fits."""
    return diagnostics.fit_statistics(read_labelled_payments(spark, folder))


@with_output_schema(_FIT_STATISTICS_SCHEMA)
def resampled_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return deviance, degrees of freedom, AIC and residual quartiles of the resampled fits."""
    return diagnostics.fit_statistics(
        read_labelled_payments(spark, folder), RESAMPLINGS
    )


@with_output_schema(
    "strategy string, train_rows bigint, converged boolean, passes int, deviance double, "
    "null_deviance double, aic double"
)
def convergence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each of the six strategies for a unique finite optimum and report deviance and AIC."""
    return diagnostics.summarise_fits(
        spark, fit_strategies(read_labelled_payments(spark, folder))
    )


@with_output_schema(
    "strategy string, iteration int, deviance double, converged boolean"
)
def fit_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace convergence of the baseline and weighted fits for up to 25 iterations."""
    return diagnostics.trace_convergence(
        read_labelled_payments(spark, folder), ["base", "weight_down"]
    )


@with_output_schema(
    "term string, train_rows bigint, old_estimate double, new_estimate double"
)
def model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refit on the history plus newly labelled payments and replace the saved champion model."""
    history_df, feed_df, reports_df, terms_df = (
        read_table(spark, folder, name)
        for name in ("card_txns", "txn_feed", "label_reports", "model_terms")
    )
    merged_df = upsert_feed(
        initialise_history(history_df, PAYMENTS), feed_df, reports_df, PAYMENTS
    )
    models = upkeep.get_or_create_models(terms_df, new_scratch_path(spark, "models"))
    return upkeep.refresh_model(merged_df, PAYMENTS, models, CHAMPION)
