"""Strategy comparison queries: class rebalancing, model fitting and ranking metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.frames import create_local_dataframe, union_with_source
from rarelens.layout import PAYMENTS
from rarelens.plans import diagnostics, experiments, strategies
from rarelens.plans.comparison import Comparison, compare_csv
from rarelens.plans.selection import select_strategy
from rarelens.queries.common import (
    read_labelled_payments,
    restore_csv_files,
    with_output_schema,
)
from rarelens.sources.scratch import new_scratch_path
from rarelens.sources.stored import StoredTable
from rarelens.sources.tables import read_table

SMOTE_SIZES = (1, 5, 20)

_FIT_METRICS_SCHEMA = (
    "train_rows bigint, converged boolean, coefficients array<double>, auc double, "
    "average_precision double"
)
_RESAMPLED_MODEL_SCHEMA = (
    "train_positives bigint, train_negatives bigint, n_scored bigint, converged boolean, "
    "coefficients array<double>, mean_prob double, average_precision double, auc double"
)


@with_output_schema(f"strategy string, {_FIT_METRICS_SCHEMA}")
def strategy_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: build a leaderboard of the six class imbalance strategies from CSV files."""
    csv_folder = restore_csv_files(spark, folder)
    output_path = new_scratch_path(spark, "comparison")
    return compare_csv(spark, csv_folder, output_path, verbatim=True)


@with_output_schema(
    "strategy string, train_rows bigint, converged boolean, coefficients array<double>, "
    "deviance double, null_deviance double, df_null bigint, df_residual bigint, aic double, "
    "resid_min double, resid_q1 double, resid_median double, resid_q3 double, resid_max double, "
    "rejected_rows bigint, chart_rows bigint, suspect_rows bigint, dependence_rows bigint"
)
def comparison_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job with its full report, returning model summaries and output row counts."""
    csv_folder = restore_csv_files(spark, folder)
    output_path = new_scratch_path(spark, "comparison")
    leaderboard_df = compare_csv(
        spark, csv_folder, output_path, report_on="amount", verbatim=True
    )
    comparison = Comparison(spark, output_path)
    table_names = {
        "chart": "chart_points",
        "suspect": "suspect_rows",
        "dependence": "dependence",
    }
    dfs_by_kind = {
        kind: comparison.read(name).select("strategy")
        for kind, name in table_names.items()
    }
    row_counts_df = (
        union_with_source(dfs_by_kind, "kind")
        .groupBy("strategy")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_rows")
                for kind in table_names
            )
        )
    )
    n_rejected = F.lit(
        StoredTable(spark, f"{output_path}/rejects").read().count()
    ).cast("long")
    summary_df = comparison.read("summary").join(
        leaderboard_df["strategy", "coefficients"], "strategy"
    )
    return summary_df.join(row_counts_df, "strategy").withColumn(
        "rejected_rows", n_rejected
    )


@with_output_schema(
    "strategy string, fold int, train_rows bigint, test_rows bigint, test_positives bigint, "
    "converged boolean, coefficients array<double>, auc double, average_precision double, "
    "selected boolean"
)
def cross_validated_selection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Select a strategy by stratified five-fold cross-validation, then refit and save its model."""
    return select_strategy(
        read_labelled_payments(spark, folder), new_scratch_path(spark, "selection")
    )


@with_output_schema(
    "strategy string, txn_id bigint, kind string, logit double, prob double, converged boolean, "
    "coefficients array<double>"
)
def fitted_suspect_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments with saturated (0 or 1) or missing scores from the undersampled or SMOTE model."""
    fits = strategies.fit_strategies(
        read_labelled_payments(spark, folder), ["undersample", "smote"]
    )
    history_df = read_table(spark, folder, "card_txns")
    fits_df = create_local_dataframe(
        spark,
        [(name, fit.converged, fit.coefficients) for name, fit in fits.items()],
        "strategy string, converged boolean, coefficients array<double>",
    )
    suspect_df = diagnostics.suspect_rows(
        history_df, PAYMENTS.features, fits, [PAYMENTS.id]
    )
    return suspect_df.join(F.broadcast(fits_df), "strategy")


@with_output_schema(f"strategy string, {_FIT_METRICS_SCHEMA}, mean_prob double")
def strategy_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate all six strategies on the labelled history without persisting their curves."""
    data = read_labelled_payments(spark, folder)
    return strategies.evaluate_fits(data, strategies.fit_strategies(data))


def _compare_strategies_on_history(
    spark: SparkSession,
    folder: str,
    strategy_names: Sequence[str],
    must_converge: Sequence[str] = (),
) -> DataFrame:
    """Fit and evaluate strategies on historical rows with a valid label and finite features.

    Also persists their class counts, coefficient summaries, curves and counts of saturated or
    missing scores.
    """
    comparison = Comparison(spark, new_scratch_path(spark, "comparison"))
    return comparison.run(
        read_labelled_payments(spark, folder),
        strategy_names,
        must_converge=must_converge,
    )


@with_output_schema(
    "n_rows bigint, n_positives bigint, mean_prob double, average_precision double, auc double"
)
def base_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the baseline model on the imbalanced history and return its ranking metrics."""
    return _compare_strategies_on_history(spark, folder, ["base"]).withColumnRenamed(
        "n_scored", "n_rows"
    )


@with_output_schema(
    "strategy string, negative_weight double, positive_weight double, weight_per_class double, "
    "mean_prob double, average_precision double, auc double"
)
def weighted_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and evaluate both class weighting strategies, requiring each to converge."""
    weightings = ["weight_down", "weight_up"]
    return _compare_strategies_on_history(
        spark, folder, weightings, must_converge=weightings
    ).selectExpr(
        "*",
        "negatives_weight / train_negatives AS negative_weight",
        "positives_weight / train_positives AS positive_weight",
        "positives_weight AS weight_per_class",
    )


@with_output_schema(_RESAMPLED_MODEL_SCHEMA)
def oversampled_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the randomly oversampled history, and evaluate on the original rows."""
    return _compare_strategies_on_history(spark, folder, ["oversample"])


@with_output_schema(_RESAMPLED_MODEL_SCHEMA)
def undersampled_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the randomly undersampled history, and evaluate on the original rows."""
    return _compare_strategies_on_history(spark, folder, ["undersample"])


@with_output_schema(_RESAMPLED_MODEL_SCHEMA)
def smote_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the SMOTE-augmented history, and evaluate on the original rows."""
    return _compare_strategies_on_history(spark, folder, ["smote"])


@with_output_schema(
    "strategy string, finished_in_run int, train_rows bigint, curve_rows bigint, auc double, "
    "average_precision double"
)
def comparison_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a partial comparison, then resume it to fit only the remaining strategies."""
    data = read_labelled_payments(spark, folder)
    output_path = new_scratch_path(spark, "comparison")
    Comparison(spark, output_path).run(data, strategies.WEIGHTINGS)
    return (
        Comparison(spark, output_path)
        .run(data)
        .withColumnRenamed("n_scored", "curve_rows")
    )


@with_output_schema(
    "strategy string, txn_id bigint, class int, prob double, rank bigint, tp bigint, fp bigint, "
    "precision double, recall double, fpr double"
)
def strategy_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision-recall and ROC curves for all six strategies, tagged by ``strategy``."""
    data = read_labelled_payments(spark, folder)
    return strategies.compute_strategy_curves(data, strategies.fit_strategies(data))


@with_output_schema(
    "strategy string, caption string, rank bigint, prob double, precision double, recall double, "
    "fpr double"
)
def strategy_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each strategy's curves to every 100th point and add chart captions."""
    data = read_labelled_payments(spark, folder)
    curves_df = strategies.compute_strategy_curves(
        data, strategies.fit_strategies(data)
    )
    return strategies.chart_points(curves_df, PAYMENTS.label, every=100)


@with_output_schema(
    "strategy string, n_scores bigint, n_missing bigint, n_zero bigint, n_one bigint, "
    "mean_prob double"
)
def strategy_score_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each strategy's scores to detect an inflated mean probability or saturation."""
    data = read_labelled_payments(spark, folder)
    return strategies.compute_strategy_score_diagnostics(
        data, strategies.fit_strategies(data)
    )


@with_output_schema(
    "strategy string, test_rows bigint, test_positives bigint, coefficients array<double>, "
    "auc double, average_precision double"
)
def out_of_time_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all six strategies on the history and evaluate them on labelled out-of-time payments."""
    input_dfs = (
        read_table(spark, folder, name)
        for name in ("card_txns", "txn_feed", "label_reports")
    )
    leaderboard_df = experiments.build_out_of_time_leaderboard(*input_dfs, PAYMENTS)
    return leaderboard_df.withColumnsRenamed(
        {"n_rows": "test_rows", "n_positives": "test_positives"}
    )


@with_output_schema(
    "step int, positive_weight double, mean_prob double, auc double, average_precision double"
)
def class_weight_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranking metrics and mean probability for class weights from unweighted to balanced."""
    return experiments.sweep_class_weights(
        read_labelled_payments(spark, folder), steps=4
    )


@with_output_schema(f"dup_size int, {_FIT_METRICS_SCHEMA}")
def smote_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and evaluate SMOTE models with 1, 5 and 20 synthetic rows per positive."""
    return experiments.smote_size_sweep(
        read_labelled_payments(spark, folder), SMOTE_SIZES
    )


@with_output_schema(f"repeat_no int, {_FIT_METRICS_SCHEMA}")
def undersample_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and evaluate 20 undersampled models to measure sampling variability."""
    return experiments.undersample_stability(
        read_labelled_payments(spark, folder), repeats=20
    )
