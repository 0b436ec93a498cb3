"""Evaluation queries: curves and ranking metrics for logged scores and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarelens.functions.columns import metric_caption, share
from rarelens.layout import PAYMENTS
from rarelens.operators import bootstrap, curves, thresholds, verdicts
from rarelens.plans import model_review
from rarelens.queries import sql_parts as sql
from rarelens.queries.common import champion, with_output_schema
from rarelens.sources.scratch import new_scratch_path
from rarelens.sources.tables import read_table

RECALL_TARGETS = (50, 80, 90, 95)


def _read_logged_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read and deduplicate the logged scores for labelled payments."""
    scores_df = verdicts.deduplicate_scores(
        read_table(spark, folder, "score_log"), PAYMENTS
    )
    return verdicts.get_labelled_scores(
        scores_df, read_table(spark, folder, "card_txns"), PAYMENTS
    )


def _compute_scorer_curves(spark: SparkSession, folder: str) -> DataFrame:
    return curves.curves(_read_logged_scores(spark, folder), PAYMENTS, by=["scorer"])


def _compute_scorer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return curves.ranking_metrics(
        _read_logged_scores(spark, folder), PAYMENTS, by=["scorer"]
    )


_LOGGED_CTE = f"""{sql.LOGGED_SCORES_CTE},
logged AS (
    SELECT scorer, txn_id, class, prob
    FROM logged_scores JOIN card_txns USING (txn_id) WHERE class IN (0, 1)
)"""
_RANKED_CTE = f"{_LOGGED_CTE}, ranked AS {sql.rank_rows('logged', 'prob DESC NULLS LAST, txn_id', 'scorer')}"


@with_output_schema(
    "scorer string, rank bigint, txn_id bigint, class int, prob double, tp bigint, "
    "precision double, recall double, recall_step double"
)
def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's precision-recall curve, with one point per scored payment."""
    return _compute_scorer_curves(spark, folder)


PR_CURVE_SQL = f"""
WITH {_RANKED_CTE}
SELECT scorer, rank, txn_id, class, prob, tp, tp / rank AS precision, tp / nullif(p, 0) AS recall,
    recall - lag(recall, 1, 0) OVER (PARTITION BY scorer ORDER BY rank) AS recall_step
FROM ranked
"""


@with_output_schema(
    "scorer string, n_rows bigint, n_positives bigint, average_precision double, "
    "no_skill double, caption string"
)
def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's average precision, with the no-skill baseline and a chart caption."""
    return _compute_scorer_metrics(spark, folder).withColumns(
        {
            "no_skill": share("n_positives", "n_rows"),
            "caption": metric_caption("scorer", "avg precision", "average_precision"),
        }
    )


AVERAGE_PRECISION_SQL = f"""
WITH {_RANKED_CTE}
SELECT scorer, count(*) AS n_rows, max(p) AS n_positives,
    {sql.AVERAGE_PRECISION} AS average_precision, avg(class) AS no_skill,
    scorer || ': avg precision = ' || printf('%.4f', round_even(average_precision, 4)) AS caption
FROM ranked GROUP BY scorer
"""


@with_output_schema(
    "scorer string, n_positives bigint, n_negatives bigint, average_precision double, "
    "lower double, upper double"
)
def average_precision_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each scorer's average precision."""
    scores_df = _read_logged_scores(spark, folder)
    return bootstrap.average_precision_intervals(scores_df, PAYMENTS, by=["scorer"])


@with_output_schema(
    "scorer string, rank bigint, txn_id bigint, class int, prob double, fp bigint, fpr double, "
    "fpr_step double, recall double"
)
def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's ROC curve, with one point per scored payment."""
    return _compute_scorer_curves(spark, folder)


ROC_CURVE_SQL = f"""
WITH {_RANKED_CTE}
SELECT scorer, rank, txn_id, class, prob, rank - tp AS fp, fp / nullif(n, 0) AS fpr,
    fpr - lag(fpr, 1, 0) OVER (PARTITION BY scorer ORDER BY rank) AS fpr_step,
    tp / nullif(p, 0) AS recall
FROM ranked
"""


@with_output_schema("scorer string, n_positives bigint, n_negatives bigint, auc double")
def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorer."""
    return _compute_scorer_metrics(spark, folder)


ROC_AUC_SQL = f"""
WITH {_RANKED_CTE}
SELECT scorer, max(p) AS n_positives, max(n) AS n_negatives, {sql.AUC} AS auc
FROM ranked GROUP BY scorer
"""


@with_output_schema(
    "scorer string, rank bigint, prob double, precision double, recall double, fpr double"
)
def curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each scorer's curves for plotting, keeping every 100th point and both endpoints."""
    return curves.downsample_curves(_compute_scorer_curves(spark, folder), every=100)


CURVE_POINTS_SQL = f"""
WITH {_RANKED_CTE}
SELECT scorer, rank, prob, tp / rank AS precision, tp / nullif(p, 0) AS recall,
    (rank - tp) / nullif(n, 0) AS fpr
FROM ranked WHERE rank IN (1, p + n) OR rank % 100 = 0
"""


@with_output_schema(
    "scorer string, n_tied bigint, ap_worst double, ap_best double, auc_worst double, "
    "auc_best double"
)
def tie_order_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's best and worst metrics over all orderings of tied or saturated scores."""
    return thresholds.compute_tie_order_bounds(
        _read_logged_scores(spark, folder), "class", by=["scorer"]
    )


TIE_ORDER_BOUNDS_SQL = f"""
WITH {_LOGGED_CTE},
ties AS (
    SELECT scorer, count(*) FILTER (size > 1) AS n_tied
    FROM (SELECT scorer, count(*) OVER (PARTITION BY scorer, prob) AS size FROM logged)
    GROUP BY scorer
),
worst AS (
    SELECT scorer, {sql.AVERAGE_PRECISION} AS ap_worst, {sql.AUC} AS auc_worst
    FROM {sql.rank_rows("logged", "prob DESC NULLS LAST, class, txn_id", "scorer")} GROUP BY scorer
),
best AS (
    SELECT scorer, {sql.AVERAGE_PRECISION} AS ap_best, {sql.AUC} AS auc_best
    FROM {sql.rank_rows("logged", "prob DESC NULLS LAST, -class, txn_id", "scorer")} GROUP BY scorer
)
SELECT scorer, n_tied, ap_worst, ap_best, auc_worst, auc_best
FROM ties JOIN worst USING (scorer) JOIN best USING (scorer)
"""


@with_output_schema(
    "scorer string, target_pct int, threshold double, n_flagged bigint, precision double, "
    "recall double"
)
def recall_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find each scorer's threshold and precision at each target recall."""
    scores_df = _read_logged_scores(spark, folder)
    return thresholds.find_recall_thresholds(
        scores_df, "class", RECALL_TARGETS, by=["scorer"]
    )


RECALL_THRESHOLDS_SQL = f"""
WITH {_RANKED_CTE},
cut_offs AS (
    SELECT scorer, prob, max(rank) AS n_flagged, max(tp) AS tp, p
    FROM ranked WHERE prob IS NOT NULL GROUP BY ALL
),
targets AS (
    SELECT DISTINCT scorer, unnest({list(RECALL_TARGETS)}) AS target_pct FROM ranked WHERE class = 1
)
SELECT t.scorer, target_pct, prob AS threshold, n_flagged, tp / n_flagged AS precision,
    tp / p AS recall
FROM targets t LEFT JOIN cut_offs c ON t.scorer = c.scorer AND 100 * tp >= target_pct * p
QUALIFY row_number() OVER (PARTITION BY t.scorer, target_pct ORDER BY prob DESC) = 1
"""


def _read_history_and_models(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "card_txns"), read_table(
        spark, folder, "model_terms"
    )


_MODEL_SCORES_CTE = f"""{sql.USABLE_CTE}, {sql.MODELS_CTE},
scored AS (
    SELECT model_name, txn_id, merchant_id, class, {sql.LOGIT} AS logit, {sql.PROB} AS prob
    FROM usable, models
)"""


@with_output_schema(
    "model_name string, n_rows bigint, mean_prob double, auc double, average_precision double"
)
def saved_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Score the full history with every valid saved model and compare their exact metrics."""
    history_df, terms_df = _read_history_and_models(spark, folder)
    return model_review.leaderboard(
        history_df, PAYMENTS, terms_df, new_scratch_path(spark, "review")
    )


SAVED_MODEL_LEADERBOARD_SQL = f"""
WITH {_MODEL_SCORES_CTE}
SELECT model_name, count(*) AS n_rows, avg(prob) AS mean_prob, {sql.AUC} AS auc,
    {sql.AVERAGE_PRECISION} AS average_precision
FROM {sql.rank_rows("scored", "logit DESC, txn_id", "model_name")} GROUP BY model_name
"""


@with_output_schema(
    "model_name string, n_positives bigint, n_negatives bigint, auc double, "
    "average_precision double"
)
def ranking_metrics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each valid saved model's metrics to within 0.002, in one pass without sorting rows."""
    history_df, terms_df = _read_history_and_models(spark, folder)
    return model_review.approximate_leaderboard(history_df, PAYMENTS, terms_df)


@with_output_schema(
    "merchant_id bigint, n_rows bigint, n_positives bigint, auc double, average_precision double"
)
def merchant_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the champion model's metrics for every merchant, regardless of payment volume."""
    history_df = read_table(spark, folder, "card_txns")
    return model_review.metrics_by(
        history_df, PAYMENTS, champion(spark, folder), ["merchant_id"]
    )


MERCHANT_METRICS_SQL = f"""
WITH {_MODEL_SCORES_CTE}, in_use AS (SELECT * FROM scored WHERE model_name = 'champion')
SELECT merchant_id, count(*) AS n_rows, max(p) AS n_positives, {sql.AUC} AS auc,
    {sql.AVERAGE_PRECISION} AS average_precision
FROM {sql.rank_rows("in_use", "logit DESC, txn_id", "merchant_id")} GROUP BY merchant_id
"""


@with_output_schema(
    "txn_id bigint, class int, logit double, prob double, rank bigint, precision double, "
    "recall double"
)
def logit_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Average the logits of all valid saved models and compute the ensemble's precision-recall curve."""
    history_df, terms_df = _read_history_and_models(spark, folder)
    return model_review.ensemble_curve(history_df, PAYMENTS, terms_df)


LOGIT_ENSEMBLE_SQL = f"""
WITH {_MODEL_SCORES_CTE},
ensemble AS (
    SELECT txn_id, class, list_avg(list(logit ORDER BY model_name)) AS logit
    FROM scored GROUP BY txn_id, class
)
SELECT txn_id, class, logit, {sql.PROB} AS prob, rank, tp / rank AS precision,
    tp / nullif(p, 0) AS recall
FROM {sql.rank_rows("ensemble", "logit DESC, txn_id")}
"""


@with_output_schema(
    "model_name string, band int, n_rows bigint, n_positives bigint, mean_prob double, "
    "positive_rate double"
)
def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's mean predicted probability with the observed fraud rate per score bin."""
    history_df, terms_df = _read_history_and_models(spark, folder)
    return model_review.calibration(history_df, PAYMENTS, terms_df)


SCORE_CALIBRATION_SQL = f"""
WITH {_MODEL_SCORES_CTE}
SELECT model_name, least(floor(10 * prob), 9)::INT AS band, count(*) AS n_rows,
    count(*) FILTER (class = 1) AS n_positives, avg(prob) AS mean_prob, avg(class) AS positive_rate
FROM scored GROUP BY model_name, band
"""


@with_output_schema(
    "model_a string, model_b string, auc_a double, auc_b double, std_error double, z double, "
    "p double"
)
def auc_difference_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run a paired significance test on the AUC difference for each pair of saved models."""
    history_df, terms_df = _read_history_and_models(spark, folder)
    return model_review.auc_differences(history_df, PAYMENTS, terms_df)
