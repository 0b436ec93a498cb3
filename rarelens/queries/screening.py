"""Feature screening queries: collinearity, lasso feature selection and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarelens.errors import InvalidModelError
from rarelens.layout import PAYMENTS
from rarelens.plans import screening
from rarelens.queries import sql_parts as sql
from rarelens.queries.common import (
    champion,
    read_labelled_payments,
    log,
    with_output_schema,
)
from rarelens.sources.scratch import new_scratch_path
from rarelens.sources.tables import read_table


@with_output_schema("var_name string, aliased boolean, vif double")
def feature_collinearity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's collinearity (VIF), which inflates its standard error."""
    return screening.check_collinearity(read_labelled_payments(spark, folder))


@with_output_schema(
    "step int, penalty double, objective double, coefficients array<double>, n_selected int, "
    "auc double, average_precision double"
)
def sparse_model_path_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate sparsity and ranking quality along a lasso path of ten decreasing penalties."""
    payments = read_labelled_payments(spark, folder)
    return screening.evaluate_lasso_path(
        payments, new_scratch_path(spark, "path"), steps=10
    )


@with_output_schema(
    "var_name string, n_history bigint, n_feed bigint, missing_history bigint, "
    "missing_feed bigint, ks_distance double, psi double"
)
def feature_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift and champion score drift between the history and new payments."""
    try:
        model = champion(spark, folder)
    except InvalidModelError as error:
        log.warning("the drift of the score is left out: %s", error)
        model = None
    history_df, feed_df = (
        read_table(spark, folder, name) for name in ("card_txns", "txn_feed")
    )
    count_columns = "n_history", "n_feed", "missing_history", "missing_feed"
    drift_df = screening.compute_feature_drift(history_df, feed_df, PAYMENTS, model)
    return drift_df.toDF("var_name", *count_columns, "ks_distance", "psi")


FEATURE_DRIFT_JOB_SQL = f"""
WITH {sql.CHAMPION_CTE},
payments AS (
    SELECT false AS fed, txn_id, {sql.FEATURE_LIST} FROM card_txns
    UNION ALL
    SELECT DISTINCT true, txn_id, {sql.FEATURE_LIST}
    FROM txn_feed ANTI JOIN card_txns USING (txn_id)
),
cells AS (
    SELECT var_name, fed, CASE WHEN isfinite(value) THEN value END AS x
    FROM (
        FROM {sql.unpivot_features("payments", "fed")}
        UNION ALL SELECT 'logit', {sql.LOGIT}, fed FROM payments, champion
    )
),
totals AS (
    SELECT var_name, count(x) FILTER (NOT fed) AS n_history, count(x) FILTER (fed) AS n_feed,
        count(*) FILTER (NOT fed) - n_history AS missing_history,
        count(*) FILTER (fed) - n_feed AS missing_feed
    FROM cells GROUP BY var_name
),
so_far AS (
    SELECT var_name, x, count(*) FILTER (NOT fed) OVER up AS h, count(*) FILTER (fed) OVER up AS f
    FROM cells WHERE x IS NOT NULL WINDOW up AS (PARTITION BY var_name ORDER BY x)
),
distances AS (
    SELECT var_name, max(abs(h / n_history - f / n_feed)) AS ks_distance,
        [{", ".join(f"min(x) FILTER (10 * h >= {k} * n_history)" for k in range(1, 10))}] AS cuts
    FROM so_far JOIN totals USING (var_name) WHERE n_history > 0 AND n_feed > 0 GROUP BY var_name
),
bins AS (
    SELECT var_name, ks_distance,
        greatest(count(*) FILTER (NOT fed) / max(n_history), 0.0001) AS h,
        greatest(count(*) FILTER (fed) / max(n_feed), 0.0001) AS f
    FROM cells JOIN distances USING (var_name) JOIN totals USING (var_name)
    WHERE x IS NOT NULL GROUP BY var_name, ks_distance, len([cut FOR cut IN cuts IF cut < x])
)
FROM totals LEFT JOIN (
    SELECT var_name, ks_distance, sum((f - h) * ln(f / h)) AS psi FROM bins GROUP BY ALL
) USING (var_name)
"""
