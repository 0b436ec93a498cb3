"""Model explanation queries: partial dependence and what-if analysis of the fraud probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.frames import deduplicate_by_key
from rarelens.operators import dependence, rebalance
from rarelens.operators.labelled import Labelled, filter_complete_rows
from rarelens.plans import explanation
from rarelens.plans.strategies import fit_strategy
from rarelens.queries import sql_parts as sql
from rarelens.queries.common import (
    FEATURES,
    champion,
    read_complete_payments,
    read_labelled_payments,
    restore_csv_files,
    with_output_schema,
)
from rarelens.sources.saved_models import run_on_valid_models
from rarelens.sources.scratch import new_scratch_path
from rarelens.sources.tables import read_table

# Value of ``time``, in seconds, that ``what_if_score`` assigns to every payment.
WHAT_IF_TIME = 22420.819

SECONDS_PER_DAY = 86400

_RESPONSE_SCHEMA = "mean_prob double, lower double, upper double"

_RESPONSE_SQL = (
    "avg(prob) AS mean_prob, quantile_cont(prob, 0.025) AS lower, "
    "quantile_cont(prob, 0.975) AS upper"
)


def _grid_sql(n_points: int) -> str:
    return f"""{sql.COMPLETE_CTE},
scaled AS (
    SELECT *, greatest(1, max(abs(value)) OVER (PARTITION BY var_name) / 1e100) AS unit
    FROM {sql.unpivot_features("complete")}
),
moments AS (
    SELECT var_name, avg(value / unit) * unit AS mean, stddev_samp(value / unit) * unit AS sd
    FROM scaled GROUP BY var_name, unit HAVING count(*) > 1
),
grid AS (
    SELECT var_name, i::INT AS grid_index,
        mean - 1.96 * sd + i * 3.92 * sd / {n_points - 1} AS var_value
    FROM moments, range({n_points}) steps(i)
)"""


def _champion_dependence_sql(n_points: int, feature_filter: str = "true") -> str:
    return f"""
WITH {_grid_sql(n_points)}, {sql.CHAMPION_CTE},
scored AS (
    SELECT grid.*, {sql.WHAT_IF_LOGIT} AS logit, {sql.PROB} AS prob
    FROM complete, grid, champion WHERE {feature_filter}
)
SELECT var_name, grid_index, var_value, {_RESPONSE_SQL} FROM scored GROUP BY ALL
"""


@with_output_schema(dependence.DEPENDENCE_SCHEMA)
def model_explanation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model from CSV files and compute its partial dependence on every feature."""
    csv_folder = restore_csv_files(spark, folder)
    output_path = new_scratch_path(spark, "explanation")
    return explanation.explain_csv(spark, csv_folder, output_path, verbatim=True)


@with_output_schema("var_name string, grid_index int, var_value double")
def feature_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build a grid of 100 evenly spaced values per feature, spanning its mean +/- 1.96 SD."""
    return dependence.feature_grid(
        read_complete_payments(spark, folder), FEATURES, points=100
    )


FEATURE_GRID_SQL = f"WITH {_grid_sql(100)} SELECT * FROM grid"


@with_output_schema(
    f"var_name string, set_value double, n_rows bigint, {_RESPONSE_SCHEMA}"
)
def what_if_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the baseline model and score the history with ``time`` fixed at ``WHAT_IF_TIME``."""
    data = read_labelled_payments(spark, folder)
    return explanation.evaluate_what_if(
        data, fit_strategy(data).coefficients, "time", WHAT_IF_TIME
    )


@with_output_schema(f"request_id bigint, status string, {_RESPONSE_SCHEMA}")
def what_if_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a batch of what-if requests, each overriding one feature for one saved model."""
    requests_df, terms_df, history_df = (
        read_table(spark, folder, name)
        for name in ("what_if_requests", "model_terms", "card_txns")
    )
    return explanation.evaluate_what_if_requests(
        requests_df, terms_df, history_df, FEATURES
    )


WHAT_IF_BATCH_SQL = f"""
WITH {sql.COMPLETE_CTE}, {sql.MODELS_CTE},
checked AS (
    SELECT request_id, b, lower(r.var_name) AS var_name, set_value AS var_value,
        CASE WHEN b IS NULL THEN 'bad_model'
             WHEN list_contains({sql.FEATURE_NAMES}, lower(r.var_name)) IS NOT TRUE
                THEN 'bad_feature'
             WHEN isfinite(set_value) IS NOT TRUE THEN 'bad_value'
             ELSE 'ok' END AS status
    FROM what_if_requests r LEFT JOIN models USING (model_name)
),
scored AS (
    SELECT request_id, {sql.WHAT_IF_LOGIT} AS logit, {sql.PROB} AS prob
    FROM checked, complete WHERE status = 'ok'
)
SELECT request_id, status, {_RESPONSE_SQL}
FROM checked LEFT JOIN scored USING (request_id) GROUP BY request_id, status
"""


@with_output_schema(f"grid_index int, var_value double, {_RESPONSE_SCHEMA}")
def partial_dependence_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the champion model's partial dependence on ``time`` at 100 grid points."""
    payments_df = read_complete_payments(spark, folder)
    model = champion(spark, folder)
    return dependence.partial_dependence(
        payments_df, FEATURES, model, ["time"], points=100
    )


PARTIAL_DEPENDENCE_TIME_SQL = f"""
SELECT * EXCLUDE (var_name) FROM ({_champion_dependence_sql(100, "var_name = 'time'")})
"""


@with_output_schema(dependence.DEPENDENCE_SCHEMA)
def partial_dependence_all(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the champion's partial dependence at 10 points per feature, with exact quantile bands."""
    payments_df = read_complete_payments(spark, folder)
    model = champion(spark, folder)
    return dependence.partial_dependence(payments_df, FEATURES, model, points=10)


PARTIAL_DEPENDENCE_ALL_SQL = _champion_dependence_sql(10)


@with_output_schema(dependence.DEPENDENCE_SCHEMA)
def partial_dependence_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the champion's partial dependence at 100 points per feature using a histogram."""
    payments_df = read_complete_payments(spark, folder)
    model = champion(spark, folder)
    return dependence.partial_dependence(
        payments_df, FEATURES, model, points=100, approximate=True
    )


@with_output_schema(
    "var_name string, grid_index int, var_value double, mean_logit double"
)
def partial_dependence_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the champion model's mean logit across each feature's full range in the payment feed."""
    feed_df = deduplicate_by_key(
        filter_complete_rows(read_table(spark, folder, "txn_feed"), FEATURES), "txn_id"
    )
    return dependence.logit_dependence(feed_df, FEATURES, champion(spark, folder))


PARTIAL_DEPENDENCE_RANGE_SQL = f"""
WITH {sql.CHAMPION_CTE},
background AS (SELECT DISTINCT * FROM txn_feed WHERE {sql.IS_COMPLETE}),
ranges AS (
    SELECT var_name, min(value) AS low, max(value) AS high,
        least(count(DISTINCT value), 51) AS points
    FROM {sql.unpivot_features("background")} GROUP BY var_name
),
grid AS (
    SELECT var_name, i::INT AS grid_index,
        low + (high - low) * i / greatest(points - 1, 1) AS var_value
    FROM ranges JOIN range(51) steps(i) ON i < points
)
SELECT grid.*, avg({sql.WHAT_IF_LOGIT}) AS mean_logit FROM background, grid, champion GROUP BY ALL
"""


@with_output_schema(
    "var_name string, grid_index int, var_value double, mean_logit double"
)
def undersampled_partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the undersampled model's mean logit across the ``amount`` range on its training set."""
    data = read_labelled_payments(spark, folder)
    undersampled_data = Labelled(
        rebalance.undersample(data), data.layout, data.n_positives, data.n_positives
    )
    fit = fit_strategy(undersampled_data)
    return dependence.logit_dependence(
        undersampled_data.rows, FEATURES, fit.coefficients, ["amount"]
    )


@with_output_schema(
    "model_name string, var_name string, low_prob double, high_prob double, influence_rank int"
)
def feature_influence_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each valid saved model's features by their absolute effect on the mean probability."""
    payments_df = read_complete_payments(spark, folder)
    terms_df = read_table(spark, folder, "model_terms")
    return run_on_valid_models(
        terms_df,
        FEATURES,
        lambda models: dependence.feature_influence(payments_df, FEATURES, models),
    )


FEATURE_INFLUENCE_RANKING_SQL = f"""
WITH {_grid_sql(2)}, {sql.MODELS_CTE},
scored AS (
    SELECT model_name, grid.*, {sql.WHAT_IF_LOGIT} AS logit, {sql.PROB} AS prob
    FROM complete, grid, models
)
SELECT model_name, var_name,
    avg(prob) FILTER (grid_index = 0) AS low_prob, avg(prob) FILTER (grid_index = 1) AS high_prob,
    (row_number() OVER (
        PARTITION BY model_name ORDER BY round(abs(high_prob - low_prob), 9) DESC, var_name
    ))::INT AS influence_rank
FROM scored GROUP BY model_name, var_name
"""


@with_output_schema(f"day_quarter int, n_rows bigint, {_RESPONSE_SCHEMA}")
def categorical_partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute partial dependence on the quarter of the day, modelled as a categorical feature."""
    second_of_day = F.pmod(F.col("time"), F.lit(SECONDS_PER_DAY))
    day_quarter = F.floor(second_of_day / (SECONDS_PER_DAY / 4)).cast("int")
    data = read_labelled_payments(spark, folder)
    return explanation.compute_categorical_dependence(data, "day_quarter", day_quarter)
