"""Profiling queries: column statistics and class imbalance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarelens.frames import spread
from rarelens.layout import PAYMENTS
from rarelens.operators import profile
from rarelens.queries import sql_parts as sql
from rarelens.queries.common import FEATURES, with_output_schema
from rarelens.sources.tables import read_table

QUANTILE_LEVELS = {
    "q025": 0.025,
    "q250": 0.25,
    "q500": 0.5,
    "q750": 0.75,
    "q975": 0.975,
}


@with_output_schema(
    "column_name string, position int, data_type string, n_rows bigint, n_missing bigint, "
    "n_infinite bigint, mean double, first_value double"
)
def table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the type, first value, mean and missing count of every data column."""
    history_df = read_table(spark, folder, "card_txns")
    return profile.profile_table(history_df, PAYMENTS.data_columns, PAYMENTS.id)


TABLE_PROFILE_JOB_SQL = f"""
WITH cells AS (
    SELECT txn_id, unnest({sql.COLUMN_NAMES}) AS column_name,
        unnest([{sql.FEATURE_LIST}, class]) AS value
    FROM card_txns
)
SELECT column_name, list_position({sql.COLUMN_NAMES}, column_name)::INT AS position,
    if(column_name = 'class', 'int', 'double') AS data_type,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
    count(*) FILTER (isinf(value)) AS n_infinite,
    CASE WHEN n_missing + n_infinite = 0 THEN avg(value) END AS mean,
    first(CASE WHEN isfinite(value) THEN value END ORDER BY txn_id) AS first_value
FROM cells GROUP BY column_name
"""


@with_output_schema("class int, n bigint, share double, odds double")
def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, share and odds of each class in the history."""
    return profile.class_balance(read_table(spark, folder, "card_txns"), PAYMENTS.label)


CLASS_BALANCE_SQL = """
WITH counts AS (SELECT class, count(*) AS n FROM card_txns GROUP BY class)
SELECT own.class, own.n, own.n / sum(own.n) OVER () AS share, own.n / other.n AS odds
FROM counts own LEFT JOIN counts other ON own.class IN (0, 1) AND other.class = 1 - own.class
"""


@with_output_schema(
    "merchant_id bigint, n_rows bigint, n_positives bigint, positive_rate double, "
    "row_share double, positive_share double"
)
def merchant_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's payment and fraud counts, fraud rate and shares of the totals."""
    history_df = read_table(spark, folder, "card_txns")
    return profile.compute_class_balance_by(history_df, PAYMENTS.label, ["merchant_id"])


MERCHANT_CLASS_BALANCE_SQL = """
SELECT merchant_id, count(*) AS n_rows, count(*) FILTER (class = 1) AS n_positives,
    avg(class) AS positive_rate,
    n_rows / sum(n_rows) OVER () AS row_share,
    n_positives / nullif(sum(n_positives) OVER (), 0) AS positive_share
FROM card_txns WHERE class IN (0, 1) GROUP BY merchant_id
"""


def _read_labelled_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns").filter("class IN (0, 1)")


@with_output_schema(
    "var_name string, class int, n_values bigint, mean double, variance double, "
    "min_value double, max_value double"
)
def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, sample variance and range of every feature per class."""
    moments_df = profile.compute_column_moments(
        _read_labelled_history(spark, folder), FEATURES, ["class"]
    )
    return moments_df.filter("n_values > 0").withColumnRenamed(
        "column_name", "var_name"
    )


FEATURE_MOMENTS_SQL = f"""
SELECT var_name, class, count(*) AS n_values, avg(value) AS mean, var_samp(value) AS variance,
    min(value) AS min_value, max(value) AS max_value
FROM {sql.unpivot_features("card_txns", "class")}
WHERE class IN (0, 1) AND isfinite(value)
GROUP BY var_name, class
"""


@with_output_schema(
    "var_name string, n_values bigint, "
    + ", ".join(f"{q} double" for q in QUANTILE_LEVELS)
)
def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact interpolated quantiles of every feature over the full history."""
    history_df = read_table(spark, folder, "card_txns")
    quantiles_df = profile.compute_column_quantiles(
        history_df, FEATURES, QUANTILE_LEVELS
    )
    return quantiles_df.withColumnRenamed("column_name", "var_name")


FEATURE_QUANTILES_SQL = f"""
WITH finite AS (
    SELECT var_name, CASE WHEN isfinite(value) THEN value END AS x
    FROM {sql.unpivot_features("card_txns")}
)
SELECT var_name, count(x) AS n_values,
    {", ".join(f"quantile_cont(x, {q}) AS {name}" for name, q in QUANTILE_LEVELS.items())}
FROM finite GROUP BY var_name
"""


@with_output_schema(
    "var_name string, class int, pct int, n_values bigint, quantile_value double"
)
def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the percentiles of every feature per class, with at most 0.1% rank error."""
    history_df = _read_labelled_history(spark, folder)
    repartitioned_df = spread(history_df, history_df.count())
    percentiles_df = profile.approximate_percentiles(
        repartitioned_df, FEATURES, ["class"]
    )
    return percentiles_df.withColumnRenamed("column_name", "var_name")
