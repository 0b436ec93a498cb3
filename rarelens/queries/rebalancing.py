"""Rebalancing queries: class weights, resampled training sets and SMOTE neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions.columns import is_finite, vector
from rarelens.operators import rebalance
from rarelens.operators.neighbours import find_nearest_neighbours
from rarelens.plans import strategies
from rarelens.queries import sql_parts as sql
from rarelens.queries.common import (
    FEATURES,
    read_complete_payments,
    read_labelled_payments,
    with_output_schema,
)
from rarelens.sources.tables import FEATURES_DDL, read_table

EMBEDDING_SIZE = 64

# With 30 features, a true neighbour's offset along any single axis rarely exceeds this fraction
# of its distance.
APPROXIMATE_REACH = 0.4

_NEIGHBOURS_SCHEMA = (
    "txn_id bigint, neighbour_rank int, neighbour_id bigint, distance double"
)


@with_output_schema("txn_id bigint, class int, weight_down double, weight_up double")
def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return two weights per payment: majority down-weighted and minority up-weighted."""
    return rebalance.with_class_weights(read_labelled_payments(spark, folder))


CLASS_WEIGHTS_SQL = f"""
WITH {sql.TOTALS_CTE}
SELECT txn_id, class, if(class = 0, p / n, 1) AS weight_down, if(class = 1, n / p, 1) AS weight_up
FROM usable, totals WHERE p > 0 AND n > 0
"""


@with_output_schema(f"txn_id bigint, draw_id bigint, {FEATURES_DDL}, class int")
def random_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Balance the history by sampling frauds with replacement to match the majority class count."""
    return rebalance.oversample(read_labelled_payments(spark, folder))


@with_output_schema(f"txn_id bigint, {FEATURES_DDL}, class int")
def random_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Balance the history by randomly undersampling legitimate payments to the fraud count."""
    return rebalance.undersample(read_labelled_payments(spark, folder))


def _find_fraud_neighbours(spark: SparkSession, folder: str, reach: float) -> DataFrame:
    fraud_df = read_complete_payments(spark, folder).filter("class = 1")
    points_df = fraud_df.select(
        F.col("txn_id").alias("id"), vector(FEATURES).alias("vector")
    )
    return find_nearest_neighbours(points_df, reach=reach).withColumnRenamed(
        "id", "txn_id"
    )


@with_output_schema(_NEIGHBOURS_SCHEMA)
def minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each fraud's exact five nearest fraud neighbours (the first stage of SMOTE)."""
    return _find_fraud_neighbours(spark, folder, reach=1.0)


MINORITY_NEIGHBOURS_SQL = f"""
WITH {sql.USABLE_CTE},
pairs AS (
    SELECT a.txn_id, b.txn_id AS neighbour_id,
        sqrt({" + ".join(f"(a.{x} - b.{x}) * (a.{x} - b.{x})" for x in FEATURES)}) AS distance
    FROM usable a JOIN usable b ON a.class = 1 AND b.class = 1 AND a.txn_id <> b.txn_id
)
SELECT txn_id,
    (row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbour_id))::INT
        AS neighbour_rank,
    neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""


@with_output_schema(_NEIGHBOURS_SCHEMA)
def minority_neighbours_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each fraud's five nearest fraud neighbours, for very large minority classes."""
    return _find_fraud_neighbours(spark, folder, APPROXIMATE_REACH)


@with_output_schema(
    "vec_id bigint, neighbour_rank int, label int, neighbour_id bigint, distance double"
)
def wide_class_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact five nearest same-label neighbours of embeddings with no dominant feature."""
    embedding = F.col("embedding")
    is_valid = (F.size(embedding) == EMBEDDING_SIZE) & F.forall(embedding, is_finite)
    points_df = (
        read_table(spark, folder, "embeddings")
        .filter(F.col("label").isNotNull() & is_valid)
        .selectExpr("label AS group", "vec_id AS id", "embedding AS vector")
    )
    return find_nearest_neighbours(points_df).selectExpr(
        "*", "id AS vec_id", "int(group) AS label"
    )


WIDE_CLASS_NEIGHBOURS_SQL = f"""
WITH sound AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS x
    FROM embeddings
    WHERE len(embedding) = {EMBEDDING_SIZE}
        AND len([v FOR v IN embedding IF isfinite(v)]) = {EMBEDDING_SIZE}
),
pairs AS (
    SELECT a.vec_id, a.label, b.vec_id AS neighbour_id, list_distance(a.x, b.x) AS distance
    FROM sound a JOIN sound b ON a.label = b.label AND a.vec_id <> b.vec_id
)
SELECT vec_id,
    (row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id))::INT
        AS neighbour_rank,
    label, neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""


@with_output_schema(
    f"txn_id bigint, draw_id bigint, neighbour_id bigint, gap double, {FEATURES_DDL}, class int"
)
def smote_synthetic(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate synthetic frauds between each fraud and its nearest neighbours, with lineage."""
    return rebalance.synthesise(read_labelled_payments(spark, folder))


@with_output_schema(
    f"txn_id bigint, draw_id bigint, is_synthetic boolean, {FEATURES_DDL}, class int"
)
def smote_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Build the nearly balanced SMOTE training set: the history plus flagged synthetic frauds."""
    return rebalance.smote(read_labelled_payments(spark, folder))


@with_output_schema(
    "strategy string, class int, n_rows bigint, total_weight double, weight_share double"
)
def balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and total weight per class in each strategy's training set."""
    return strategies.balance_audit(read_labelled_payments(spark, folder))


BALANCE_AUDIT_SQL = f"""
WITH {sql.TOTALS_CTE}
SELECT strategy, class, n_rows, weight::DOUBLE AS total_weight,
    weight / sum(weight) OVER (PARTITION BY strategy) AS weight_share
FROM totals, LATERAL (VALUES
    ('base', 0, n, n), ('base', 1, p, p),
    ('weight_down', 0, n, p), ('weight_down', 1, p, p),
    ('weight_up', 0, n, n), ('weight_up', 1, p, n),
    ('oversample', 0, n, n), ('oversample', 1, n, n),
    ('undersample', 0, p, p), ('undersample', 1, p, p),
    ('smote', 0, n, n), ('smote', 1, n // p * p, n // p * p)
) expected(strategy, class, n_rows, weight)
WHERE 5 < p AND p <= n
"""
