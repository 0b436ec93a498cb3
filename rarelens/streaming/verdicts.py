"""Streaming jobs that track verdicts, including duplicate and overturned ones.

The state per id is a max aggregate, so out-of-order and duplicate reports do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarelens.frames import create_local_dataframe
from rarelens.functions.columns import share
from rarelens.layout import Layout
from rarelens.operators.scoring import score
from rarelens.operators.verdicts import extract_verdicts
from rarelens.sources.saved_models import load_model
from rarelens.sources.stored import StoredTable
from rarelens.streaming import sinks

MAX_THRESHOLD_PCT = 99

_SCORE_COUNTS_SCHEMA = "score_pct int, label int, n bigint"


def _get_class_counts_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/counts", schema="label int, overturned boolean, n bigint"
    )


def start_verdict_upserts(
    reports_df: DataFrame, layout: Layout, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each id's latest verdict into the ``verdicts`` table and maintain class counts."""
    label = F.col("verdict.label")
    latest_df = (
        extract_verdicts(reports_df, layout)
        .groupBy(layout.id)
        .agg(
            F.max("verdict").alias("verdict"),
            (F.min(label) < F.max(label)).alias("overturned"),
        )
        .select(layout.id, "verdict.*", "overturned")
    )
    spark = reports_df.sparkSession
    table = StoredTable(spark, f"{output}/verdicts", [layout.id], latest_df.schema)
    counts_table = _get_class_counts_table(spark, output)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        sinks.upsert_and_count(
            updates_df, batch_id, table, counts_table, ["label", "overturned"]
        )

    return sinks.for_each_batch(latest_df, output, upsert_batch, every)


def compute_verdict_balance(spark: SparkSession, output: str) -> DataFrame:
    """Return the id count, share of all ids and overturned count for each ``label``."""
    counts_df = _get_class_counts_table(spark, output).read()
    overturned_count = F.when(F.col("overturned"), F.col("n")).otherwise(0)
    return (
        counts_df.groupBy("label")
        .agg(F.sum("n").alias("n"), F.sum(overturned_count).alias("n_overturned"))
        .withColumn("share", share("n", counts_df.agg(F.sum("n")).scalar()))
    )


def _get_score_counts_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/counts", schema=_SCORE_COUNTS_SCHEMA)


def start_precision_monitor(
    feed_df: DataFrame,
    reports_df: DataFrame,
    layout: Layout,
    terms_df: DataFrame,
    model_name: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Match scores to verdicts, regardless of arrival order, and count them by score and label.

    The two streams are unioned and aggregated by id. A stream-stream join would keep every
    duplicate and report in state, and could not retract a pair when its verdict is overturned.
    """
    coefficients = load_model(terms_df, layout.features, model_name)
    rounded_pct = F.rint(F.col("prob") * 100)
    floor_pct = F.when(F.col("prob") >= rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    scored_df = score(feed_df, layout.features, coefficients).select(
        layout.id, floor_pct.cast("int").alias("score_pct")
    )
    pairs_df = (
        scored_df.unionByName(
            extract_verdicts(reports_df, layout), allowMissingColumns=True
        )
        .groupBy(layout.id)
        .agg(
            F.max("score_pct").alias("score_pct"), F.max("verdict").label.alias("label")
        )
        .filter("score_pct IS NOT NULL AND label IS NOT NULL")
    )
    spark = feed_df.sparkSession
    table = StoredTable(spark, f"{output}/pairs", [layout.id], pairs_df.schema)
    counts_table = _get_score_counts_table(spark, output)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        sinks.upsert_and_count(
            updates_df, batch_id, table, counts_table, ["score_pct", "label"]
        )

    return sinks.for_each_batch(pairs_df, output, upsert_batch, every)


def compute_precision_recall(spark: SparkSession, output: str) -> DataFrame:
    """Compute precision and recall at thresholds 1% to 99% from ``start_precision_monitor`` counts."""
    counts_df = _get_score_counts_table(spark, output).read()
    n_positives = counts_df.filter("label = 1").agg(F.sum("n")).scalar()
    # Add a zero count at the maximum score so that every threshold appears in the result.
    padded_df = counts_df.unionByName(
        create_local_dataframe(spark, [(100, 0, 0)], _SCORE_COUNTS_SCHEMA)
    )
    thresholds = F.sequence(F.lit(1), F.least("score_pct", F.lit(MAX_THRESHOLD_PCT)))
    return (
        padded_df.filter("score_pct >= 1")
        .withColumn("threshold_pct", F.explode(thresholds))
        .groupBy("threshold_pct")
        .agg(F.expr("sum(n * label) AS tp"), F.expr("sum(n * (1 - label)) AS fp"))
        .withColumn("precision", share("tp", F.col("tp") + F.col("fp")))
        .withColumn("recall", share("tp", n_positives))
    )
