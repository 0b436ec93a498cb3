"""Label operators: derive verdicts from reports, upsert feed payments and join labels to scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.frames import deduplicate_by_key
from rarelens.functions.columns import binary_label, valid_probability
from rarelens.layout import Layout

VERDICT_TYPE = "struct<reported_at: timestamp, report_id: bigint, label: int>"


def extract_verdicts(reports: DataFrame, layout: Layout) -> DataFrame:
    """Return the id and ``verdict`` of each report labelled 0 or 1.

    A verdict is a struct ordered by timestamp and then report id, so the maximum is always the
    latest verdict, even with late, duplicate or out-of-order reports.
    """
    verdict = F.struct("reported_at", "report_id", F.col(layout.label).alias("label"))
    labelled_reports = reports.filter(F.col(layout.label).isin(0, 1))
    return labelled_reports.select(
        layout.id, verdict.cast(VERDICT_TYPE).alias("verdict")
    )


def get_latest_verdicts(reports: DataFrame, layout: Layout) -> DataFrame:
    """Return the latest ``verdict`` for each reported id."""
    latest = F.max("verdict").alias("verdict")
    return extract_verdicts(reports, layout).groupBy(layout.id).agg(latest)


def get_new_records(feed: DataFrame, history: DataFrame, layout: Layout) -> DataFrame:
    """Return deduplicated feed rows not in the history. Rows sharing an id must be identical."""
    return deduplicate_by_key(feed, layout.id).join(
        history.select(layout.id), layout.id, "left_anti"
    )


def initialise_history(df: DataFrame, layout: Layout) -> DataFrame:
    """Encode the label and add the ``action`` and ``verdict`` columns used by ``upsert_feed``."""
    return df.withColumns(
        _build_tracking_columns(layout, binary_label(layout.label), "kept")
    )


def upsert_feed(
    history: DataFrame,
    feed: DataFrame,
    reports: DataFrame,
    layout: Layout,
    changes_only: bool = False,
) -> DataFrame:
    """Insert new feed rows into the history and update labels from newer verdicts.

    ``action`` records how a row differs from the initial history: ``inserted``, ``updated`` (a
    verdict changed its label) or ``kept``. Each row stores its verdict, so the upsert is idempotent
    and ignores stale reports. With ``changes_only``, unchanged rows are omitted.
    """
    verdicts = get_latest_verdicts(reports, layout).withColumnRenamed(
        "verdict", "_reported"
    )
    new_records = get_new_records(feed, history, layout).withColumns(
        _build_tracking_columns(layout, F.lit(None).cast("int"), "inserted")
    )
    reported = F.col("_reported")
    label = F.col(layout.label)
    is_newer = F.coalesce(reported > F.col("verdict"), reported.isNotNull())

    existing = history.join(verdicts, layout.id, "inner" if changes_only else "left")
    if changes_only:
        existing = existing.filter(is_newer)
    merged = existing.unionByName(
        new_records.select(history.columns).join(verdicts, layout.id, "left")
    )

    is_relabelled = (
        is_newer & (F.col("action") == "kept") & ~label.eqNullSafe(reported.label)
    )
    updates = {
        layout.label: F.when(is_newer, reported.label).otherwise(label),
        "action": F.when(is_relabelled, "updated").otherwise(F.col("action")),
        "verdict": F.when(is_newer, reported).otherwise(F.col("verdict")),
    }
    return merged.withColumns(updates).select(history.columns)


def deduplicate_scores(score_log: DataFrame, layout: Layout) -> DataFrame:
    """Return distinct (``scorer``, id, ``prob``) rows; a NaN or out-of-range ``prob`` becomes null."""
    return score_log.select(
        "scorer", layout.id, valid_probability("prob").alias("prob")
    ).distinct()


def attach_labels(scores: DataFrame, history: DataFrame, layout: Layout) -> DataFrame:
    """Add each score's label and a ``status``: ``labelled``, ``unlabelled`` or ``unknown_txn``."""
    label = binary_label(layout.label)
    labels = history.select(
        layout.id, label.alias(layout.label), F.lit(True).alias("_known")
    )
    status = (
        F.when(F.col("_known").isNull(), "unknown_txn")
        .when(F.col(layout.label).isNull(), "unlabelled")
        .otherwise("labelled")
    )
    return (
        scores.join(labels, layout.id, "left")
        .withColumn("status", status)
        .drop("_known")
    )


def get_labelled_scores(
    scores: DataFrame, history: DataFrame, layout: Layout
) -> DataFrame:
    """Join scores to their labels, keeping only those labelled 0 or 1."""
    labels = history.filter(F.col(layout.label).isin(0, 1)).select(
        layout.id, layout.label
    )
    return scores.join(labels, layout.id)


def _build_tracking_columns(
    layout: Layout, label: Column, action: str
) -> dict[str, Column]:
    return {
        layout.label: label,
        "action": F.lit(action),
        "verdict": F.lit(None).cast(VERDICT_TYPE),
    }
