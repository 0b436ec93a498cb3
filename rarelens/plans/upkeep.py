"""Incremental updates to the labelled history and retraining of saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.columns import finite_or_null
from rarelens.layout import Layout
from rarelens.operators.labelled import Labelled, filter_usable_rows
from rarelens.operators.verdicts import upsert_feed, initialise_history
from rarelens.plans.strategies import fit_strategy
from rarelens.sources.saved_models import model_terms
from rarelens.sources.scratch import materialise
from rarelens.sources.stored import StoredTable


def get_or_create_history(
    initial_df: DataFrame, path: str, layout: Layout
) -> StoredTable:
    """Return the history table at ``path``, initialising it from ``initial_df`` if missing."""
    history_table = StoredTable(initial_df.sparkSession, path, key=[layout.id])
    if not history_table.exists():
        history_table.replace(initialise_history(initial_df, layout))
    return history_table


def merge_feed(
    history_table: StoredTable,
    feed_df: DataFrame,
    reports_df: DataFrame,
    layout: Layout,
) -> None:
    """Upsert new rows and label updates. Only changed rows are written."""
    history_table.add(
        upsert_feed(
            history_table.read(), feed_df, reports_df, layout, changes_only=True
        )
    )


def get_or_create_models(initial_terms_df: DataFrame, path: str) -> StoredTable:
    """Return the model table at ``path``, initialising it from ``initial_terms_df`` if missing."""
    model_table = StoredTable(initial_terms_df.sparkSession, path)
    if not model_table.exists():
        model_table.replace(initial_terms_df)
    return model_table


def refresh_model(
    history_df: DataFrame, layout: Layout, model_table: StoredTable, name: str
) -> DataFrame:
    """Refit the baseline model, publish it as ``name`` and return its old and new estimates.

    Other models are unchanged, and the table is replaced atomically for readers. If the fit does
    not converge, ``ConvergenceError`` is raised and nothing is published.
    """
    data = Labelled.of(
        materialise(filter_usable_rows(history_df, layout).select(*layout.columns)),
        layout,
    )
    fit = fit_strategy(data).require_converged(name)

    existing_df = model_table.read()
    is_target_model = F.col("model_name") == name
    new_terms_df = model_terms(data.spark, name, layout.features, fit.coefficients)
    model_table.replace(existing_df.filter(~is_target_model).unionByName(new_terms_df))

    old_terms_df = existing_df.filter(is_target_model).select(
        "term", finite_or_null("estimate").alias("old_estimate")
    )
    return new_terms_df.join(old_terms_df, "term", "left").select(
        "term",
        F.lit(fit.train_rows).cast("long").alias("train_rows"),
        "old_estimate",
        F.col("estimate").alias("new_estimate"),
    )
