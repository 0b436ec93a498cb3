"""Incremental training of a class-weighted model on a stream of labelled rows.

Class weights change with each batch and also apply to earlier rows, so only a full refit is exact.
Refitting after every batch would make the cost quadratic in the backlog size. Instead, a full refit
runs whenever the row count doubles, for a total cost of about two full fits. Between refits, each
batch only adds its own rows to a quadratic approximation of each class's likelihood.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rarelens.errors import UnusableInput
from rarelens.frames import create_local_dataframe
from rarelens.layout import INTERCEPT, Layout
from rarelens.operators.labelled import Labelled, filter_usable_rows
from rarelens.operators.likelihood import invert_symmetric
from rarelens.operators.logistic import compute_class_quadratics, two_sided_p
from rarelens.operators.scoring import Coefficients
from rarelens.plans.strategies import fit_weighted_models, get_strategy_weights
from rarelens.sources.stored import StoredTable
from rarelens.streaming import sinks

log = logging.getLogger(__name__)

STRATEGY = "weight_down"

_MODEL = (
    "term string, train_rows bigint, exact boolean, estimate double, std_error double, z double, "
    "p double"
)

# Running class counts, the row count at the last full refit attempt, the latest coefficients, and
# the flattened result of ``compute_class_quadratics`` for all rows so far.
_PROGRESS = (
    "negatives bigint, positives bigint, refitted_at bigint, coefficients array<double>, "
    "quadratics array<double>"
)


def get_published_model(spark: SparkSession, output: str) -> StoredTable:
    """Return the table holding the latest published coefficients and their ``exact`` flag."""
    return StoredTable(spark, f"{output}/model", schema=_MODEL)


def start_refitting(
    labelled_df: DataFrame, layout: Layout, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that stores each batch and publishes a class-balanced model of all rows so far.

    Until a full fit converges, the query continues without publishing. Once it has caught up and
    stopped, call ``publish_exact_model`` to replace any approximation with an exact fit.
    """
    spark = labelled_df.sparkSession
    usable_df = filter_usable_rows(labelled_df, layout).select(*layout.columns)
    training_table = StoredTable(spark, f"{output}/rows", schema=usable_df.schema)
    progress_table = StoredTable(spark, f"{output}/progress", schema=_PROGRESS)
    model = get_published_model(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        training_table.add(batch_df, batch_id)
        if progress_table.has_batch(batch_id):
            return
        batch_dataset = Labelled.of(batch_df, layout)
        n_neg, n_pos, rows_at_refit, coefficients, flat_quadratics = (
            progress_table.read().first() or (0, 0, 0, None, None)
        )
        n_neg = n_neg + batch_dataset.n_negatives
        n_pos = n_pos + batch_dataset.n_positives
        if n_neg + n_pos >= 2 * rows_at_refit:
            dataset = Labelled(training_table.read(), layout, n_pos, n_neg)
            rows_at_refit = n_neg + n_pos
            coefficients = _refit(dataset, coefficients, model)
            if coefficients:
                flat_quadratics = (
                    compute_class_quadratics(dataset.rows, layout, coefficients)
                    .ravel()
                    .tolist()
                )
        elif coefficients:
            batch_quadratics = compute_class_quadratics(
                batch_dataset.rows, layout, coefficients
            )
            neg_quadratic, pos_quadratic = quadratics = batch_quadratics + np.reshape(
                flat_quadratics, batch_quadratics.shape
            )
            normal_equations = neg_quadratic * n_pos / n_neg + pos_quadratic
            flat_quadratics = quadratics.ravel().tolist()
            covariance, _ = invert_symmetric(normal_equations[:, :-1])
            coefficients = (covariance @ normal_equations[:, -1]).tolist()
            _publish(
                model,
                layout,
                n_neg + n_pos,
                False,
                coefficients,
                np.sqrt(np.diag(covariance)),
            )
        state = (n_neg, n_pos, rows_at_refit, coefficients, flat_quadratics)
        progress_table.replace(
            create_local_dataframe(spark, [state], _PROGRESS), batch_id
        )

    return sinks.for_each_batch(usable_df, output, process_batch, every)


def publish_exact_model(spark: SparkSession, layout: Layout, output: str) -> None:
    """Refit on all rows stored by a stopped ``start_refitting`` query, unless its model is exact."""
    training_table = StoredTable(spark, f"{output}/rows")
    model = get_published_model(spark, output)
    latest_terms = {row.term: row for row in model.read().collect()}
    if training_table.exists() and not (latest_terms and latest_terms[INTERCEPT].exact):
        start = (
            [latest_terms[term].estimate for term in (INTERCEPT, *layout.features)]
            if latest_terms
            else None
        )
        _refit(Labelled.of(training_table.read(), layout), start, model)


def _refit(
    dataset: Labelled, start: Coefficients | None, model: StoredTable
) -> Coefficients | None:
    try:
        dataset.require()
        fits = fit_weighted_models(
            dataset, {STRATEGY: get_strategy_weights(dataset, STRATEGY)}, start=start
        )
        fit = fits[STRATEGY].require_converged()
    except UnusableInput as exc:
        log.warning(
            "no model is published for the first %d rows: %s", dataset.n_rows, exc
        )
        return None
    _publish(
        model, dataset.layout, dataset.n_rows, True, fit.coefficients, fit.std_errors
    )
    return fit.coefficients


def _publish(
    model: StoredTable,
    layout: Layout,
    n_rows: int,
    exact: bool,
    coefficients: Coefficients,
    errors: Coefficients,
) -> None:
    rows = []
    for term, estimate, std_error in zip(
        (INTERCEPT, *layout.features), coefficients, errors
    ):
        z = estimate / std_error if std_error else None
        rows.append((term, n_rows, exact, estimate, std_error, z, two_sided_p(z)))
    model.replace(create_local_dataframe(model.spark, rows, _MODEL))
