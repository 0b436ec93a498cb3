"""Model explanation jobs: numeric and categorical partial dependence, and what-if analysis."""

from __future__ import annotations

import dataclasses
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarelens.frames import iter_row_batches, create_local_dataframe, union_all
from rarelens.functions.columns import is_finite
from rarelens.layout import PAYMENTS, Layout
from rarelens.operators import dependence
from rarelens.operators.labelled import Labelled, filter_complete_rows
from rarelens.operators.logistic import build_coefficient_table
from rarelens.operators.profile import collect_column_stats
from rarelens.operators.scoring import Coefficients
from rarelens.plans import diagnostics
from rarelens.plans.intake import load_csv, normalise, run_on_csv, store_profile
from rarelens.plans.strategies import fit_strategy
from rarelens.session import run_concurrently
from rarelens.sources.saved_models import MODELS_PER_SCAN, get_valid_models
from rarelens.sources.stored import StoredCsv, StoredTable, publish

_RESPONSE_SCHEMA = "mean_prob double, lower double, upper double"


def explain_csv(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    layout: Layout = PAYMENTS,
    detailed: str | None = None,
    **reading: bool,
) -> DataFrame:
    """Run ``explain_table`` on CSV files, passing the ``reading`` options to ``run_on_csv``."""
    explain = partial(explain_table, output=output, layout=layout, detailed=detailed)
    return run_on_csv(spark, csv_folder, output, layout, explain, **reading)


def summarise_csv(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    layout: Layout,
    verbatim: bool = False,
) -> DataFrame:
    """Run ``summarise_table`` on CSV files with any column layout, resolving columns by name.

    Adds ``n_loaded`` and ``n_rejected``, the total line counts across all files.
    """
    rows = load_csv(spark, csv_folder, output, layout, by_name=True, verbatim=verbatim)
    tables = {
        "n_loaded": rows,
        "n_rejected": StoredTable(spark, f"{output}/rejects").read(),
    }
    counts = {name: F.lit(table.count()).cast("long") for name, table in tables.items()}
    return summarise_table(rows, output, layout).withColumns(counts)


def summarise_table(df: DataFrame, output: str, layout: Layout = PAYMENTS) -> DataFrame:
    """Fit the base model, store its full ``summary``, and store and return its ``coefficients``."""
    data = Labelled.of(normalise(df, layout), layout)
    fits = {"base": fit_strategy(data)}
    publish(diagnostics.summarise_fits_with_residuals(data, fits), f"{output}/summary")
    return publish(build_coefficient_table(data.spark, fits), f"{output}/coefficients")


def explain_table(
    df: DataFrame,
    output: str,
    layout: Layout = PAYMENTS,
    detailed: str | None = None,
    residuals: bool = False,
) -> DataFrame:
    """Fit the base model on a labelled table and return its partial dependence on every feature.

    Stores the data profile, the model's ``coefficients`` and ``summary``, the returned ten-point
    table (``partial_dependence``, as CSV) and a 100-point ``detailed_dependence`` for one feature,
    by default the first. ``residuals`` adds residual quartiles to the summary but takes extra scans.
    """
    in_detail = dependence.resolve_sweep_features(
        layout.features, [detailed or layout.features[0]]
    )
    rows = normalise(df, layout)
    explain = partial(_explain, rows, output, layout, in_detail, residuals)
    return run_concurrently(
        df.sparkSession, explain, lambda: store_profile(rows, output, layout)
    )[0]


def _explain(
    rows: DataFrame,
    output: str,
    layout: Layout,
    in_detail: Sequence[str],
    residuals: bool,
) -> DataFrame:
    spark = rows.sparkSession
    features = layout.features
    data = Labelled.of(rows, layout)
    fit, column_stats = run_concurrently(
        spark,
        lambda: fit_strategy(data),
        lambda: collect_column_stats(data.rows, features),
    )
    fits = {"base": fit}

    def store_dependence() -> DataFrame:
        detail_stats = [
            stats for stats in column_stats if stats.column_name in in_detail
        ]
        grids = dependence.build_grids_from_spreads(
            column_stats, 10
        ), dependence.build_grids_from_spreads(detail_stats, 100)
        coarse, fine = dependence.dependence_on_grids(
            data.rows, features, fit.coefficients, grids
        )
        run_concurrently(
            spark,
            lambda: publish(fine, f"{output}/detailed_dependence"),
            lambda: StoredCsv(spark, f"{output}/partial_dependence").replace(coarse),
        )
        return coarse

    def build_summary() -> DataFrame:
        if residuals:
            return diagnostics.summarise_fits_with_residuals(data, fits)
        return diagnostics.summarise_fits(spark, fits)

    dependence_df, *_ = run_concurrently(
        spark,
        store_dependence,
        lambda: publish(build_summary(), f"{output}/summary"),
        lambda: publish(build_coefficient_table(spark, fits), f"{output}/coefficients"),
    )
    return dependence_df


def evaluate_what_if(
    data: Labelled, coefficients: Coefficients, feature: str, value: float
) -> DataFrame:
    """Return a one-row summary of probabilities with ``feature`` set to ``value`` in every row."""
    features = data.layout.features
    sweep = dependence.build_sweep(features, coefficients, [{feature: value}])
    [[response]] = dependence.compute_responses(
        data.rows, data.n_rows, features, [sweep]
    )
    schema = f"var_name string, set_value double, n_rows bigint, {_RESPONSE_SCHEMA}"
    return create_local_dataframe(
        data.spark, [(feature, value, data.n_rows, *response)], schema
    )


def evaluate_what_if_requests(
    requests: DataFrame, terms: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Evaluate ``(request_id, model_name, var_name, set_value)`` what-if requests.

    Each is evaluated on the complete rows of ``df``. ``status`` is ``ok`` or the first failed check:
    ``bad_model``, ``bad_feature`` or ``bad_value``. Requested feature names are case-insensitive.
    Duplicate requests are computed once, and distinct ones share scans in batches of hundreds.
    """
    status = (
        F.when(F.col("coefficients").isNull(), "bad_model")
        .when(
            ~F.coalesce(F.col("var_name").isin(*features), F.lit(False)), "bad_feature"
        )
        .when(~is_finite("set_value"), "bad_value")
        .otherwise("ok")
    )
    validated = (
        requests.withColumn("var_name", F.lower("var_name"))
        .join(get_valid_models(terms, features), "model_name", "left")
        .withColumn("status", status)
    )
    join_keys = ["model_name", "var_name", "set_value"]
    distinct_requests = (
        validated.filter("status = 'ok'").select(*join_keys, "coefficients").distinct()
    )
    rows = filter_complete_rows(df, features)
    n_rows = df.count()
    batches = iter_row_batches(distinct_requests, MODELS_PER_SCAN)
    results = [_evaluate_requests(batch, rows, n_rows, features) for batch in batches]
    joined = validated.join(
        union_all(results or [_evaluate_requests([], rows, 0, features)]),
        join_keys,
        "left",
    )
    return joined.select("request_id", "status", *dependence.Response._fields)


def _evaluate_requests(
    requests: list[Row], rows: DataFrame, n_rows: int, features: Sequence[str]
) -> DataFrame:
    values_by_key, models = defaultdict(list), {}
    for model_name, feature, value, coefficients in requests:
        values_by_key[model_name, feature].append(value)
        models[model_name] = coefficients
    sweeps = [
        dependence.build_sweep(
            features, models[model_name], [{feature: x} for x in values]
        )
        for (model_name, feature), values in values_by_key.items()
    ]
    responses = dependence.compute_responses(rows, n_rows, features, sweeps)
    records = [
        (*key, x, *response)
        for (key, values), sweep_responses in zip(values_by_key.items(), responses)
        for x, response in zip(values, sweep_responses)
    ]
    schema = f"model_name string, var_name string, set_value double, {_RESPONSE_SCHEMA}"
    return create_local_dataframe(rows.sparkSession, records, schema)


def compute_categorical_dependence(
    data: Labelled, name: str, category: Column, max_categories: int = 500
) -> DataFrame:
    """Add a non-null, unordered category to the base model and compute its partial dependence.

    The category is one-hot encoded, with its lowest value dropped as the reference level. Fitting
    cost is quadratic in the number of terms, so more than ``max_categories`` values is an error.
    """
    rows = data.rows.withColumn(name, category)
    counts = sorted(rows.groupBy(name).count().take(max_categories + 1))
    if len(counts) > max_categories:
        raise ValueError(f"{name} has more than {max_categories} values")
    indicators = {f"{name}_{i}": value for i, (value, _) in enumerate(counts) if i}
    rows = rows.select(
        "*",
        *(
            (F.col(name) == value).cast("double").alias(c)
            for c, value in indicators.items()
        ),
    )
    layout = dataclasses.replace(
        data.layout, features=(*data.layout.features, *indicators)
    )
    fit = fit_strategy(dataclasses.replace(data, rows=rows, layout=layout))

    overrides = [
        {c: float(level == value) for c, level in indicators.items()}
        for value, _ in counts
    ]
    sweep = dependence.build_sweep(layout.features, fit.coefficients, overrides)
    [responses] = dependence.compute_responses(
        rows, data.n_rows, layout.features, [sweep]
    )
    records = [
        (*count_row, *response) for count_row, response in zip(counts, responses)
    ]
    schema = f"{name} {dict(rows.dtypes)[name]}, n_rows bigint, {_RESPONSE_SCHEMA}"
    return create_local_dataframe(data.spark, records, schema)
