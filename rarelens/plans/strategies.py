"""Six strategies for handling class imbalance, given P positives and N negatives.

=============  ===========================================================
base           no weighting or resampling
weight_down    negatives are weighted by P/N
weight_up      positives are weighted by N/P
oversample     positives are resampled with replacement to N rows
undersample    negatives are randomly downsampled to P rows
smote          every positive adds floor((N - P) / P) synthetic positives
=============  ===========================================================
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.frames import (
    fits_in_cache,
    repartition_for_cache,
    create_local_dataframe,
    spread,
    union_all,
    union_with_source,
)
from rarelens.functions.columns import metric_caption, quoted
from rarelens.functions.draws import DEFAULT_SEED
from rarelens.operators import rebalance
from rarelens.operators.curves import (
    curve_areas,
    curves,
    model_metrics,
    downsample_curves,
)
from rarelens.operators.labelled import Labelled
from rarelens.operators.logistic import (
    LogisticFit,
    StratumWeights,
    Name,
    build_class_stratum_weights,
    fit_models,
)
from rarelens.operators.ordering import RowFilter
from rarelens.operators.scoring import (
    Coefficients,
    lookup_by_model,
    compute_score_diagnostics,
    score_models,
)
from rarelens.session import run_concurrently
from rarelens.sources.scratch import materialise

WEIGHTINGS = ("base", "weight_down", "weight_up")
RESAMPLINGS = ("oversample", "undersample", "smote")
STRATEGIES = WEIGHTINGS + RESAMPLINGS

# Values of the ``part`` column, identifying the subsets that make up the six training sets.
ORIGINAL, DRAWN_POSITIVES, KEPT_NEGATIVES, SYNTHETIC = range(4)

_DERIVED_PARTS = {
    "oversample": (DRAWN_POSITIVES, rebalance.oversampled_copies),
    "undersample": (KEPT_NEGATIVES, rebalance.draw_negatives),
    "smote": (SYNTHETIC, rebalance.synthesise),
}


def validate_strategies(data: Labelled, strategies: Sequence[str]) -> None:
    """Validate strategy names and raise ``ClassBalanceError`` if the class counts are unsuitable."""
    unknown = set(strategies) - set(STRATEGIES)
    if unknown:
        raise ValueError(
            f"unknown strategies {sorted(unknown)}; choose from {STRATEGIES}"
        )
    data.require(
        min_positives=rebalance.SMOTE_NEIGHBOURS + 1 if "smote" in strategies else 1,
        rare="undersample" in strategies or "smote" in strategies,
    )


def get_strategy_weights(data: Labelled, strategy: str) -> StratumWeights:
    """Return the weight of each ``(part, label)`` stratum in a strategy's training set."""
    odds = data.n_positives / data.n_negatives
    return {
        "base": build_class_stratum_weights(),
        "weight_down": build_class_stratum_weights(negative_weight=odds),
        "weight_up": build_class_stratum_weights(
            positive_weight=data.n_negatives / data.n_positives
        ),
        "oversample": {(ORIGINAL, 0): 1.0, (DRAWN_POSITIVES, 1): 1.0},
        "undersample": {(KEPT_NEGATIVES, 0): 1.0, (ORIGINAL, 1): 1.0},
        "smote": {**build_class_stratum_weights(), (SYNTHETIC, 1): 1.0},
    }[strategy]


def training_table(
    data: Labelled, strategy: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a strategy's full training set with a ``weight`` column, for use with any estimator."""
    validate_strategies(data, [strategy])
    if strategy in WEIGHTINGS:
        stratum_weights = get_strategy_weights(data, strategy)
        weight = rebalance.class_weight(
            data, stratum_weights[ORIGINAL, 0], stratum_weights[ORIGINAL, 1]
        )
        return data.rows.withColumn("weight", weight)
    resample = {
        "oversample": rebalance.oversample,
        "undersample": rebalance.undersample,
        "smote": rebalance.smote,
    }[strategy]
    return resample(data, seed).withColumn("weight", F.lit(1.0))


def balance_audit(
    data: Labelled, strategies: Sequence[str] = STRATEGIES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build each training set and compute its row count, total weight and weight share per class."""
    validate_strategies(data, strategies)
    label = data.layout.label
    training_dfs = run_concurrently(
        data.spark, *(partial(training_table, data, s, seed) for s in strategies)
    )
    dfs_by_strategy = {
        strategy: df.select(label, "weight")
        for strategy, df in zip(strategies, training_dfs)
    }
    strategy_weight = F.sum("total_weight").over(Window.partitionBy("strategy"))
    return (
        union_with_source(dfs_by_strategy, "strategy")
        .groupBy("strategy", label)
        .agg(F.count("*").alias("n_rows"), F.sum("weight").alias("total_weight"))
        .withColumn("weight_share", F.col("total_weight") / strategy_weight)
    )


def fit_weighted_models(
    data: Labelled,
    weights_by_model: Mapping[Name, StratumWeights],
    derived_dfs: Sequence[DataFrame] = (),
    start: Coefficients | None = None,
) -> dict[Name, LogisticFit]:
    """Fit one model per entry in ``weights_by_model`` on the ``ORIGINAL`` rows and ``derived_dfs``.

    Each derived DataFrame needs a ``part`` column and may give row frequencies in ``copies``. If the
    data is too large to cache, each pass rereads it, so the derived DataFrames are materialised first.
    """
    layout = data.layout
    if any((ORIGINAL, 0) in weights for weights in weights_by_model.values()):
        original_df = data.rows
        n_original = data.n_rows
        n_rows = data.n_rows
    else:
        original_df = data.positives
        n_original = data.n_positives
        n_rows = n_original * (1 + len(weights_by_model))
    n_cached = data.n_rows * (2 if derived_dfs else 1)
    if use_cache := fits_in_cache(data.spark, n_cached, len(layout.columns)):
        original_df = repartition_for_cache(original_df, n_original, layout.id)
    part_dfs = [original_df.withColumn("part", F.lit(ORIGINAL))]
    part_dfs += derived_dfs if use_cache else map(materialise, derived_dfs)
    columns = ["part", *map(quoted, layout.columns)]
    training_df = union_all(
        df.selectExpr(*columns, "copies" if "copies" in df.columns else "1L AS copies")
        for df in part_dfs
    )
    training_df = spread(training_df, n_rows, layout.id)
    return fit_models(
        training_df, layout, weights_by_model, "part", "copies", start, use_cache
    )


def fit_strategies(
    data: Labelled, strategies: Sequence[str] = STRATEGIES, seed: int = DEFAULT_SEED
) -> dict[str, LogisticFit]:
    """Fit the strategies in one batch so that shared rows are stored and read only once."""
    validate_strategies(data, strategies)

    def build_derived_part(strategy: str) -> DataFrame:
        part, build = _DERIVED_PARTS[strategy]
        return build(data, seed).withColumn("part", F.lit(part))

    tasks = [
        partial(build_derived_part, strategy)
        for strategy in RESAMPLINGS
        if strategy in strategies
    ]
    weights_by_strategy = {
        strategy: get_strategy_weights(data, strategy) for strategy in strategies
    }
    # weight_up and weight_down differ only by the factor N/P, so fit once and rescale.
    reuse_fit = "weight_down" in weights_by_strategy and weights_by_strategy.pop(
        "weight_up", None
    )
    fits = fit_weighted_models(
        data, weights_by_strategy, run_concurrently(data.spark, *tasks)
    )
    if reuse_fit:
        fits["weight_up"] = fits["weight_down"].reweighted(
            data.n_negatives / data.n_positives
        )
    return {strategy: fits[strategy] for strategy in strategies}


def fit_strategy(
    data: Labelled, strategy: str = "base", seed: int = DEFAULT_SEED
) -> LogisticFit:
    return fit_strategies(data, [strategy], seed)[strategy]


def score_rows(data: Labelled, models: Sequence[Coefficients]) -> DataFrame:
    """Score every row with each model, returning its id, label, ``model``, ``logit`` and ``prob``."""
    layout = data.layout
    df = data.spread_rows if len(models) > 1 else data.rows
    return score_models(df, layout.features, models, keep=[layout.id, layout.label])


def _group_fits_by_coefficients(
    fits: Mapping[Name, LogisticFit],
) -> dict[Coefficients, list[Name]]:
    """Group fit names by coefficients so that identical models are scored only once."""
    names_by_coefficients = defaultdict(list)
    for name, fit in fits.items():
        names_by_coefficients[fit.coefficients].append(name)
    return names_by_coefficients


def compute_strategy_curves(
    data: Labelled, fits: Mapping[str, LogisticFit], keep: RowFilter | None = None
) -> DataFrame:
    """Compute PR and ROC curves per ``strategy`` on the original, unweighted rows."""
    names_by_model = _group_fits_by_coefficients(fits)
    scored_df = score_rows(data, list(names_by_model)).drop("logit")
    curves_df = curves(
        scored_df,
        data.layout,
        by=["model"],
        keep=keep,
        n_rows=data.n_rows * len(names_by_model),
    )
    strategy_names = lookup_by_model(list(names_by_model.values()), "array<string>")
    return curves_df.select(F.explode(strategy_names).alias("strategy"), "*").drop(
        "model"
    )


def chart_points(curves_df: DataFrame, label: str, every: int = 100) -> DataFrame:
    """Downsample strategy curves for plotting; ``caption`` shows the full curve's average precision."""
    captions_df = (
        curves_df.groupBy("strategy")
        .agg(*curve_areas(F.col(label) == 1))
        .withColumn(
            "caption", metric_caption("strategy", "avg precision", "average_precision")
        )
    )
    # ``captions_df`` has one row per strategy, so it is safe to broadcast.
    return downsample_curves(curves_df, every).join(
        F.broadcast(captions_df), "strategy"
    )


def compute_strategy_score_diagnostics(
    data: Labelled, fits: Mapping[str, LogisticFit]
) -> DataFrame:
    """Compute each fit's mean probability and missing and saturated score counts on the original rows."""
    scored_df = score_rows(data, [fit.coefficients for fit in fits.values()])
    diagnostics_df = compute_score_diagnostics(scored_df, ["model"])
    return diagnostics_df.withColumn(
        "strategy", lookup_by_model(list(fits), "string")
    ).drop("model")


def evaluate_fits(
    test_data: Labelled, fits: Mapping, key: str = "strategy string"
) -> DataFrame:
    """Return one row of metrics per fit on ``test_data``; ``key`` is the DDL for the fit name column."""
    layout = test_data.layout
    names_by_model = _group_fits_by_coefficients(fits)
    scored_df = score_models(
        test_data.rows, layout.features, list(names_by_model), [layout.id, layout.label]
    )
    metrics_df = model_metrics(scored_df, layout)
    metrics_by_model = {row.model: row[1:] for row in metrics_df.collect()}
    empty_metrics = (0, 0, 0, None, None, None)
    rows = [
        (
            name,
            fits[name].train_rows,
            fits[name].converged,
            coefficients,
            *metrics_by_model.get(i, empty_metrics),
        )
        for i, (coefficients, names) in enumerate(names_by_model.items())
        for name in names
    ]
    fit_schema = (
        f"{key}, train_rows bigint, converged boolean, coefficients array<double>"
    )
    return create_local_dataframe(
        test_data.spark, rows, f"{fit_schema}, {metrics_df.schema[1:].toDDL()}"
    )
