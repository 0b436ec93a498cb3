"""Experiments on the rebalancing strategies. Each fits all its models in shared passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.draws import DEFAULT_SEED
from rarelens.layout import Layout
from rarelens.operators import rebalance
from rarelens.operators.labelled import Labelled, filter_complete_rows
from rarelens.operators.logistic import build_class_stratum_weights
from rarelens.operators.verdicts import get_latest_verdicts, get_new_records
from rarelens.plans.strategies import (
    ORIGINAL,
    STRATEGIES,
    evaluate_fits,
    fit_weighted_models,
    fit_strategies,
)
from rarelens.session import run_concurrently
from rarelens.sources.scratch import materialise


def sweep_class_weights(data: Labelled, steps: int = 4) -> DataFrame:
    """Evaluate models with positive class weights spaced geometrically from 1 (step 0) to N/P."""
    data.require()
    weights = [
        (data.n_negatives / data.n_positives) ** (i / steps) for i in range(steps + 1)
    ]
    stratum_weights = {
        step: build_class_stratum_weights(positive_weight=weight)
        for step, weight in enumerate(weights)
    }
    results = evaluate_fits(
        data, fit_weighted_models(data, stratum_weights), "step int"
    )
    return results.withColumn("positive_weight", F.get(F.lit(weights), F.col("step")))


def smote_size_sweep(
    data: Labelled, sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate SMOTE with each number of synthetic rows per positive (``dup_size``).

    Smaller sizes reuse a prefix of the largest size's samples, so the neighbour search and row
    generation run only once.
    """
    sizes = sorted(set(sizes))
    size_bucket = sum(
        ((F.col("draw_id") > size).cast("int") for size in sizes), F.lit(1)
    )
    synthetic = rebalance.synthesise(data, seed, sizes[-1]).withColumn(
        "part", size_bucket
    )
    stratum_weights = {
        size: {
            **build_class_stratum_weights(),
            **{(part + 1, 1): 1.0 for part in range(index + 1)},
        }
        for index, size in enumerate(sizes)
    }
    return evaluate_fits(
        data, fit_weighted_models(data, stratum_weights, [synthetic]), "dup_size int"
    )


def undersample_stability(
    data: Labelled, repeats: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Undersample and fit ``repeats`` times to measure sampling variability."""
    sampled_negatives = rebalance.draw_negatives(data, seed, repeats).withColumnRenamed(
        "repeat_no", "part"
    )
    stratum_weights = {
        repeat: {(ORIGINAL, 1): 1.0, (repeat, 0): 1.0}
        for repeat in range(1, repeats + 1)
    }
    return evaluate_fits(
        data,
        fit_weighted_models(data, stratum_weights, [sampled_negatives]),
        "repeat_no int",
    )


def build_out_of_time_leaderboard(
    history: DataFrame,
    feed: DataFrame,
    reports: DataFrame,
    layout: Layout,
    strategies: Sequence[str] = STRATEGIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit on the history and evaluate on new feed rows that have a verdict."""

    def build_test_set() -> Labelled:
        labelled_df = (
            get_new_records(
                filter_complete_rows(feed, layout.features), history, layout
            )
            .join(get_latest_verdicts(reports, layout), layout.id)
            .withColumn(layout.label, F.col("verdict.label"))
        )
        return Labelled.of(materialise(labelled_df.select(*layout.columns)), layout)

    fits, test = run_concurrently(
        history.sparkSession,
        lambda: fit_strategies(Labelled.of(history, layout), strategies, seed),
        build_test_set,
    )
    return evaluate_fits(test, fits)
