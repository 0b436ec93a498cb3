from rarelens import frames
from rarelens.operators.labelled import Labelled
from rarelens.operators.ordering import SLICE
from rarelens.plans.strategies import (
    WEIGHTINGS,
    fit_strategies,
    compute_strategy_curves,
)
from rarelens.sources.scratch import materialise
from tests.test_jobs import LAYOUT, create_dataframe, sample


def test_curves_are_sorted_in_slices_of_bounded_size(spark, monkeypatch):
    dataset = Labelled.of(create_dataframe(spark, sample()).coalesce(2), LAYOUT)
    materialised_dfs = []
    fits = fit_strategies(dataset, WEIGHTINGS)
    monkeypatch.setattr(frames, "MAX_TASK_ROWS", 80)
    curves_df = compute_strategy_curves(
        dataset,
        fits,
        lambda df: materialised_dfs.append(materialise(df)) or materialised_dfs[-1],
    )
    assert curves_df["strategy", "rank"].distinct().count() == 3 * 400
    assert (
        max(size for _, size in materialised_dfs[0].groupBy(SLICE).count().collect())
        < 100
    )
