"""Check that query planning stays cheap when many features are renamed, validated and re-read uncached."""

import pytest

from rarelens import PAYMENTS, frames
from rarelens.operators import dependence
from rarelens.operators.labelled import Labelled, filter_complete_rows
from rarelens.plans.intake import normalise
from rarelens.sources.tables import read_table


def test_plan_constraints_stay_bounded_with_renamed_columns(spark):
    df = (
        spark.range(9)
        .selectExpr(*(f"sqrt(id - {i}) AS X{i}" for i in range(10)))
        .limit(9)
    )
    renamed_df = frames.lowercase_columns(df)
    plan = (
        filter_complete_rows(renamed_df, renamed_df.columns)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.validConstraints().size() <= 5 * len(df.columns)


def test_computes_response_bands_for_table_too_large_to_cache(
    spark, tiny_tables, monkeypatch
):
    monkeypatch.setattr(frames, "ROW_GROUP_ROWS", 0)
    history_df = read_table(spark, tiny_tables, "card_txns")
    dataset = Labelled.of(
        normalise(history_df.toDF(*map(str.upper, history_df.columns))), PAYMENTS
    )
    sweep = dependence.build_sweep(PAYMENTS.features, [0.0] * 31, [{"time": 1.0}])
    [[response]] = dependence.compute_responses(
        dataset.rows, dataset.n_rows, PAYMENTS.features, [sweep]
    )
    assert response == pytest.approx((0.5, 0.5, 0.5))
