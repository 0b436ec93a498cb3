import statistics

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rarelens.frames import create_local_dataframe
from rarelens.operators import dependence
from tests import brute_force as plain

FEATURES = ["x", "z"]


def table(spark, values):
    return create_local_dataframe(
        spark, np.asarray(values, float).tolist(), "x double, z double"
    )


def test_default_grid_spans_95_percent_interval_without_clipping(spark):
    grids = dependence.build_default_grids(
        table(spark, [(x, 7) for x in range(1, 6)]), FEATURES, 3
    )
    assert_allclose(grids.values["x"], [-0.099032, 3, 6.099032], atol=1e-6)
    assert grids.values["z"] == [7, 7, 7]
    assert (
        dependence.build_default_grids(table(spark, [(1, 1)]), FEATURES, 3).values == {}
    )


@pytest.mark.parametrize("size", [1e160, 1.7e308])
def test_grids_match_exact_arithmetic_at_extreme_magnitudes(spark, size):
    values = np.random.default_rng(1).normal(size=(200, 2)) * [1, 1e-200]
    values[0, 0], model = size, [-1, 3 / size, 1e200]
    rows = dependence.partial_dependence(
        table(spark, values), FEATURES, model, points=3
    ).collect()
    assert len(rows) == 6
    for name, index, value, *response in rows:
        column = FEATURES.index(name)
        observed = values[:, column].tolist()
        assert_allclose(
            value,
            statistics.mean(observed) + (index - 1) * 1.96 * statistics.stdev(observed),
        )
        expected_probs = plain.what_if_probabilities(values, model, column, value)
        assert_allclose(response, plain.summarise_response(expected_probs))


def test_range_grid_supports_full_double_range(spark):
    df = table(spark, [(-1.7e308, 0), (1.7e308, 0), (1e308, 0)])
    rows = dependence.logit_dependence(df, FEATURES, [0, 1e-308, 0], ["x"]).collect()
    assert_allclose(
        [row[2:] for row in rows], [(-1.7e308, -1.7), (0, 0), (1.7e308, 1.7)]
    )


def test_bands_interpolate_probabilities_not_logits(spark):
    df = table(spark, [(1e300, z) for z in range(-2, 3)])
    sweep = dependence.build_sweep(FEATURES, [-3, 1, 1], [{"x": 3}])
    [[response]] = dependence.compute_responses(df, 5, FEATURES, [sweep])
    assert_allclose(response, [0.5, 0.134177, 0.865823], atol=1e-6)


@pytest.mark.parametrize("steepness", [1e-4, 1, 100])
def test_approximate_dependence_stays_within_error_bounds_at_any_scale(
    spark, steepness
):
    values = np.random.default_rng(9).normal(size=(20_000, 2))
    model = np.array([-1.0, 1.0, 2.0]) * steepness
    result_df = dependence.partial_dependence(
        table(spark, values),
        FEATURES,
        model.tolist(),
        ["x"],
        points=3,
        approximate=True,
    )
    for row in result_df.collect():
        probs = plain.what_if_probabilities(values, model, 0, row.var_value)
        assert row.mean_prob == pytest.approx(probs.mean(), rel=0.001)
        low, high = np.quantile(probs, [0.0235, 0.0265])
        assert low <= row.lower <= high


def test_range_grid_size_is_capped_by_distinct_count(spark):
    df = table(spark, [(i % 50, 4) for i in range(200)])
    rows = dependence.logit_dependence(df, FEATURES, [1, 2, 3]).collect()
    assert [row[1:] for row in rows if row.var_name == "z"] == [
        (0, 4, 1 + 2 * 24.5 + 12)
    ]
    assert [row.mean_logit for row in rows if row.var_name == "x"] == list(
        range(13, 113, 2)
    )


@pytest.mark.parametrize(
    "explain", [dependence.logit_dependence, dependence.partial_dependence]
)
def test_rejects_unknown_feature(spark, explain):
    with pytest.raises(ValueError, match="colour"):
        explain(table(spark, [(1, 1)]), FEATURES, [1, 2, 3], ["colour"])
