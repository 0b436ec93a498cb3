import dataclasses
import math
from fractions import Fraction

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from rarelens import ConvergenceError, Layout, PassLimitError, frames
from rarelens.frames import create_local_dataframe
from rarelens.operators import far_rows, likelihood
from rarelens.operators.logistic import (
    build_class_stratum_weights,
    build_coefficient_table,
    fit_logistic,
    fit_models,
    trace_irls,
)
from tests import brute_force as plain


def table(spark, x, y, weights=None):
    x = np.reshape(x, (len(y), -1))
    layout = Layout(tuple(f"x{i}" for i in range(x.shape[1])))
    rows = np.column_stack(
        [x, y, np.ones(len(y)) if weights is None else weights]
    ).tolist()
    schema = ", ".join(f"{name} double" for name in (*layout.data_columns, "w"))
    return create_local_dataframe(spark, rows, schema), layout


@pytest.fixture
def sample():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3))
    return x, (rng.random(600) < plain.probabilities(x, [-2, 1, -0.5, 0])).astype(int)


def test_fit_matches_closed_form_for_2x2_contingency_table(spark):
    fit = fit_logistic(
        *table(spark, [0] * 10 + [1] * 10, [1] + [0] * 9 + [1] * 4 + [0] * 6)
    )
    assert fit.converged and fit.class_rows == (15, 5)
    assert_allclose(fit.coefficients, [math.log(1 / 9), math.log(6)], rtol=1e-10)
    assert_allclose(
        fit.std_errors, np.sqrt([1 + 1 / 9, 1 + 1 / 9 + 1 / 4 + 1 / 6]), rtol=1e-6
    )
    assert fit.deviance == pytest.approx(19.961893)


def test_weighted_fit_matches_mllib(spark, sample):
    df, layout = table(spark, *sample, weights=np.linspace(0.1, 3, 600))
    assembled_df = VectorAssembler(
        inputCols=list(layout.features), outputCol="features"
    ).transform(df)
    glr = GeneralizedLinearRegression(
        family="binomial", labelCol="class", weightCol="w"
    )
    mllib_model = glr.setTol(1e-10).fit(assembled_df)
    fit = fit_logistic(df, layout, weight="w")
    assert_allclose(
        fit.coefficients, [mllib_model.intercept, *mllib_model.coefficients], rtol=1e-8
    )
    assert_allclose(
        fit.std_errors,
        np.roll(mllib_model.summary.coefficientStandardErrors, 1),
        rtol=1e-6,
    )
    assert fit.deviance == pytest.approx(mllib_model.summary.deviance)
    assert fit.null_deviance == pytest.approx(mllib_model.summary.nullDeviance)


def test_fit_is_invariant_to_feature_scale_and_offset(spark, sample):
    x, y = sample
    scale = np.array([1e-8, 1, 1e10])
    fit = fit_logistic(*table(spark, x * scale + [0, 1e7, 0], y))
    assert fit.converged
    assert_allclose(fit.coefficients[1:] * scale, plain.irls(x, y)[0][1:], rtol=1e-6)


EXTREME_VALUES = [1e5, 1e12, 3.4e38, 1e60, 1e160, 1.7e308]


@pytest.mark.parametrize("size", EXTREME_VALUES)
def test_correctly_classified_outlier_does_not_change_fit(spark, sample, size):
    x, y = sample
    df, layout = table(spark, np.vstack([x, [-size, 0, 0]]), np.append(y, 0))
    fit = fit_logistic(df.coalesce(2), layout)
    assert fit.converged and fit.passes <= 8 and fit.train_rows == 601
    assert_allclose([fit.coefficients, fit.std_errors], plain.irls(x, y)[:2], rtol=1e-6)


@pytest.mark.parametrize("size", [1e12, 1e160])
def test_misclassified_outlier_shrinks_slope_to_near_zero(spark, sample, size):
    x, y = sample
    df, layout = table(spark, np.vstack([x, [size, 0, 0]]), np.append(y, 0))
    fit = fit_logistic(df.coalesce(2), layout)
    assert fit.converged and fit.passes <= 15
    assert_allclose(
        np.delete(fit.coefficients, 1), plain.irls(x[:, 1:], y)[0], rtol=1e-6
    )
    # At the optimum, the outlier's gradient for this slope cancels that of all other rows.
    outlier_prob = math.exp(fit.coefficients[0] + fit.coefficients[1] * size)
    inlier_gradient = (y - plain.probabilities(x, fit.coefficients)) @ x[:, 0]
    assert outlier_prob * size == pytest.approx(inlier_gradient, rel=1e-5)


def compute_exact_logit(row, coefficients):
    return sum(Fraction(x) * Fraction(b) for x, b in zip([1, *row], coefficients))


def fit_unweighted_and_weighted(spark, x, y):
    """Return an unweighted and a weighted fit, keyed by negative class weight."""
    df, layout = table(spark, x, y)
    return fit_models(
        df.coalesce(2),
        layout,
        {weight: build_class_stratum_weights(weight) for weight in (1, 0.2)},
    )


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize(
    "size, n_extreme",
    [(999_999, 30), (999_999_999, 2), (1e12, 30), (3.4e38, 30), (1.7e308, 2)],
)
def test_fit_with_multivariate_outlier_converges_in_few_passes(
    spark, size, n_extreme, label
):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(1500, 30))
    y = (rng.random(1500) < plain.probabilities(x, [-2, *[0.2] * 30])).astype(int)
    outlier = np.where(np.arange(30) < n_extreme, size, x[0])
    sign = 2 * label - 1
    for weight, fit in fit_unweighted_and_weighted(
        spark, np.vstack([x, outlier]), np.append(y, label)
    ).items():
        assert fit.converged and fit.passes <= 10 and fit.train_rows == 1501
        residuals = np.where(y, 1, weight) * (
            y - plain.probabilities(x, fit.coefficients)
        )
        inlier_gradient = residuals @ np.column_stack([np.ones(1500), x])
        # The total gradient is zero: the inlier and outlier gradients are equal and opposite.
        direction = sign * np.append(1, outlier) / size
        gradient_scale = -inlier_gradient @ direction / (direction @ direction)
        assert_allclose(inlier_gradient + gradient_scale * direction, 0, atol=1e-6)
        margin = sign * compute_exact_logit(outlier, fit.coefficients)
        assert margin > 0 and (gradient_scale > 1) == (label == 0)
        if size <= 1e12:
            outlier_gradient_scale = (
                (1 if label else weight) * size / (1 + math.exp(min(margin, 700)))
            )
            assert outlier_gradient_scale == pytest.approx(
                gradient_scale, rel=1e-3, abs=1e-6
            )


@pytest.mark.parametrize("fetched_rows", [0, 4096])
def test_fit_handles_frequent_sentinel_values_in_both_classes(
    spark, sample, monkeypatch, fetched_rows
):
    monkeypatch.setattr(far_rows, "FETCHED_ROWS", fetched_rows)
    x, y = sample
    x[::3, :2] = 1e9
    fit = fit_logistic(*table(spark, x, y))
    # Reparameterise the reference model so that only one feature contains the sentinel.
    b0, b1, b2, b3 = plain.irls(
        np.column_stack([x[:, 0], x[:, 1] - x[:, 0], x[:, 2]]), y
    )[0]
    assert fit.converged and fit.passes <= 10
    assert_allclose(fit.coefficients, [b0, b1 - b2, b2, b3], rtol=1e-6)
    assert sum(fit.coefficients[1:3]) == pytest.approx(b1, rel=1e-4)


def test_more_outliers_than_features_shrink_all_slopes_to_near_zero(spark, sample):
    x, y = sample
    corners = np.array([[1, 1, 1], [1, -1, -1], [-1, 1, -1], [-1, -1, 1]])
    outliers = corners * np.array([1e20, 1e50, 1e130, 1e300])[:, None]
    for weight, fit in fit_unweighted_and_weighted(
        spark, np.vstack([x, outliers]), np.append(y, [1] * 4)
    ).items():
        assert fit.converged and fit.passes <= 10
        # The three largest outliers are fitted with zero loss; only the smallest affects the odds.
        odds = (y.sum() + 1) / (weight * (1 - y).sum())
        assert_allclose(fit.coefficients, [math.log(odds), 0, 0, 0], atol=1e-12)


def test_irls_trace_includes_outliers(spark, sample):
    x, y = sample
    x[:40, 0] = 1e9
    steps = trace_irls(*table(spark, x, y), {"m": build_class_stratum_weights(0.2)})[
        "m"
    ]
    expected = plain.irls(x, y, np.where(y, 1, 0.2), len(steps))[2]
    assert_allclose([step.deviance for step in steps], expected[1:])


def test_fit_raises_when_pass_limit_is_reached(spark, sample):
    with pytest.raises(PassLimitError, match="unfinished after 2 passes"):
        fit_models(
            *table(spark, *sample), {"m": build_class_stratum_weights()}, max_passes=2
        )


def test_separable_classes_do_not_converge(spark):
    fit = fit_logistic(*table(spark, [-2, -1, 1, 2], [0, 0, 1, 1]))
    assert not fit.converged and fit.coefficients[1] > 0
    assert build_coefficient_table(spark, {"m": fit}).first().std_error is None
    with pytest.raises(ConvergenceError):
        fit.require_converged()


@pytest.mark.parametrize("mixing", [0, 1])
def test_quasi_complete_separation_does_not_converge(spark, sample, mixing):
    x, y = sample
    flag = np.isin(np.arange(len(y)), np.flatnonzero(y == 0)[:3])
    df, layout = table(spark, np.column_stack([x, flag + mixing * x[:, 0]]), y)
    assert not fit_logistic(df.coalesce(1), layout).converged


@pytest.mark.parametrize("redundant", [[1, -2, 0], [0, 0, 0]])
def test_collinear_feature_fails_convergence_but_yields_optimal_logits(
    spark, sample, redundant
):
    x, y = sample
    x_collinear = np.column_stack([x, x @ redundant + 0.1])
    fit = fit_logistic(*table(spark, x_collinear, y))
    with pytest.raises(ConvergenceError, match="aliased: x3"):
        fit.require_converged()
    expected = plain.logits(x, plain.irls(x, y)[0])
    assert_allclose(plain.logits(x_collinear, fit.coefficients), expected, atol=1e-6)


def build_drop_aliased_inputs(spark, x, y):
    df, layout = table(spark, x, y)
    return df, dataclasses.replace(layout, drop_aliased=True)


def test_reports_aliased_terms_and_estimates_remaining_terms(spark):
    x = np.repeat([0, 1], 10)
    y = [1] + [0] * 9 + [1] * 4 + [0] * 6
    fit = fit_logistic(
        *build_drop_aliased_inputs(
            spark, np.column_stack([x * 0 + 0.1, x, 1 - x, x * 0]), y
        )
    )
    assert fit.converged and fit.aliased == ("x0", "x2", "x3")
    assert fit.aic == pytest.approx(19.961893 + 2 * 2)
    rows = build_coefficient_table(spark, {"m": fit})[
        "aliased", "estimate", "std_error"
    ].collect()
    assert [rows[i] for i in (1, 3, 4)] == [(True, None, None)] * 3
    assert rows[2] == pytest.approx(
        (False, math.log(6), math.sqrt(1 + 1 / 9 + 1 / 4 + 1 / 6))
    )


def test_distinguishes_near_collinearity_from_exact_collinearity(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_PARTIALS", 2)
    x, y = sample
    near_collinear = x[:, 0] + 2e-5 * x[:, 1]
    features = np.column_stack(
        [
            x[:, 0] / 3600,
            near_collinear,
            x[:, 0],
            (near_collinear - x[:, 0]) * 1e9,
            x[:, 2] + 1e7,
        ]
    )
    fit = fit_logistic(*build_drop_aliased_inputs(spark, features, y))
    assert fit.converged and fit.aliased == ("x2", "x3")
    assert fit.deviance == pytest.approx(plain.irls(x, y)[2][-1])


def test_aliased_features_are_detected_per_model(spark, sample):
    x, y = sample
    x[:300, 1], x[0, 2] = 5, 1e9
    df, layout = build_drop_aliased_inputs(spark, x, y)
    model_weights = {
        "half": build_class_stratum_weights(),
        "all": {**build_class_stratum_weights(), (1, 0): 1, (1, 1): 1},
    }
    fits = fit_models(
        df.selectExpr("*", "int(x1 != 5) AS part"), layout, model_weights, "part"
    )
    assert [(fit.converged, fit.aliased) for fit in fits.values()] == [
        (True, ("x1",)),
        (True, ()),
    ]


def test_warm_start_reduces_passes_and_recovers_from_bad_initial_values(spark, sample):
    df, layout = table(spark, *sample)
    cold_start_fit = fit_logistic(df, layout)
    assert fit_logistic(df, layout, start=cold_start_fit.coefficients).passes == 1
    bad_start_fit = fit_logistic(df, layout, start=[30, -40, 25, 9])
    assert bad_start_fit.converged and bad_start_fit.passes <= cold_start_fit.passes + 2
    assert_allclose(bad_start_fit.coefficients, cold_start_fit.coefficients, rtol=1e-9)


def test_partial_sums_over_collect_limit_use_shuffle_aggregation(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(likelihood, "COLLECT_BYTES", 0)
    assert_allclose(
        fit_logistic(*table(spark, *sample)).coefficients, plain.irls(*sample)[0]
    )


def test_strict_trace_raises_when_iteration_limit_is_reached(spark, sample):
    df, layout = table(spark, *sample)
    steps = trace_irls(
        df, layout, {"m": build_class_stratum_weights()}, max_iterations=2
    )["m"]
    assert [step.converged for step in steps] == [False, False]
    with pytest.raises(ConvergenceError):
        trace_irls(
            df,
            layout,
            {"m": build_class_stratum_weights()},
            max_iterations=2,
            strict=True,
        )


@pytest.mark.parametrize("x, y, w", [(math.nan, 1, 1), (1, 2, 1), (1, 1, -1)])
def test_rejects_invalid_training_rows(spark, x, y, w):
    with pytest.raises(Exception, match="training rows need"):
        fit_logistic(*table(spark, [0, 1, x], [0, 1, y], [1, 1, w]), weight="w")
