import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rarelens import PAYMENTS, ConvergenceError, Layout, UnusableInput, frames
from rarelens.frames import create_local_dataframe
from rarelens.operators import drift
from rarelens.operators.labelled import Labelled
from rarelens.operators.lasso import fit_lasso_path
from rarelens.operators.logistic import build_class_stratum_weights
from rarelens.plans import screening
from rarelens.queries.common import read_labelled_payments
from rarelens.queries.screening import feature_collinearity
from rarelens.sources.saved_models import load_models
from rarelens.sources.stored import StoredTable
from tests import brute_force as plain


def table(spark, x, y):
    layout = Layout([f"x{i}" for i in range(np.shape(x)[1])])
    rows = np.column_stack([np.arange(len(y)), x, y]).astype(float).tolist()
    return (
        create_local_dataframe(
            spark, rows, ", ".join(f"{c} double" for c in layout.columns)
        ),
        layout,
    )


def assert_optimal(x, y, fit):
    w = plain.class_weights(y, "weight_down")
    sd = x.std(axis=0, ddof=1)
    residuals = w * (plain.probabilities(x, fit.coefficients) - y) / w.sum()
    slopes = np.array(fit.coefficients[1:])
    gradient = residuals @ x / np.where(sd, sd, np.inf)
    assert abs(residuals.sum()) < 1e-9 and np.abs(gradient).max() < fit.penalty + 1e-7
    assert_allclose(
        gradient[slopes != 0], -fit.penalty * np.sign(slopes[slopes != 0]), atol=1e-7
    )
    loss = (
        plain.row_deviances(y, plain.logits(x, fit.coefficients), w).sum() / 2 / w.sum()
    )
    assert fit.objective == pytest.approx(loss + fit.penalty * np.abs(slopes) @ sd)
    assert fit.n_selected == np.count_nonzero(slopes) and not slopes[sd == 0].any()


def test_lasso_matches_closed_form_for_two_by_two_table(spark):
    # With x = +/-1 and 3 in 4 labels matching its sign, the loss initially falls by 1/4 per unit of slope.
    # At a fraction s of that penalty, the fitted probability shrinks from 3/4 towards 1/2 by fraction s.
    df, layout = table(spark, [[-1]] * 4 + [[1]] * 4, [0, 0, 0, 1, 1, 1, 1, 0])
    null_fit, half_penalty_fit = fit_lasso_path(
        df, layout, build_class_stratum_weights(), [1, 0.5]
    )
    assert null_fit.n_selected == 0 and half_penalty_fit.penalty == pytest.approx(
        1 / 8 / math.sqrt(8 / 7)
    )
    assert half_penalty_fit.coefficients == pytest.approx((0, math.log(5 / 3)))


@pytest.mark.parametrize("tables", ["tiny_tables", "awkward"])
def test_lasso_path_is_optimal_evaluated_and_saved(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    fits = sorted(
        screening.evaluate_lasso_path(
            read_labelled_payments(spark, data_dir), tmp_path
        ).collect()
    )
    x, y = plain.split_features_and_labels(plain.history(data_dir))
    standardised_mean_diffs = (x[y == 1].mean(axis=0) - x[y == 0].mean(axis=0)) / x.std(
        axis=0, ddof=1
    )
    assert [fit.step for fit in fits] == list(range(1, 11))
    saved_models = load_models(
        StoredTable(spark, f"{tmp_path}/models").read(), PAYMENTS.features
    )
    for fit in fits:
        assert fit.penalty == pytest.approx(
            np.abs(standardised_mean_diffs).max() / 4 / 2**fit.step
        )
        assert_optimal(x, y, fit)
        expected_metrics = plain.auc_and_average_precision(
            plain.logits(x, fit.coefficients), y
        )
        assert (fit.auc, fit.average_precision) == pytest.approx(expected_metrics)
        assert saved_models[f"step_{fit.step}"] == fit.coefficients


def test_lasso_path_handles_separable_constant_collinear_and_extreme_features(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    a, b, c = rng.normal(size=(3, 200))
    c[0] = 1e100
    x = np.column_stack([a, np.full(200, 7.0), a * 3, b + 1e4, c])
    y = (a + b > 1).astype(int)
    for fit in screening.evaluate_lasso_path(
        Labelled.of(*table(spark, x, y)), tmp_path
    ).collect():
        assert_optimal(x, y, fit)
    uninformative_input = table(spark, [[1, 5], [1, 5], [3, 5], [3, 5]], [0, 1] * 2)
    with pytest.raises(UnusableInput):
        fit_lasso_path(*uninformative_input, build_class_stratum_weights(), [1])


def test_summaries_count_only_estimated_terms_and_require_convergence(spark, tmp_path):
    x = [[0, 0]] * 10 + [[1, 2]] * 10
    with pytest.raises(ConvergenceError):
        screening.summarise_without_aliases(
            *table(spark, x, [0] * 10 + [1] * 10), tmp_path
        )
    assert not any(tmp_path.iterdir())
    y = [1] + [0] * 9 + [1] * 4 + [0] * 6
    results = screening.summarise_without_aliases(
        *table(spark, x, y), tmp_path
    ).collect()
    assert {(row.term, row.aliased, row.df_residual) for row in results} == {
        ("(Intercept)", False, 18),
        ("x0", False, 18),
        ("x1", True, 18),
    }
    # Class weighting changes only the intercept of a saturated model.
    assert [row.estimate for row in results if row.term == "x0"] == pytest.approx(
        [math.log(6)] * 2
    )
    assert StoredTable(spark, f"{tmp_path}/summary").read().count() == 2


def test_collinearity_reports_formula_for_aliased_features_and_vif_for_others(spark):
    a = np.array([1, 1, -1, -1])
    b = np.array([1, -1, 1, -1])
    x = np.column_stack([a * 0 + 978, a / 3600, a + b, a, 5 + b, a * 0])
    results = screening.check_collinearity(
        Labelled.of(*table(spark, x, [0, 1, 0, 1]))
    ).collect()
    assert [row.formula and pytest.approx(row.formula) for row in results] == [
        {"(Intercept)": 978},
        None,
        None,
        {"x1": 3600},
        {"(Intercept)": 5, "x1": -3600, "x2": 1},
        {},
    ]
    # The two non-aliased features explain half of each other's variance.
    assert [row.vif for row in results if not row.aliased] == pytest.approx([2, 2])


def test_vif_matches_diagonal_of_inverse_correlation_matrix(spark, small_tables):
    x, _ = plain.split_features_and_labels(plain.history(small_tables))
    vif_by_feature = dict(
        feature_collinearity(spark, small_tables)["var_name", "vif"].collect()
    )
    assert_allclose(
        [vif_by_feature[x] for x in plain.FEATURES],
        np.diag(np.linalg.inv(np.corrcoef(x.T))),
    )


def compute_column_drift(spark, baseline, current):
    names = [f"c{i}" for i in range(len(baseline))]
    schema = ", ".join(f"{name} double" for name in names)
    dfs = (
        create_local_dataframe(spark, zip(*columns), schema)
        for columns in (baseline, current)
    )
    return [row[1:] for row in drift.column_drift(*dfs, names).collect()]


def test_drift_matches_hand_computed_values(spark):
    baseline = [[1, 2, 3, 4, None], [0.0] * 5, [1, 2, 3, 4, 5]]
    current = [[4, 9, math.nan], [-0.0] * 3, [math.inf, None, None]]
    # Bin edges are 1, 1, 2, 2, 2, 3, 3, 4, 4: three bins go from 25% to 0, one doubles, one goes from 0 to 50%.
    emptied_bin_psi = (0.25 - 1e-4) * math.log(2500)
    new_bin_psi = (0.5 - 1e-4) * math.log(5000)
    assert compute_column_drift(spark, baseline, current) == [
        pytest.approx(
            (4, 2, 1, 1, 0.75, 3 * emptied_bin_psi + 0.25 * math.log(2) + new_bin_psi)
        ),
        (5, 3, 0, 0, 0, 0),
        (5, 0, 0, 3, None, None),
    ]


@pytest.mark.parametrize("direct, broadcast", [(2, 0), (2048, 1000)])
def test_drift_matches_sort_based_reference_at_any_refinement_depth(
    spark, monkeypatch, direct, broadcast
):
    monkeypatch.setattr(drift, "DIRECT_VALUES", direct)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast)

    def build_columns(z):
        return [
            z,
            1.7e9 + z / 1e4,
            z.round(),
            z * 1e300,
            np.where(z < 0, 0, z),
            z * 1e-320,
        ]

    rng = np.random.default_rng(9)
    baseline = build_columns(rng.normal(size=1003))
    current = build_columns(rng.normal(0.05, 1, 400))
    for a, b, actual in zip(
        np.sort(baseline),
        np.sort(current),
        compute_column_drift(spark, baseline, current),
        strict=True,
    ):
        pooled, bin_edges = (
            np.append(a, b),
            a[[math.ceil(k * len(a) / 10) - 1 for k in range(1, 10)]],
        )
        cdf_diffs = a.searchsorted(pooled, "right") / len(a) - b.searchsorted(
            pooled, "right"
        ) / len(b)
        counts = (
            np.bincount(bin_edges.searchsorted(values), minlength=10)
            for values in (a, b)
        )
        freq_a, freq_b = (np.maximum(count / count.sum(), 1e-4) for count in counts)
        assert actual[4:] == pytest.approx(
            (np.abs(cdf_diffs).max(), (freq_b - freq_a) @ np.log(freq_b / freq_a))
        )
