"""Check that queries handle empty and single-class tables without failing."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.types import StructType

from rarelens import PassLimitError
from rarelens.operators import logistic
from rarelens.plans import strategies
from rarelens.queries import catalogue
from tests import awkward_tables
from tests import brute_force as plain

QUERIES = catalogue()

# With saved models and what-if requests but no payments, only these queries return rows.
EMPTY_INPUT_ROW_COUNTS = {
    "table_profile_job": 31,
    "feature_quantiles": 30,
    "feature_drift_job": 31,
    "saved_model_leaderboard": 3,
    "ranking_metrics_approx": 3,
    "what_if_batch": 21,
}

QUERIES_REQUIRING_BOTH_CLASSES = [
    "class_weights",
    "random_oversample",
    "random_undersample",
    "smote_resample",
    "balance_audit",
    "weighted_models_job",
    "fit_convergence_trace",
    "smote_size_sweep",
    "sparse_model_path_job",
    "undersample_stability",
]


def count_query_rows(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(QUERIES[name].schema).simpleString()
    )
    return len(result_df.collect())


@pytest.fixture(scope="module")
def tables():
    return awkward_tables.make_tables()


@pytest.fixture(scope="module")
def no_payments(spark, tables, tmp_path_factory, start_queries):
    input_tables = {name: tables[name] for name in ("model_terms", "what_if_requests")}
    data_dir = awkward_tables.write(
        input_tables, tmp_path_factory.mktemp("no_payments")
    )
    return start_queries(spark, data_dir, QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_row_counts_without_payments(no_payments, name):
    assert no_payments[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("label", [0, 1])
def test_rebalancing_queries_return_no_rows_for_single_class(
    spark, tables, tmp_path, label
):
    history = [row for row in tables["card_txns"] if row["class"] == label]
    data_dir = awkward_tables.write({"card_txns": history}, tmp_path)
    assert {
        count_query_rows(spark, name, data_dir)
        for name in QUERIES_REQUIRING_BOTH_CLASSES
    } == {0}


def test_separable_undersample_reports_non_convergence_but_is_scored(
    spark, tiny_tables
):
    [row] = QUERIES["undersampled_model_job"](spark, tiny_tables).collect()
    assert not row.converged
    assert 0 <= row.auc <= 1 and 0 <= row.mean_prob <= 1


def test_fitting_queries_converge_with_extreme_outlier(spark, tables, tmp_path):
    x, y = plain.split_features_and_labels(
        plain.history(awkward_tables.write(tables, tmp_path))
    )
    expected = plain.irls(x, y)[0]
    # Add a negative row with an extreme value in the non-fraud direction of the strongest feature.
    strongest_index = np.abs(expected[1:] * x.std(axis=0)).argmax()
    outlier = dict.fromkeys(plain.FEATURES, 0.0) | {"txn_id": 10**12, "class": 0}
    outlier[plain.FEATURES[strongest_index]] = -1e160 * np.sign(
        expected[strongest_index + 1]
    )
    data_dir = awkward_tables.write(
        {"card_txns": [*tables["card_txns"], outlier]}, tmp_path
    )

    estimates = dict(
        QUERIES["base_coefficients"](spark, data_dir)["term", "estimate"].collect()
    )
    np.testing.assert_allclose(
        [estimates[term] for term in plain.TERMS], expected, rtol=1e-7
    )
    [base] = QUERIES["base_model_job"](spark, data_dir).collect()
    assert base.n_rows == len(y) + 1
    assert base.average_precision == pytest.approx(
        plain.auc_and_average_precision(plain.logits(x, expected), y)[1]
    )
    assert count_query_rows(spark, "weighted_models_job", data_dir) == 2


@pytest.mark.parametrize("label", [0, 1])
def test_all_strategies_converge_with_sentinel_row(spark, tables, tmp_path, label):
    sentinel = dict.fromkeys(plain.FEATURES, 3.4e38) | {
        "txn_id": 10**12,
        "class": label,
    }
    data_dir = awkward_tables.write(
        {"card_txns": [*tables["card_txns"], sentinel]}, tmp_path
    )
    fits = QUERIES["convergence_check"](spark, data_dir).collect()
    assert len(fits) == 6 and all(fit.converged and fit.passes <= 10 for fit in fits)
    # The sentinel row must still be classified correctly when scored in double precision.
    [base] = (
        QUERIES["fit_statistics"](spark, data_dir).filter("strategy = 'base'").collect()
    )
    assert -5 < base.resid_min < base.resid_max < 5


def test_query_propagates_pass_limit_error(spark, awkward, monkeypatch):
    monkeypatch.setattr(
        strategies, "fit_models", partial(logistic.fit_models, max_passes=1)
    )
    with pytest.raises(PassLimitError):
        QUERIES["base_coefficients"](spark, awkward)


@pytest.mark.parametrize("name", ["feature_grid", "partial_dependence_all"])
def test_grids_remain_finite_with_extreme_outlier(spark, tables, tmp_path, name):
    outlier = dict.fromkeys(plain.FEATURES, 0.0) | {"txn_id": 10**12, "v5": 1e160}
    data_dir = awkward_tables.write(
        tables | {"card_txns": [*tables["card_txns"], outlier]}, tmp_path
    )
    actual = QUERIES[name](spark, data_dir).toArrow()
    assert 1e158 < np.abs(actual["var_value"]).max() < 1e159
    plain.assert_same_rows(actual, plain.run_sql(data_dir, plain.REFERENCE_SQL[name]))
