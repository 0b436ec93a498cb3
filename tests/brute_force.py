"""Single-machine reference implementations, and helpers to compare results against them."""

import math
import sys

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from rarelens import INTERCEPT, PAYMENTS
from rarelens.queries import catalogue
from rarelens.sources.tables import SCHEMAS

FEATURES = list(PAYMENTS.features)
TERMS = [INTERCEPT, *FEATURES]

# The reference SQL statement for each query that defines one.
REFERENCE_SQL = {
    name: statement
    for name, query in catalogue().items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table, rtol=1e-9):
    """Assert that column names, types, nulls and values match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if actual_column.type == pa.float64():
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=rtol, atol=1e-11, err_msg=name
            )
        else:
            assert actual_column.to_pylist() == expected_column.to_pylist(), name


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def complete(df):
    return df[np.isfinite(df[FEATURES]).all(axis=1)]


def usable(df):
    return complete(df[df["class"].isin([0, 1])]).astype({"class": int})


def history(folder):
    """Return the usable payments, sorted by id."""
    return (
        usable(table(folder, "card_txns")).sort_values("txn_id").reset_index(drop=True)
    )


def split_features_and_labels(df):
    return df[FEATURES].to_numpy(), df["class"].to_numpy()


def verdicts(folder):
    reports_df = table(folder, "label_reports").sort_values(
        ["reported_at", "report_id"]
    )
    return (
        reports_df[reports_df["class"].isin([0, 1])].groupby("txn_id")["class"].last()
    )


def load_saved_model(folder, name):
    terms_df = table(folder, "model_terms")
    return (
        terms_df[terms_df.model_name == name]
        .set_index("term")
        .estimate[TERMS]
        .to_numpy()
    )


def logits(x, coefficients):
    return coefficients[0] + (x * np.asarray(coefficients[1:])).sum(axis=1)


def probabilities(x, coefficients):
    with np.errstate(all="ignore"):
        odds = np.exp(logits(x, coefficients))
        return np.where(np.isinf(odds), 1.0, odds / (1 + odds))


def class_weights(y, strategy):
    n_pos, n_neg = y.sum(), (1 - y).sum()
    neg_weight, pos_weight = {
        "base": (1, 1),
        "weight_down": (n_pos / n_neg, 1),
        "weight_up": (1, n_neg / n_pos),
    }[strategy]
    return np.where(y == 1, pos_weight, neg_weight).astype(float)


def row_deviances(y, eta, w):
    return 2 * w * np.logaddexp(0, np.where(y == 1, -eta, eta))


def irls(x, y, w=None, iterations=30):
    """Run textbook IRLS; return coefficients, standard errors and deviances from iteration 0."""
    w = np.ones(len(y)) if w is None else w
    design = np.column_stack([np.ones(len(y)), x])
    scale = np.abs(design).max(axis=0)
    design = design / scale
    mu = (w * y + 0.5) / (w + 1)
    eta = np.log(mu / (1 - mu))
    deviances = [row_deviances(y, eta, w).sum()]
    for _ in range(iterations):
        variance = np.maximum(mu * (1 - mu), 1e-300)
        sqrt_weights = np.sqrt(w * variance)
        beta = np.linalg.lstsq(
            design * sqrt_weights[:, None], (eta + (y - mu) / variance) * sqrt_weights
        )[0]
        eta = design @ beta
        mu = 1 / (1 + np.exp(-eta))
        deviances.append(row_deviances(y, eta, w).sum())
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T * (w * mu * (1 - mu)) @ design))
    )
    return beta / scale, std_errors / scale, deviances


def two_sided_p(z):
    return np.array([math.erfc(abs(value) / math.sqrt(2)) for value in z])


def auc_and_average_precision(scores, y):
    """Return AUC and average precision, breaking ties by input order."""
    ranked_labels = np.asarray(y)[np.argsort(-np.asarray(scores), kind="stable")]
    tp = np.cumsum(ranked_labels)
    precision = tp / np.arange(1, len(tp) + 1)
    return (tp[ranked_labels == 0] / tp[-1]).mean(), precision[
        ranked_labels == 1
    ].mean()


def neighbours(ids, points, k=5):
    """Return ``(id, neighbour_rank, neighbour_id, distance)`` from a brute-force k-NN search."""
    rows = []
    for query_id, point in zip(ids, points):
        distances = np.sqrt(np.cumsum((points - point) ** 2, axis=1)[:, -1])
        nearest_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], distances[i])
            for rank, i in enumerate(nearest_indices, 1)
        ]
    return pd.DataFrame(
        rows, columns=["id", "neighbour_rank", "neighbour_id", "distance"]
    )


def what_if_probabilities(x, coefficients, column_index, value):
    x_modified = x.copy()
    x_modified[:, column_index] = value
    return probabilities(x_modified, coefficients)


def summarise_response(probs):
    return (probs.mean(), *np.quantile(probs, [0.025, 0.975]))


def default_grid(values, n_points):
    half_width = 1.96 * values.std(ddof=1)
    return np.linspace(values.mean() - half_width, values.mean() + half_width, n_points)


def isotonic(probs, y):
    """Calibrate scores with the max-min formula for isotonic regression; NaN means missing."""
    is_valid = ~np.isnan(probs + y)
    levels, level_indices = np.unique(probs[is_valid], return_inverse=True)
    if not len(levels):
        return np.full(len(probs), np.nan)
    counts = np.bincount(level_indices)
    positive_counts = np.bincount(level_indices, y[is_valid])
    fitted = np.zeros(len(levels))
    for start in range(len(levels)):
        rates = positive_counts[start:].cumsum() / counts[start:].cumsum()
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    step_indices = np.maximum(np.searchsorted(levels, probs, side="right") - 1, 0)
    return np.where(np.isnan(probs), np.nan, fitted[step_indices])
