import numpy as np
import pytest

from rarelens import Layout
from rarelens.frames import create_local_dataframe
from rarelens.operators import bootstrap
from rarelens.queries import evaluation
from tests import brute_force as plain

SCHEMA = "scorer string, id bigint, class int, prob double"


def collect_intervals(scored_df, **options):
    intervals_df = bootstrap.average_precision_intervals(
        scored_df, Layout(["x"]), ["scorer"], **options
    )
    return {row.scorer: row[1:] for row in intervals_df.collect()}


def test_intervals_match_hand_computed_values(spark):
    rankings = {"middle": [0, 1, 0], "perfect": [1, 1, 0], "last": [0, 0, 1]}
    rankings |= {"alone": [1], "none": [0]}
    rows = [
        (name, i, y, None)
        for name, labels in rankings.items()
        for i, y in enumerate(labels)
    ]
    assert collect_intervals(create_local_dataframe(spark, rows, SCHEMA)) == {
        # A quarter of the resamples contain the first negative twice, and a quarter omit it.
        "middle": pytest.approx((1, 2, 1 / 2, 1 / 3, 1)),
        "perfect": (2, 1, 1, 1, 1),
        "last": pytest.approx((1, 2, 1 / 3, 1 / 3, 1 / 3)),
        "alone": (1, 0, 1, 1, 1),
    }


@pytest.mark.parametrize("stretch", [7, 1000])
def test_interval_bounds_match_row_level_bootstrap(spark, monkeypatch, stretch):
    monkeypatch.setattr(bootstrap, "STRETCH_POSITIVES", stretch)
    rng = np.random.default_rng(1)
    y = (rng.random(400) < 0.6 * np.exp(-np.arange(400) / 100)).astype(int)
    scored_df = create_local_dataframe(
        spark, [("a", i, int(label), 0.5) for i, label in enumerate(y)], SCHEMA
    )
    class_indices = np.flatnonzero(y), np.flatnonzero(1 - y)
    resamples = (
        np.concatenate([rng.choice(c, len(c)) for c in class_indices])
        for _ in range(8000)
    )
    ap_values = np.array(
        [
            plain.auc_and_average_precision(-indices, y[indices])[1]
            for indices in resamples
        ]
    )

    intervals = collect_intervals(scored_df)
    *_, lower, upper = intervals["a"]
    assert (
        0.015 < (ap_values < lower).mean() < 0.04
        and 0.015 < (ap_values > upper).mean() < 0.04
    )
    assert (
        collect_intervals(scored_df.repartition(5))
        == intervals
        != collect_intervals(scored_df, seed=1)
    )


def test_recursive_splits_produce_multinomial_counts():
    cumulative_counts = [
        bootstrap.count_draws_below(end, 11, 20_000, 5) for end in range(12)
    ]
    counts = np.diff(cumulative_counts, axis=0)
    assert counts.min() == 0 and (counts.sum(axis=0) == 11).all()
    np.testing.assert_allclose(np.cov(counts), np.eye(11) - 1 / 11, atol=0.04)


def test_query_intervals_contain_exact_average_precision(spark, awkward):
    expected = plain.run_sql(awkward, evaluation.AVERAGE_PRECISION_SQL).to_pylist()
    rows = evaluation.average_precision_bootstrap(spark, awkward).collect()
    actual_by_scorer = {row.scorer: row for row in rows}
    assert set(actual_by_scorer) == {
        row["scorer"] for row in expected if row["n_positives"]
    }
    for row in filter(lambda row: row["n_positives"], expected):
        actual = actual_by_scorer[row["scorer"]]
        assert actual.n_positives + actual.n_negatives == row["n_rows"]
        assert actual.average_precision == pytest.approx(
            row["average_precision"], rel=1e-12
        )
        assert 0 <= actual.lower <= actual.average_precision <= actual.upper <= 1
