import math

import numpy as np
import pytest

from rarelens import Layout
from rarelens.frames import create_local_dataframe
from rarelens.operators import curves, thresholds
from tests import brute_force as plain

pytestmark = pytest.mark.usefixtures("many_slices")

LAYOUT = Layout(("x",))


def scored(spark, scores, labels):
    rows = [
        (i, score, int(label)) for i, (score, label) in enumerate(zip(scores, labels))
    ]
    return create_local_dataframe(spark, rows, "id bigint, prob double, class int")


def test_ties_are_broken_by_id_and_not_merged(spark):
    df = scored(spark, [0.9, 0.8, 0.8, 0.4, 0.3, 0.1], [1, 0, 1, 0, 1, 0])
    curve = curves.curves(df, LAYOUT)
    assert [row.tp for row in curve.orderBy("rank").collect()] == [1, 1, 2, 2, 3, 3]
    assert sorted(
        row["rank"] for row in curves.downsample_curves(curve, 4).collect()
    ) == [1, 4, 6]
    assert curves.ranking_metrics(df, LAYOUT).first() == pytest.approx(
        (6, 3, 3, 2 / 3, 34 / 45)
    )


@pytest.mark.parametrize("kind", ["int", "string"])
def test_extreme_scores_rank_within_group_and_missing_scores_rank_last(spark, kind):
    scores = [
        math.inf,
        1e300,
        5000.0,
        1e-20,
        1e-30,
        -5000.0,
        -math.inf,
        None,
        math.nan,
        None,
    ]
    group_expr = f"explode(cast(array(NULL, -2147483648, 0, 1, 2147483647) AS array<{kind}>)) AS g"
    df = scored(spark, scores[:7][::-1] + scores[7:], [0, 1] * 5).selectExpr(
        "*", group_expr
    )
    points = curves.curves(df, LAYOUT, by=["g"]).orderBy("g", "rank").collect()
    assert [row.id for row in points] == [6, 5, 4, 3, 2, 1, 0, 7, 8, 9] * 5
    assert [row["rank"] for row in points] == list(range(1, 11)) * 5


def test_tie_order_bounds_match_brute_force_for_large_tie_groups(spark):
    rng = np.random.default_rng(7)
    scores = rng.integers(4, size=20_000) / 4
    labels = np.sort(rng.random(20_000) < 0.2)
    bounds = thresholds.compute_tie_order_bounds(
        scored(spark, scores.tolist(), labels), "class"
    ).first()
    assert bounds.n_tied == 20_000
    worst = plain.auc_and_average_precision(scores, labels)
    best = plain.auc_and_average_precision(scores[::-1], labels[::-1])
    assert (bounds.auc_worst, bounds.ap_worst) == pytest.approx(worst, rel=1e-12)
    assert (bounds.auc_best, bounds.ap_best) == pytest.approx(best, rel=1e-12)


@pytest.mark.parametrize("spread", [1.0, 1e-3, 1e-9])
def test_approximate_metrics_refine_bins_until_within_tolerance(spark, spread):
    rng = np.random.default_rng(8)
    labels = rng.random(5000) < 0.05
    scores = (rng.normal(size=5000) + 2 * labels) * spread
    df = scored(spark, scores.tolist(), labels)
    metrics = thresholds.approximate_metrics(df, "class", "prob").first()
    assert metrics.max_error <= 0.002
    expected = pytest.approx(
        plain.auc_and_average_precision(scores, labels), abs=metrics.max_error + 1e-12
    )
    assert (metrics.auc, metrics.average_precision) == expected


def test_constant_score_gives_chance_level_metrics(spark):
    df = scored(spark, [0.3] * 5000, np.arange(5000) < 100)
    metrics = thresholds.approximate_metrics(df, "class", "prob").first()
    assert (metrics.auc, metrics.average_precision) == pytest.approx(
        (0.5, 0.02), rel=0.02
    )


def test_unreachable_recall_target_gives_null_threshold(spark):
    df = scored(spark, [0.9, 0.5, 0.5, None], [1, 1, 0, 1])
    assert sorted(
        thresholds.find_recall_thresholds(df, "class", [30, 60, 90]).collect()
    ) == [
        (30, 0.9, 1, 1.0, 1 / 3),
        (60, 0.5, 3, 2 / 3, 2 / 3),
        (90, None, None, None, None),
    ]
