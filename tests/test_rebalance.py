import collections

import pytest
from pyspark.sql import functions as F

from rarelens import ClassBalanceError, Layout, frames
from rarelens.operators import rebalance
from rarelens.operators.labelled import Labelled

LAYOUT = Layout(("x", "y value"), label="fraud", id="key")


def table(spark, positives, negatives):
    """Create a DataFrame of points on the line ``y = 2x``, with positive rows first."""
    return spark.range(positives + negatives).selectExpr(
        "id AS key",
        "double(id) AS x",
        "2D * id AS `y value`",
        f"int(id < {positives}) AS fraud",
    )


def labelled(spark, positives, negatives):
    return Labelled.of(table(spark, positives, negatives), LAYOUT)


def collect_row_multiset(df):
    return collections.Counter(df.collect())


def test_weights_balance_the_classes(spark):
    weighted_df = rebalance.with_class_weights(labelled(spark, 1, 3))
    assert collect_row_multiset(
        weighted_df.select("fraud", "weight_down", "weight_up")
    ) == {
        (1, 1, 3): 1,
        (0, 1 / 3, 1): 3,
    }


@pytest.mark.parametrize(
    "resample", [rebalance.oversample, rebalance.undersample, rebalance.smote]
)
def test_resampling_depends_only_on_seed(spark, settings, monkeypatch, resample):
    df = table(spark, 20, 300)
    baseline = collect_row_multiset(resample(Labelled.of(df, LAYOUT), seed=1))
    assert collect_row_multiset(resample(Labelled.of(df, LAYOUT), seed=2)) != baseline

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    settings("spark.sql.shuffle.partitions", "5")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffled_df = df.repartition(3).sortWithinPartitions(F.desc("key"))
    assert (
        collect_row_multiset(resample(Labelled.of(shuffled_df, LAYOUT), seed=1))
        == baseline
    )


def test_undersampling_is_independent_of_waitlist_size(spark, monkeypatch):
    dataset = labelled(spark, 400, 5000)
    baseline = collect_row_multiset(rebalance.draw_negatives(dataset, repeats=3))
    assert collections.Counter(row.repeat_no for row in baseline) == {
        1: 400,
        2: 400,
        3: 400,
    }
    monkeypatch.setattr(rebalance, "WAITING_LIST_DEVIATIONS", 0.05)
    assert (
        collect_row_multiset(rebalance.draw_negatives(dataset, repeats=3)) == baseline
    )


def test_negatives_are_sampled_uniformly(spark):
    counts_df = (
        rebalance.draw_negatives(labelled(spark, 5, 10), repeats=200)
        .groupBy("key")
        .count()
    )
    counts = [count for _, count in counts_df.collect()]
    assert len(counts) == 10 and all(70 <= count <= 130 for count in counts)


def test_resampling_leaves_balanced_classes_unchanged(spark):
    dataset = labelled(spark, 8, 8)
    assert collect_row_multiset(rebalance.undersample(dataset)) == collect_row_multiset(
        dataset.rows
    )
    assert collect_row_multiset(
        rebalance.smote(dataset).select(dataset.rows.columns)
    ) == collect_row_multiset(dataset.rows)


def test_synthetic_rows_interpolate_between_positives(spark):
    rows = rebalance.synthesise(labelled(spark, 6, 20)).collect()
    assert len(rows) == 12
    assert all(
        0 < row.x < 5 and row["y value"] == 2 * row.x and row.fraud == 1 for row in rows
    )


def test_synthesis_avoids_partition_skew_with_few_positives(spark):
    synthetic_df = rebalance.synthesise(labelled(spark, 6, 1), per_positive=30_001)
    partition_sizes = synthetic_df.groupBy(F.spark_partition_id()).count().collect()
    assert synthetic_df.select("key", "draw_id").distinct().count() == 6 * 30_001
    assert max(
        size for _, size in partition_sizes
    ) <= 2 * 6 * 30_001 / frames.get_partition_count(spark, 6 * 30_001)


@pytest.mark.parametrize(
    "resample, positives, negatives",
    [
        (rebalance.oversample, 0, 5),
        (rebalance.undersample, 6, 5),
        (rebalance.smote, 5, 50),
        (rebalance.smote, 7, 6),
    ],
)
def test_invalid_class_counts_raise_class_balance_error(
    spark, resample, positives, negatives
):
    with pytest.raises(ClassBalanceError):
        resample(labelled(spark, positives, negatives))
