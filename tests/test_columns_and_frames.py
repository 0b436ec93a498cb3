import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelens import Layout, frames
from rarelens.frames import create_local_dataframe
from rarelens.functions import columns, draws
from rarelens.operators.scoring import score, score_models


def apply(spark, function, values, dtype="double"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(function("x")).collect()]


def test_probability_saturates_instead_of_overflowing(spark):
    logits = [-math.inf, -746.0, 0.0, 37.0, 710.0, math.inf, None]
    assert apply(spark, columns.probability, logits) == [0, 0, 0.5, 1, 1, 1, None]


def test_finite_and_missing_predicates(spark):
    values = [1.7e308, -0.0, None, math.nan, -math.inf]
    assert apply(spark, columns.is_finite, values) == [True, True, False, False, False]
    assert (
        apply(spark, lambda x: columns.all_finite([x, x]), values)
        == [True] * 2 + [False] * 3
    )
    assert apply(spark, columns.is_missing, values) == [False, False, True, True, False]


def test_labels_other_than_0_and_1_become_null(spark):
    texts = ["0", "1", "1.0", "0.5", "2", "yes", None]
    assert apply(spark, columns.binary_label, texts, "string") == [0, 1, 1] + [None] * 4


def test_caption_rounds_half_even_to_four_decimals(spark):
    values = [0.75, 1 / 32, 3 / 32, 1e-9, 1.0, None]
    captions = apply(
        spark, lambda x: columns.metric_caption(F.lit("m"), "ap", x), values
    )
    formatted_values = ["0.7500", "0.0312", "0.0938", "0.0000", "1.0000"]
    assert captions == [f"m: ap = {text}" for text in formatted_values] + [None]


def test_non_finite_feature_scores_null_even_with_zero_coefficient(spark):
    df = create_local_dataframe(
        spark, [(1.0, 2.0), (1.0, math.inf), (1e308, 1.0)], "a double, `b c` double"
    )
    scored = score(df, ["a", "b c"], [-4, 4, 0]).collect()
    assert [(row.logit, row.prob) for row in scored] == [
        (0, 0.5),
        (None, None),
        (math.inf, 1),
    ]


def test_multi_model_scoring_matches_single_model_scoring(spark):
    rng = np.random.default_rng(0)
    df = create_local_dataframe(
        spark, rng.normal(size=(50, 2)).tolist(), "a double, b double"
    )
    models = (rng.normal(size=(3, 3)) * [1, 1e-9, 1e3]).tolist()
    multi_model_rows = score_models(df, ["a", "b"], models, []).collect()
    for index, model in enumerate(models):
        expected_logits = [row.logit for row in score(df, ["a", "b"], model).collect()]
        assert [
            row.logit for row in multi_model_rows if row.model == index
        ] == expected_logits


def test_draws_are_uniform_and_independent(spark):
    streams = [(1, "a"), (2, "a"), (1, "b")]
    random_cols = (
        draws.uniform(*stream, "id").alias(str(i)) for i, stream in enumerate(streams)
    )
    values = spark.range(40_000).select(*random_cols).toArrow().to_pandas().to_numpy()
    assert 0 < values.min() and values.max() < 1
    assert (
        np.abs(np.sort(values, axis=0) - np.linspace(0, 1, len(values))[:, None]).max()
        < 0.01
    )
    assert np.abs(np.corrcoef(values.T) - np.eye(3)).max() < 0.02


@pytest.mark.parametrize("features", [(), ("x", "X"), ("id",), ("a.b",), ("Weight",)])
def test_layout_rejects_ambiguous_columns(features):
    with pytest.raises(ValueError):
        Layout(features)


def test_lowercase_columns_rejects_name_collisions(spark):
    assert frames.lowercase_columns(spark.sql("SELECT 1 Time, 2 V1")).columns == [
        "time",
        "v1",
    ]
    with pytest.raises(ValueError, match="v1"):
        frames.lowercase_columns(spark.sql("SELECT 1 v1, 2 V1"))


def test_union_with_source_matches_columns_by_name(spark):
    dfs_by_source = {"x": spark.sql("SELECT 1 a, 2 b"), "y": spark.sql("SELECT 3 b")}
    assert frames.union_with_source(dfs_by_source, "tag").collect() == [
        ("x", 1, 2),
        ("y", None, 3),
    ]


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_join_lookup_broadcasts_only_small_tables(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
    df = spark.range(30).selectExpr("nullif(id % 3, 0) AS key")
    joined_df = frames.join_lookup(df, df.groupBy("key").count(), ["key"])
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert [row["count"] for row in joined_df.collect()] == [10] * 30
