"""Regression tests for the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rarelens import PAYMENTS
from rarelens.operators import neighbours, ordering, profile, scoring
from rarelens.operators.labelled import filter_usable_rows
from rarelens.queries import catalogue
from rarelens.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every subsequent Parquet write, including intermediate ones."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.fixture
def history(spark, tiny_tables):
    return read_table(spark, tiny_tables, "card_txns")


def find_shuffle_exchanges(plan):
    return re.findall(r"\bExchange (\w+)", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(history, plan_of):
    assert "ReadSchema: struct<class:int>" in plan_of(
        profile.class_balance(history, "class")
    )
    assert "PushedFilters: [In(class, [0,1])]" in plan_of(
        filter_usable_rows(history, PAYMENTS)
    )


def test_multi_model_scoring_uses_single_scan_in_jvm(history, plan_of):
    plan = plan_of(
        scoring.score_models(history, PAYMENTS.features, [[0.5] * 31] * 20, ["txn_id"])
    )
    assert plan.count("FileScan") == 1 and not re.search(
        "Exchange|Join|Python|Arrow", plan
    )


def test_profile_shuffles_only_partial_aggregates(history, plan_of):
    plan = plan_of(
        profile.compute_column_moments(history, PAYMENTS.features, ["class"])
    )
    assert plan.count("FileScan") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_", plan)


def test_row_numbering_uses_single_range_shuffle(history, plan_of, monkeypatch):
    materialised_dfs = []
    original_materialise = ordering.materialise
    monkeypatch.setattr(
        ordering,
        "materialise",
        lambda df: materialised_dfs.append(df) or original_materialise(df),
    )
    numbered_df = ordering.with_row_numbers(
        history, ["amount", "txn_id"], ["merchant_id"], "class"
    )
    assert [
        find_shuffle_exchanges(plan_of(df)) for df in (*materialised_dfs, numbered_df)
    ] == [["rangepartitioning"], []]


def test_duplicate_vectors_are_limited_before_shuffle(spark, plan_of):
    points_df = spark.range(9).selectExpr(
        "0 AS group", "id", "array(double(id % 2)) AS vector"
    )
    plan = plan_of(neighbours._limit_duplicate_vectors(points_df, 5))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "class_weights",
        "smote_resample",
        "random_oversample",
        "what_if_batch",
        "roc_auc",
    ],
)
def test_queries_avoid_cross_joins_and_row_wise_python_udfs(
    spark, tiny_tables, plan_of, written_plans, name
):
    for plan in [plan_of(catalogue()[name](spark, tiny_tables)), *written_plans]:
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan
        )


def test_leaderboard_avoids_global_sort_of_scores(spark, tiny_tables, written_plans):
    assert catalogue()["saved_model_leaderboard"](spark, tiny_tables).count() == 6
    assert not any(
        "rangepartitioning" in find_shuffle_exchanges(plan) for plan in written_plans
    )


def test_comparison_writes_sorted_scores_once(spark, tiny_tables, written_plans):
    catalogue()["base_model_job"](spark, tiny_tables)
    assert (
        sum(
            "rangepartitioning" in find_shuffle_exchanges(plan)
            for plan in written_plans
        )
        == 1
    )
    assert (
        sum(
            "prob#" in plan and "recall_step" not in plan for plan in written_plans[:-1]
        )
        == 0
    )
