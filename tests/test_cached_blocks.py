"""Test that model fitting caches partitions of bounded size, regardless of input split size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelens import Layout, frames
from rarelens.operators import logistic
from rarelens.operators.labelled import Labelled
from rarelens.plans.diagnostics import trace_convergence
from rarelens.plans.explanation import compute_categorical_dependence
from rarelens.plans.strategies import fit_strategy

BLOCK_ROWS = 200


@pytest.fixture
def data(spark):
    n_rows = 2 * BLOCK_ROWS * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id", "sin(id) x", "int(id % 7 = 0) y"
    )
    return Labelled.of(df, Layout(["x"], "y"))


@pytest.fixture
def block_sizes(monkeypatch):
    sizes = []

    def record_sizes_and_cache(df):
        sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return frames.cached(df)

    monkeypatch.setattr(frames, "ROW_GROUP_ROWS", 0)
    monkeypatch.setattr(frames, "MAX_TASK_ROWS", BLOCK_ROWS)
    monkeypatch.setattr(logistic, "cached", record_sizes_and_cache)
    return sizes


def test_large_split_is_repartitioned_without_changing_fit(data, block_sizes):
    fit = fit_strategy(data)
    assert sum(block_sizes) == data.n_rows and max(block_sizes) < 1.5 * BLOCK_ROWS
    reference_fit = logistic.fit_logistic(data.rows, data.layout)
    np.testing.assert_allclose(fit.coefficients, reference_fit.coefficients, atol=1e-10)


def test_categorical_dependence_and_convergence_trace_use_bounded_partitions(
    data, block_sizes
):
    assert compute_categorical_dependence(data, "third", F.col("id") % 3).count() == 3
    assert trace_convergence(data, ["base"]).filter("converged").count() == 1
    assert sum(block_sizes) == 2 * data.n_rows and max(block_sizes) < 1.5 * BLOCK_ROWS
