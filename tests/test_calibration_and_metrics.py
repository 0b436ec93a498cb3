import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rarelens import Layout
from rarelens.frames import create_local_dataframe
from rarelens.operators import curves, score_gaps
from tests import brute_force as plain

SCORES_SCHEMA = "scorer string, prob double, class int"


def test_shards_stay_balanced_with_separated_classes_or_tied_scores(spark, monkeypatch):
    monkeypatch.setattr(score_gaps, "SHARD_POSITIVES", 100)
    monkeypatch.setattr(score_gaps, "SHARD_NEGATIVES", 1000)
    df = spark.range(6000).selectExpr(
        "explode(array(0, 1)) AS model", "id", "id < 500 AS is_positive", "0.5D AS prob"
    )
    keyed_df = df.selectExpr(
        "model", "double(model * id) AS key", "id", "is_positive", "prob"
    )
    shards = score_gaps.count_in_shards(keyed_df).collect()
    assert sum(shard.n_positives + shard.n_negatives for shard in shards) == 12_000
    assert all(shard.n_positives < 200 and shard.n_negatives < 2000 for shard in shards)


@pytest.mark.parametrize("limit, shard", [(0, 30), (0, 10**6), (1000, 30)])
def test_broadcast_and_sharded_metrics_match_brute_force(
    spark, monkeypatch, limit, shard
):
    monkeypatch.setattr(score_gaps, "SHARD_POSITIVES", shard)
    monkeypatch.setattr(curves, "BROADCAST_POSITIVES", limit)
    rng = np.random.default_rng(2)
    probs = rng.choice([0.0, 0.3, 1.0, -1], 400)
    y = rng.integers(2, size=400)
    rows = [
        (0, 2**60 + i, int(y[i]), None if p < 0 else p) for i, p in enumerate(probs)
    ]
    rows += [(1, 1, 0, 0.5), (2, 1, 1, None)]
    scored_df = create_local_dataframe(
        spark, rows, "model int, id bigint, class int, prob double"
    )
    both_classes, no_positive, no_negative = sorted(
        curves.model_metrics(scored_df, Layout(["x"])).collect()
    )
    counts = (0, 400, y.sum(), 400 - y.sum())
    assert both_classes == pytest.approx(
        (*counts, *plain.auc_and_average_precision(probs, y), probs[probs >= 0].mean())
    )
    assert no_positive == (1, 1, 0, 1, None, None, 0.5)
    assert no_negative == (2, 1, 1, 0, None, 1, None)


def test_partitioning_into_few_shards_uses_bounded_memory():
    ids = np.arange(10_000)
    columns = {"model": ids % 20, "key": ids / 7, "id": ids, "is_positive": ids < 99}
    batch = pa.record_batch(columns | {"prob": ids / 1e4})
    tracemalloc.start()
    try:
        n_rows = sum(
            sum(b["n_probs"].to_pylist())
            for b in score_gaps._partition_into_shards([batch] * 300, {})
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_rows == 3_000_000 and peak_bytes < 16 * 2**20
