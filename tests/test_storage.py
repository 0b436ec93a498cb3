from pathlib import Path
from unittest import mock

import pytest

from rarelens import InvalidModelError
from rarelens.frames import create_local_dataframe
from rarelens.session import run_concurrently
from rarelens.sources import saved_models, scratch, stored
from rarelens.sources.stored import StoredTable


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, value string")


def test_readers_see_only_committed_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, (1, "old")))
    old_snapshot_df = table.read()
    pairs(spark, (1, "torn")).write.parquet(str(tmp_path / "0000000002-full"))
    assert StoredTable(spark, str(tmp_path)).read().collect() == [(1, "old")]
    table.replace(pairs(spark, (2, "new")))
    assert table.read().collect() == [(2, "new")]
    assert old_snapshot_df.collect() == [(1, "old")]


def test_upserts_keep_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PENDING_UPSERTS", 3)
    table = StoredTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_id, keys in enumerate([(1, None), (2, None), (2, 3), (1,), (None, 4)]):
        changes = {key: f"batch {batch_id}" for key in keys}
        table.add(pairs(spark, *changes.items()), batch_id)
        expected |= changes
        assert sorted(table.read().collect(), key=str) == sorted(
            pairs(spark, *expected.items()).collect(), key=str
        )
    assert len(list(tmp_path.glob("*-full-*"))) == 1


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.add(pairs(spark, (batch_id, "row")), batch_id)
    table.replace(table.read())
    table.add(pairs(spark, (1, "row")), 1)
    assert sorted(table.read().collect()) == [(0, "row"), (1, "row")]


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = scratch.materialise(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        scratch.materialise(spark.range(3))
        run_concurrently(spark, lambda: scratch.materialise(spark.range(3)))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths and unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "table")


def test_load_model_uses_feature_order_and_rejects_invalid_models(spark):
    rows = [("m", "b", 3.0), ("m", "(Intercept)", 1.0), ("m", "a", 2.0)]
    terms_df = create_local_dataframe(spark, rows, saved_models.TERMS_SCHEMA)
    assert saved_models.load_model(terms_df, ["a", "b"], "m") == [1, 2, 3]
    for features, name, reason in [
        ("ab", "M", "not found"),
        ("a", "m", "unknown terms"),
    ]:
        with pytest.raises(InvalidModelError, match=reason):
            saved_models.load_model(terms_df, list(features), name)
    conflicting_df = terms_df.union(terms_df.withColumn("estimate", -terms_df.estimate))
    with pytest.raises(InvalidModelError, match="repeated terms"):
        saved_models.load_model(conflicting_df, ["a", "b"], "m")


def test_models_exceeding_scan_limit_are_processed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(saved_models, "MODELS_PER_SCAN", 2)
    rows = [(name, term, 1.0) for name in "vwxyz" for term in ("(Intercept)", "a")]
    results = saved_models.run_on_valid_models(
        create_local_dataframe(spark, rows, saved_models.TERMS_SCHEMA),
        ["a"],
        lambda models: pairs(spark, *((len(models), name) for name in models)),
    ).collect()
    assert sorted(name for _, name in results) == list("vwxyz")
    assert max(batch_size for batch_size, _ in results) == 2
