"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A table written here outlives any executor and cuts the lineage behind it.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rarelens.session import is_local_mode
from rarelens.sources.folders import resolve_hadoop_path

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rarelens-", ignore_cleanup_errors=True)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return "file://" + _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{_get_shared_folder(spark)}/rarelens-{purpose}-{uuid.uuid4().hex}"
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it is computed only once."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise ``df`` and collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        df.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return materialised_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created inside this context.

    DataFrames built in the context may depend on them, so write results out before it exits.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for scratch_path in tracked_paths:
            file_system, path = resolve_hadoop_path(spark, scratch_path)
            file_system.delete(path, True)
