"""Result tables with atomic commits.

Each write goes to a new numbered directory and becomes visible only once its marker file exists.
Nothing is overwritten or deleted, so a job can fail at any point and concurrent reads are unaffected.
Directories older than the latest ``full`` commit, and those without a marker, are obsolete and may be
expired by the storage owner. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarelens.frames import create_local_dataframe, null_safe_join_condition
from rarelens.sources import folders

MARKER = "_COMMITTED"

# Upserts are merged on read; beyond this many, the table is compacted into a full commit.
MAX_PENDING_UPSERTS = 32

_COMMIT_NAME = re.compile(r"(\d{10})-(full|more)(?:-batch(\d+))?")


class _Commit(NamedTuple):
    path: str
    number: int
    full: bool
    batch: int | None


class StoredTable:
    """A directory of Parquet commits, read as a single table.

    With a ``key``, new rows are upserted; without one, they are appended.
    Streaming writers pass a ``batch_id`` so that replaying a batch after a restart is idempotent.
    If ``schema`` is given, reading before the first write returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def exists(self) -> bool:
        return bool(self._live_commits())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been committed."""
        candidates = (
            c
            for c in self._all_commits()
            if c.batch is not None and c.batch >= batch_id
        )
        return any(map(self._is_complete, candidates))

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        paths = [commit.path for commit in self._live_commits()]
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been stored in {self.path}")
            return create_local_dataframe(self.spark, [], self.schema)
        if not self.key or len(paths) == 1:
            return self._scan(paths)
        base_df = self._scan(paths[:1])
        updates_df = self._scan(paths[1:])
        unchanged_df = base_df.join(
            updates_df,
            null_safe_join_condition(base_df, updates_df, self.key),
            "left_anti",
        )
        return unchanged_df.unionByName(
            updates_df if len(paths) == 2 else self._newest(updates_df)
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically replace the table contents with ``df``."""
        self._commit(df, "full", batch_id)

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, or upsert it (one row per key) if the table has a key."""
        self._commit(df, "more", batch_id)
        if self.key and len(self._live_commits()) > MAX_PENDING_UPSERTS:
            self._write(self.read(), "full", batch_id)

    def _commit(self, df: DataFrame, kind: str, batch_id: int | None) -> None:
        self.schema = df.schema
        if batch_id is None or not self.has_batch(batch_id):
            self._write(df, kind, batch_id)

    def _write(self, df: DataFrame, kind: str, batch_id: int | None) -> None:
        version = 1 + max((commit.number for commit in self._all_commits()), default=0)
        path = f"{self.path}/{version:010d}-{kind}" + (
            "" if batch_id is None else f"-batch{batch_id}"
        )
        output_df = df.coalesce(1) if df.isLocal() else df
        # Sort each file by key so that selective reads can skip most Parquet pages.
        self._save(
            output_df.sortWithinPartitions(*self.key) if self.key else output_df, path
        )
        folders.create_marker(self.spark, f"{path}/{MARKER}")

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, "parquet", self.schema)

    def _newest(self, updates_df: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self.key).orderBy(F.desc("_commit"))
        return (
            updates_df.withColumn("_commit", F.col("_metadata.file_path"))
            .withColumn("_age", F.row_number().over(latest_first_window))
            .filter("_age = 1")
            .drop("_commit", "_age")
        )

    def _all_commits(self) -> list[_Commit]:
        matches = map(_COMMIT_NAME.fullmatch, folders.list_names(self.spark, self.path))
        return [
            _Commit(
                f"{self.path}/{m[0]}",
                int(m[1]),
                m[2] == "full",
                int(m[3]) if m[3] else None,
            )
            for m in matches
            if m
        ]

    def _is_complete(self, commit: _Commit) -> bool:
        return folders.exists(self.spark, f"{commit.path}/{MARKER}")

    def _live_commits(self) -> list[_Commit]:
        """Return the completed commits from the latest full commit onwards, oldest first."""
        live_commits = []
        for commit in filter(self._is_complete, reversed(self._all_commits())):
            live_commits.append(commit)
            if commit.full:
                break
        return live_commits[::-1]


class StoredCsv(StoredTable):
    """A stored table whose commits are CSV files with a header, for charting tools."""

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.csv(path, header=True)

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.csv(
            paths, self.schema, header=True, inferSchema=self.schema is None
        )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
