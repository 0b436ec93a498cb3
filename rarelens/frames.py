"""DataFrame helpers for local data, size-aware lookup joins, unions, partitioning and caching."""

from __future__ import annotations

import functools
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from statistics import median_low
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Size limits for broadcasting a lookup table.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 2**20

# Rows per task, assuming a few dozen doubles per row. Fewer rows do not justify the task overhead;
# more would exceed a 128 MB partition.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 500_000

# Maximum rows per row group in common Parquet writers.
ROW_GROUP_ROWS = 2**20

# Cache limits for a job: per core, and as a fraction of Spark-managed memory. The remaining
# memory is left for sorts, joins and broadcasts.
CACHE_BYTES_PER_CORE = 2 * 2**30
CACHE_SHARE = 0.5

# Maximum number of partial aggregates merged in one task or on the driver.
MAX_PARTIALS = 256


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def iter_row_batches(df: DataFrame, size: int) -> Iterator[list[Row]]:
    """Yield rows of a parameter table (e.g. models) on the driver in batches of up to ``size``."""
    rows = df.toLocalIterator()
    while batch := list(itertools.islice(rows, size)):
        yield batch


def tree_aggregate_batches(
    df: DataFrame,
    aggregate: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
    n_tasks: int,
) -> T:
    """Aggregate each Arrow batch of a non-empty DataFrame and tree-reduce the partial results.

    Intended for non-additive summaries of a few arrays that Spark's aggregates cannot express.
    """

    def merge_partials(values: Iterator[T]) -> Iterator[pa.RecordBatch]:
        for first in values:
            yield pa.record_batch(
                {"value": [pickle.dumps(functools.reduce(merge, values, first))]}
            )

    def unpickle(batches: Iterable[pa.RecordBatch]) -> Iterator[T]:
        return (
            pickle.loads(value)
            for batch in batches
            for value in batch["value"].to_pylist()
        )

    schema = "value binary"
    partials = df.mapInArrow(
        lambda batches: merge_partials(map(aggregate, filter(len, batches))), schema
    )
    while n_tasks > MAX_PARTIALS:
        n_tasks = math.ceil(n_tasks / MAX_PARTIALS)
        partials = partials.repartition(n_tasks).mapInArrow(
            lambda b: merge_partials(unpickle(b)), schema
        )
    return functools.reduce(merge, unpickle(partials.toArrow().to_batches()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source name in ``source_col``."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if that creates duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"column names clash once lower-cased: {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key; twice as fast as ``dropDuplicates`` on wide rows.

    Spark also applies the window group limit before the shuffle, so hot keys cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_copy", row_number).where("_copy = 1").drop("_copy")


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a join condition on ``keys`` that treats nulls as equal."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Measure ``lookup`` and hint a broadcast join if it is small, otherwise a sort-merge join."""
    head = lookup.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS or head.nbytes > BROADCAST_BYTES:
        return lookup.hint("merge")
    return F.broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))


def fits_in_broadcast(n_rows: int, width: int) -> bool:
    """Return whether ``n_rows`` rows of ``width`` numbers are within the broadcast limits."""
    return n_rows <= BROADCAST_ROWS and 8 * n_rows * width <= BROADCAST_BYTES


def broadcast_if_fits(lookup: DataFrame, n_rows: int, width: int) -> DataFrame:
    """Like ``broadcast_if_small``, for a known size of ``n_rows`` rows of ``width`` numbers."""
    return (
        F.broadcast(lookup)
        if fits_in_broadcast(n_rows, width)
        else lookup.hint("merge")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``rows``, whose keys may be skewed, to a lookup table with few rows per key.

    A small lookup is broadcast, so ``rows`` is not shuffled. A large one uses a sort-merge join,
    relying on adaptive query execution to split skewed partitions.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    hinted_lookup = broadcast_if_small(lookup.withColumnsRenamed(key_aliases))
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(hinted_lookup, condition, how).drop(*key_aliases.values())


def get_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the target number of partitions for ``n_rows`` feature rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_TASK_ROWS)
    )
    return max(2, parallelism, math.ceil(n_rows / MAX_TASK_ROWS))


def get_repartition_args(
    spark: SparkSession, n_rows: int, keys: Sequence[Column | str]
) -> list:
    """Return arguments for repartitioning ``n_rows`` by ``keys`` into partitions of bounded size.

    The partition count is omitted for small tables so that Spark can coalesce the partitions.
    """
    return (
        [get_partition_count(spark, n_rows), *keys]
        if n_rows > MAX_TASK_ROWS
        else [*keys]
    )


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition a small table across cores, by ``keys`` if given, before expensive per-row work.

    A small table often fits in one Parquet row group and would be processed on a single core.
    Larger tables are already read in parallel and are not shuffled.
    """
    if n_rows > ROW_GROUP_ROWS:
        return df
    return df.repartition(get_partition_count(df.sparkSession, n_rows), *keys)


def repartition_for_cache(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition a large table to at most about ``MAX_TASK_ROWS`` per partition before caching.

    A cached file split is several times its compressed size and is held and read by a single task.
    The partition count is a multiple of the core count. The shuffle is skipped if one partition per
    core is enough.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(n_rows / (n_cores * MAX_TASK_ROWS))
    return (
        df.repartition(partitions_per_core * n_cores, *keys)
        if partitions_per_core > 1
        else df
    )


def get_managed_memory_bytes(spark: SparkSession) -> int:
    """Return the total storage and execution memory across executors, in bytes."""
    status = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    sizes = []
    while status.hasNext():
        sizes.append(status.next()._1())
    # On a cluster, one entry is the driver, which caches nothing.
    return median_low(sizes) * max(1, len(sizes) - 1)


def fits_in_cache(spark: SparkSession, n_rows: int, width: int) -> bool:
    """Return whether ``n_rows`` rows of ``width`` numbers are within the executor cache limits."""
    core_limit_bytes = CACHE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return 8 * n_rows * width <= min(
        core_limit_bytes, CACHE_SHARE * get_managed_memory_bytes(spark)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def rescanned(df: DataFrame, n_rows: int) -> Iterator[DataFrame]:
    """Prepare ``df`` for multiple passes: repartition and cache it if small, else rescan it."""
    if n_rows <= ROW_GROUP_ROWS:
        with cached(spread(df, n_rows)) as cached_df:
            yield cached_df
    else:
        yield df
