"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarelens.frames import deduplicate_by_key
from rarelens.session import SMALL_ARROW_BATCH_CONF, SKEW_JOIN_CONF, apply_conf_defaults
from rarelens.sources.scratch import materialise, materialise_with_metrics

# A function that runs inside a task, consuming Arrow batches and yielding lists of output columns.
Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[list]]

# Maximum number of 64-bit words in a key bitmap, which bounds its broadcast size.
SIEVE_WORDS = 2**20

_SHARDS_PER_TASK = 6
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def sha256(text: Column) -> Column:
    """Return the 32-byte digest of ``text``, for use as a join or grouping key."""
    return F.unhex(F.sha2(text, 256))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name += "_"
    return name


def shard_count(spark: SparkSession, n_items: int, per_shard: int) -> int:
    """Return a shard count that caps shards near ``per_shard`` items and balances partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(_SHARDS_PER_TASK * n_partitions, math.ceil(n_items / per_shard))


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in this context as soon as it succeeds.

    Otherwise they stay on the executors' disks until the next full garbage collection, and a
    multi-step job needs disk space for all of its shuffles at once.
    """
    previous = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous)


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, clean up its shuffle files and read it back."""
    apply_conf_defaults(df.sparkSession, SKEW_JOIN_CONF)
    with dropping_shuffle_files(df.sparkSession):
        return materialise(df)


def store_and_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Materialise ``df`` like ``store`` and sum ``value`` in the same pass."""
    apply_conf_defaults(df.sparkSession, SKEW_JOIN_CONF)
    with dropping_shuffle_files(df.sparkSession):
        materialised, metrics = materialise_with_metrics(
            df, total=F.sum(value.cast("long"))
        )
    return materialised, metrics["total"] or 0


def join_metadata(
    docs: DataFrame, metadata: DataFrame, how: str = "left", **keys: Column
) -> DataFrame:
    """Join ``metadata``, which has one row per join key, to ``docs``.

    ``keys`` maps each key column of ``metadata`` to an expression on ``docs``. The join is
    null-safe. Non-key columns of ``metadata`` overwrite columns of the same name. Adaptive query
    execution splits partitions with skewed keys.
    """
    apply_conf_defaults(docs.sparkSession, SKEW_JOIN_CONF)
    left_keys = {
        unique_column_name(docs, f"_own_{name}"): value for name, value in keys.items()
    }
    right_keys = {name: unique_column_name(docs, f"_fact_{name}") for name in keys}
    left = docs.withColumns(left_keys).drop(*(set(metadata.columns) - set(keys)))
    on = [
        F.col(a).eqNullSafe(F.col(b))
        for a, b in zip(left_keys, right_keys.values(), strict=True)
    ]
    return left.join(metadata.withColumnsRenamed(right_keys), on, how).drop(
        *left_keys, *right_keys.values()
    )


def semi_join_and_deduplicate(
    docs: DataFrame, key: Column, keys: DataFrame
) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and keep rows that match the ``key`` column of ``keys``."""
    packed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return deduplicate_by_key(packed, "key").join(keys, "key", "semi").select("row.*")


def split_by_key_bitmap(
    docs: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose hash ``key`` may be in ``keys`` and definite non-matches.

    The keys are broadcast as a bounded-size bitmap to avoid shuffling ``docs``. Beyond tens of
    millions of keys the bitmap saturates, and the first result contains more false positives.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 6), F.lit(SIEVE_WORDS))

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    word_col, bits_col = (unique_column_name(docs, name) for name in ("_word", "_bits"))
    bitmap = keys.groupBy(word_index(keys[0]).alias(word_col)).agg(
        F.bit_or(bit_mask(keys[0])).alias(bits_col)
    )
    joined = docs.join(
        F.broadcast(store(bitmap)), word_index(key) == F.col(word_col), "left"
    )
    is_set = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask(key)) != 0
    return joined.where(is_set).drop(word_col, bits_col), joined.where(~is_set).drop(
        word_col, bits_col
    )


def as_batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or Python lists to a record batch with ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    apply_conf_defaults(df.sparkSession, SMALL_ARROW_BATCH_CONF)
    return to_arrow_schema(StructType.fromDDL(schema))


def _wrap_kernel(kernel: Kernel, arrow_schema: pa.Schema) -> Callable:
    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            as_batch(columns, arrow_schema)
            for columns in kernel(batches)
            if len(columns[0])
        )

    return run_kernel


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Run ``kernel`` on each partition."""
    return df.mapInArrow(_wrap_kernel(kernel, _arrow_schema(df, schema)), schema)


def map_groups(
    df: DataFrame, keys: list[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Run ``kernel`` on each group, passing the group as an iterator of batches."""
    return df.groupBy(*keys).applyInArrow(
        _wrap_kernel(kernel, _arrow_schema(df, schema)), schema
    )


def map_shards(
    df: DataFrame, key: str, n_shards: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Run ``map_groups`` on numbered, equal-sized shards distributed evenly across tasks."""
    n_tasks = math.ceil(n_shards / _SHARDS_PER_TASK)
    partitioned = df.withColumn(key, F.col(key).cast("int")).repartitionById(
        n_tasks, key
    )
    return map_groups(partitioned, [key], kernel, schema)


def with_computed_columns(
    docs: DataFrame, kernel: Kernel, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``kernel`` from each row's ``inputs``.

    Only the inputs are serialised to Python; the other columns stay in the JVM.
    """
    arrow_schema = _arrow_schema(docs, schema)

    def run(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in kernel(map(pa.RecordBatch.from_struct_array, struct_arrays)):
            yield as_batch(columns, arrow_schema).to_struct_array()

    # Mark the UDF non-deterministic so a downstream filter on its result does not re-evaluate it.
    kernel_udf = F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()
    result_col = unique_column_name(docs, "_result")
    input_struct = F.struct(*(value.alias(name) for name, value in inputs.items()))
    computed = docs.withColumn(result_col, kernel_udf(input_struct)).drop(
        *arrow_schema.names
    )
    return computed.select("*", f"{result_col}.*").drop(result_col)
