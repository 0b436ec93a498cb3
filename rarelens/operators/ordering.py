"""Distributed row numbers and running totals over a global sort order.

A window partitioned by group processes each group in a single task. Here the table is instead
range-partitioned on the group *and* the sort keys, so even a skewed group, or a long run of tied
scores with different ids, is split into slices (range partitions). Each slice is aggregated
locally, and a table with one row per slice and group supplies the offsets from preceding slices.

``order`` must be a total order within a group (end it with a unique id), so that a retried task
reproduces its slice exactly. Every query resamples the range bounds, so slices are materialised
before they are read twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rarelens.frames import join_lookup, get_repartition_args
from rarelens.sources.scratch import materialise

SLICE = "_slice"
POSITION = "_position"

SortKeys = Sequence[Column | str]

# Materialises a DataFrame so that repeated reads return the same rows.
RowFilter = Callable[[DataFrame], DataFrame]


class GroupedOrder(list):
    """Sort keys that already keep each group contiguous, so ``by`` need not be prepended."""


def sort_into_slices(
    df: DataFrame, order: SortKeys, by: Sequence[str] = (), n_rows: int = 0
) -> DataFrame:
    """Range-partition and sort by ``(by, order)``, adding ``SLICE`` and ``POSITION``.

    ``SLICE`` increases with the sort order, and ``POSITION`` is consecutive within a slice.
    If ``n_rows`` is known, a larger table gets more slices instead of larger ones.
    """
    keys = order if isinstance(order, GroupedOrder) else [*by, *order]
    return (
        df.repartitionByRange(*get_repartition_args(df.sparkSession, n_rows, keys))
        .sortWithinPartitions(*keys)
        .withColumns(
            {SLICE: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}
        )
    )


def sum_over_preceding_slices(value: Column | str, by: Sequence[str]) -> Column:
    """Sum ``value`` over the group's preceding slices, in a table of per-slice totals."""
    window = (
        Window.partitionBy(*by)
        .orderBy(SLICE)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def sum_over_all_slices(value: Column | str, by: Sequence[str]) -> Column:
    """Sum ``value`` over all of the group's slices, in a table of per-slice totals."""
    return F.sum(value).over(Window.partitionBy(*by))


def with_carry_rows(
    sliced_df: DataFrame, carry_df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Prepend one row from ``carry_df``, with a null ``POSITION``, to each slice and group.

    That row seeds running aggregates over the returned window, avoiding a join.
    """
    window = Window.partitionBy(SLICE, *by).orderBy(F.asc_nulls_first(POSITION))
    combined_df = sliced_df.unionByName(carry_df, allowMissingColumns=True)
    return combined_df, window.rowsBetween(Window.unboundedPreceding, 0)


def with_row_numbers(
    df: DataFrame,
    order: SortKeys,
    by: Sequence[str] = (),
    within: str | None = None,
    keep: RowFilter | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Number the rows of each ``by`` group from 1, shuffling the rows only once.

    Adds ``row_number`` and the group size ``group_rows``. If ``within`` names a low-cardinality
    column, such as the label, also adds ``within_number`` and ``within_rows``: the row number and
    count among the group's rows with the same value. The sorted rows are materialised in the shared
    scratch directory, unless ``keep`` provides another way to persist them until the result has
    been consumed. ``n_rows`` bounds the slice size as in ``sort_into_slices``.
    """
    sliced_df = sort_into_slices(df, order, by, n_rows)
    keys = [*by]
    agg_exprs = [F.count("*").alias("_rows"), F.min(POSITION).alias("_first")]
    slice_start = F.min("_first").over(
        Window.partitionBy(*by).orderBy(SLICE).rangeBetween(0, 0)
    )
    offsets = [
        (sum_over_preceding_slices("_rows", by) + 1 - slice_start).alias("row_number"),
        sum_over_all_slices("_rows", by).alias("group_rows"),
    ]
    number_cols = {"row_number": F.col("row_number") + F.col(POSITION)}

    if within is not None:
        keys.append(within)
        sliced_df = sliced_df.sortWithinPartitions(within, POSITION)
        sliced_df = sliced_df.withColumn("_inner", F.monotonically_increasing_id())
        agg_exprs.append(F.min("_inner").alias("_first_inner"))
        offsets += [
            (
                sum_over_preceding_slices("_rows", keys) + 1 - F.col("_first_inner")
            ).alias("within_number"),
            sum_over_all_slices("_rows", keys).alias("within_rows"),
        ]
        number_cols["within_number"] = F.col("within_number") + F.col("_inner")

    sliced_df = (keep or materialise)(sliced_df)
    offsets_df = (
        sliced_df.groupBy(SLICE, *keys).agg(*agg_exprs).select(SLICE, *keys, *offsets)
    )
    numbered_df = join_lookup(sliced_df, offsets_df, [SLICE, *keys]).withColumns(
        number_cols
    )
    return numbered_df.drop(SLICE, POSITION, "_inner")


def with_running_totals(
    df: DataFrame, order: SortKeys, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's cumulative sum ``running_<column>`` and overall sum ``total_<column>``.

    The cumulative sum includes the current row. Nulls count as 0.
    """
    sliced_df = materialise(sort_into_slices(df, order, by))
    carry_df = (
        sliced_df.groupBy(SLICE, *by)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns))
        .select(
            SLICE,
            *by,
            *(
                sum_over_preceding_slices(name, by).alias(f"running_{name}")
                for name in columns
            ),
            *(sum_over_all_slices(name, by).alias(f"total_{name}") for name in columns),
        )
    )
    combined_df, window = with_carry_rows(sliced_df, carry_df, by)
    sum_cols = {}
    for name in columns:
        sum_cols[f"running_{name}"] = F.sum(F.coalesce(name, f"running_{name}")).over(
            window
        )
        sum_cols[f"total_{name}"] = F.first(f"total_{name}").over(window)
    return (
        combined_df.withColumns(sum_cols)
        .filter(F.col(POSITION).isNotNull())
        .drop(SLICE, POSITION)
    )
