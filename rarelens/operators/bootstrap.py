"""Bootstrap confidence intervals for average precision, without resampling or re-ranking rows.

A resample draws P of the positives and N of the negatives, with replacement. Duplicates rank next
to their original, so the metric depends only on how often each positive is drawn and how many draws
fall on the negatives ranked ahead of it. The ranked positives are split into chunks, and each task
simulates all resamples for its chunks. Every task traverses the same seeded tree of binomial
splits, so tasks agree on the number of draws before a chunk without coordinating.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.draws import DEFAULT_SEED
from rarelens.layout import Layout
from rarelens.operators.curves import positive_ranks
from rarelens.session import SMALL_ARROW_BATCH_CONF, apply_conf_defaults

STRETCH_POSITIVES = 2**14


def average_precision_intervals(
    scored_df: DataFrame,
    layout: Layout,
    by: Sequence[str],
    score: str = "prob",
    confidence_level: float = 0.95,
    n_resamples: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute average precision and its bootstrap interval for each group that has a positive.

    Returns the class counts, ``average_precision``, ``lower`` and ``upper``. The bounds enclose the
    central ``confidence_level`` of the bootstrap distribution. Draws depend only on ``seed``, the
    group and its ranking, never on row order or partitioning.
    """
    if not 0 < confidence_level < 1 or n_resamples < 1:
        raise ValueError("level must lie between 0 and 1, and there must be a resample")
    spark = scored_df.sparkSession
    apply_conf_defaults(spark, SMALL_ARROW_BATCH_CONF)
    group_cols = [*by, "n_positives", "n_negatives"]
    chunks_df = (
        positive_ranks(scored_df, layout, score, by)
        .withColumn("first", F.expr(f"tp - 1 - (tp - 1) % {STRETCH_POSITIVES}"))
        # The data is small but CPU-intensive, so set the partition count to prevent AQE coalescing.
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *by, "first")
        .groupBy(*group_cols, "first")
        .agg(F.sort_array(F.collect_list("fp")).alias("fp"))
    )

    @F.arrow_udf("array<double>")
    def precision_sums_udf(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [_precision_sums(n_resamples, **chunk) for chunk in chunks.to_pylist()]
        )

    group_seed = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *by), 1
    ).alias("key")
    sums = precision_sums_udf(
        F.struct(group_seed, "n_positives", "n_negatives", "first", "fp")
    )
    is_original = F.col("pos") == 0
    value = F.col("value")
    bounds = F.percentile(
        F.when(~is_original, value),
        [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
    )
    return (
        chunks_df.select(*group_cols, F.posexplode_outer(sums))
        .groupBy(*group_cols, "pos")
        .agg((F.sum("col") / F.col("n_positives")).alias("value"))
        .groupBy(*group_cols)
        .agg(
            F.max(F.when(is_original, value)).alias("average_precision"),
            bounds.alias("ends"),
        )
        .selectExpr("*", "ends[0] AS lower", "ends[1] AS upper")
        .drop("ends")
    )


def _precision_sums(
    n_resamples: int,
    key: int,
    n_positives: int,
    n_negatives: int,
    first: int,
    fp: list[int],
) -> np.ndarray:
    """Return a chunk's sum of precisions for the original ranking, then for each resample.

    ``first`` is the number of positives before the chunk, and ``fp`` holds the number of negatives
    ranked ahead of each positive in it.
    """
    chunk_size = len(fp)
    gaps = np.diff(fp, prepend=fp[0])
    gap_probs = gaps / max(1, gaps.sum())
    pos_draws = [
        count_draws_below(end, n_positives, n_resamples, key, 1)
        for end in (first, first + chunk_size)
    ]
    neg_draws = [
        count_draws_below(end, n_negatives, n_resamples, key, 0)
        for end in (fp[0], fp[-1])
    ]

    def sum_precisions(tp_offset: int, fp_counts: np.ndarray) -> float:
        tp = np.arange(tp_offset + 1, tp_offset + len(fp_counts) + 1)
        return (tp / (tp + fp_counts)).sum()

    sums = [sum_precisions(first, np.array(fp))]
    rng = np.random.default_rng([key, 2, first])
    for tp_start, tp_end, fp_start, fp_end in zip(*pos_draws, *neg_draws):
        draw_counts = np.bincount(
            rng.integers(chunk_size, size=tp_end - tp_start), minlength=chunk_size
        )
        resampled_fp = fp_start + rng.multinomial(fp_end - fp_start, gap_probs).cumsum()
        sums.append(sum_precisions(tp_start, resampled_fp.repeat(draw_counts)))
    # Rounding to this resolution makes all partial sums exact, so summation order has no effect.
    resolution = np.spacing(float(n_positives))
    return np.rint(np.array(sums) / resolution) * resolution


def count_draws_below(end: int, size: int, n_resamples: int, *seed: int) -> np.ndarray:
    """Count the draws that fall on the first ``end`` items in each resample of ``size`` items.

    The draws in a range are split between its halves by a binomial seeded with the range bounds,
    so calls with the same ``seed`` and different values of ``end`` describe the same resamples.
    """
    low, high = 0, size
    n_below = np.zeros(n_resamples, np.int64)
    n_in_range = np.full(n_resamples, size)
    while low < end < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([*seed, low, high])
        n_left = rng.binomial(n_in_range, (middle - low) / (high - low))
        if end < middle:
            high, n_in_range = middle, n_left
        else:
            low = middle
            n_below = n_below + n_left
            n_in_range = n_in_range - n_left
    return n_below if end == low else n_below + n_in_range
