"""Evaluation by score level: thresholds, the effect of ties, binned metrics and calibration.

These operate on the positive and negative counts at each score, so ties are aggregated map-side
before any sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.frames import join_lookup
from rarelens.functions.columns import share
from rarelens.operators.ordering import with_running_totals
from rarelens.sources.scratch import materialise

# Histogram bins per unit of log(1 + |score|).
RESOLUTION = 2048

_SUMMED_TERMS = 32


def _count_classes_by_level(
    scored: DataFrame,
    levels: Sequence[str],
    label: str,
    by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    keys = [F.nanvl(level, F.lit(None)).alias(level) for level in levels]
    return scored.groupBy(*by, *keys).agg(
        F.count_if(F.col(label) == 1).alias("p"),
        F.count_if(F.col(label) == 0).alias("n"),
        *extra_aggs,
    )


def _cumulative_class_counts(
    scored: DataFrame,
    levels: Sequence[str],
    label: str,
    by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Count positives ``p`` and negatives ``n`` per group and level, with running sums and totals.

    Running sums start from the highest level.
    """
    counts = _count_classes_by_level(scored, levels, label, by, *extra_aggs)
    return with_running_totals(
        counts, list(map(F.desc_nulls_last, levels)), ["p", "n"], by
    )


def _cumulative_bin_counts(
    binned: DataFrame, label: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the equivalent of ``_cumulative_class_counts`` for the ``_bin`` column.

    The number of bins is bounded, so a plain window is sufficient.
    """
    window = Window.partitionBy(*by).orderBy(F.desc_nulls_last("_bin"))
    frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
    sums = {
        f"{prefix}_{count}": F.sum(count).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for prefix, end in frame_ends.items()
        for count in ("p", "n")
    }
    return _count_classes_by_level(
        binned, ["_bin"], label, by, *extra_aggs
    ).withColumns(sums)


def _precision_sum(fp: Column) -> Column:
    """Sum ``tp / (tp + fp)`` over a level's positives, assuming ``fp`` negatives precede them.

    The first terms are summed directly. The tail is a difference of harmonic numbers, whose
    asymptotic series is by then accurate to rounding error, so large ties add no extra cost.
    """
    p, last_tp = F.col("p"), F.col("running_p")
    n_head = F.least(p, F.lit(_SUMMED_TERMS))
    head_tps = F.sequence(last_tp - p + 1, last_tp - p + n_head)
    head_sum = F.aggregate(head_tps, F.lit(0.0), lambda acc, tp: acc + tp / (tp + fp))

    n_tail = p - n_head
    high = last_tp + fp + 0.5
    low = high - n_tail
    harmonic = F.log1p(n_tail / low)
    for power, factor in ((2, 1 / 24), (4, -7 / 960), (6, 31 / 8064)):
        harmonic += factor * (F.pow(high, -power) - F.pow(low, -power))
    return F.when(p > 0, head_sum + n_tail - fp * harmonic).otherwise(0.0)


def _compute_area_contributions(counts: DataFrame) -> DataFrame:
    """Add each level's contribution to AUC and average precision.

    The best case ranks the level's positives first; the worst case ranks them last.
    """
    contributions = {}
    for case, fp in (
        ("worst", F.col("running_n")),
        ("best", F.col("running_n") - F.col("n")),
    ):
        contributions[f"ap_{case}"] = share(_precision_sum(fp), "total_p")
        contributions[f"auc_{case}"] = share("p", "total_p") * share(
            F.col("total_n") - fp, "total_n"
        )
    return counts.withColumns(contributions)


def compute_tie_order_bounds(
    scored: DataFrame, label: str, score: str = "prob", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_tied`` and the bounds on average precision and AUC over all tie orderings."""
    size = F.col("p") + F.col("n")
    areas = [
        F.sum(name).alias(name)
        for name in ("ap_worst", "ap_best", "auc_worst", "auc_best")
    ]
    return (
        _compute_area_contributions(
            _cumulative_class_counts(scored, [score], label, by)
        )
        .groupBy(*by)
        .agg(F.sum(F.when(size > 1, size).otherwise(0)).alias("n_tied"), *areas)
    )


def approximate_metrics(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    tolerance: float = 0.002,
) -> DataFrame:
    """Estimate AUC and average precision from a score histogram, without shuffling or sorting rows.

    Classes are assumed to be evenly mixed within each bin. The best and worst orderings within the
    bins bound the true values, and ``max_error`` is the resulting error bound, excluding exact
    ties. If it exceeds ``tolerance``, a second pass splits the bins that exceed their share of the
    tolerance into exact scores.
    """
    value = F.col(score)
    binned = scored.withColumn(
        "_bin", F.rint(F.signum(value) * F.log1p(F.abs(value)) * RESOLUTION)
    )
    untied = (F.min(value) < F.max(value)).alias("untied")
    # Bins without positives add nothing to the areas; the last one is kept for the totals.
    bin_filter = "p > 0 OR running_n = total_n"
    bins = materialise(
        _estimate_area_contributions(
            _cumulative_bin_counts(binned, label, by, untied).filter(bin_filter)
        )
    )
    metrics = _aggregate_bins(bins, by)
    if metrics.filter(F.col("max_error") > tolerance).isEmpty():
        return metrics

    exceeds_tolerance = F.greatest("auc_doubt", "ap_doubt") > tolerance * share(
        "p", "total_p"
    )
    bins_to_refine = bins.filter(exceeds_tolerance).select(
        *by, "_bin", F.lit(True).alias("_open")
    )
    refined = join_lookup(binned, bins_to_refine, [*by, "_bin"], "left")
    refined = refined.withColumn("_exact", F.when(F.col("_open"), value))
    return _aggregate_bins(
        _estimate_area_contributions(
            _cumulative_class_counts(refined, ["_bin", "_exact"], label, by, untied)
        ),
        by,
    )


def _estimate_area_contributions(counts: DataFrame) -> DataFrame:
    """Estimate each bin's contribution to AUC and average precision, with error bounds.

    Classes are assumed to be evenly mixed within the bin.
    """
    # With even mixing, each positive advances the rank by ``stride``; dividing the ranks by it puts
    # the sum in the form that ``_precision_sum`` expects.
    stride = 1 + F.col("n") / (F.col("p") + 1)
    tp, fp = (F.col(f"running_{count}") - F.col(count) for count in ("p", "n"))
    estimates = {
        "auc": (F.col("auc_worst") + F.col("auc_best")) / 2,
        "ap": share(_precision_sum(F.col("_scaled_fp")) / stride, "total_p"),
    }

    def compute_error_bound(metric: str) -> Column:
        worst, estimate, best = (
            F.col(metric + suffix) for suffix in ("_worst", "", "_best")
        )
        return F.when(F.col("untied"), F.greatest(best - estimate, estimate - worst))

    return (
        _compute_area_contributions(counts)
        .withColumn("_scaled_fp", (tp + fp) / stride - tp)
        .withColumns(estimates)
        .withColumns(
            {f"{metric}_doubt": compute_error_bound(metric) for metric in estimates}
        )
    )


def _aggregate_bins(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    def capped_sum(metric: str) -> Column:
        return F.when(F.sum(metric) > 1, 1.0).otherwise(F.sum(metric))

    return bins.groupBy(*by).agg(
        F.max("total_p").alias("n_positives"),
        F.max("total_n").alias("n_negatives"),
        capped_sum("auc").alias("auc"),
        capped_sum("ap").alias("average_precision"),
        F.greatest(F.sum("auc_doubt"), F.sum("ap_doubt"), F.lit(0.0)).alias(
            "max_error"
        ),
    )


def find_recall_thresholds(
    scored: DataFrame,
    label: str,
    target_pcts: Sequence[int],
    score: str = "prob",
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the highest threshold that reaches each target recall, and its precision.

    A threshold flags every row scoring at or above it. Null scores are never flagged, so positives
    with a null score count as false negatives. Groups without positives produce no rows, and
    unreachable targets produce nulls.
    """
    tp, threshold = F.col("running_p"), F.col(score)
    n_flagged = tp + F.col("running_n")
    scaled_target_tp = F.col("target_pct") * F.col("total_p")
    crosses_target = (100 * tp >= scaled_target_tp) & (
        100 * (tp - F.col("p")) < scaled_target_tp
    )
    return (
        _cumulative_class_counts(scored, [score], label, by)
        .filter("p > 0")
        .withColumn("target_pct", F.explode(F.lit(list(target_pcts))))
        .filter(crosses_target)
        .select(
            *by,
            "target_pct",
            threshold.alias("threshold"),
            F.when(threshold.isNotNull(), n_flagged).alias("n_flagged"),
            F.when(threshold.isNotNull(), tp / n_flagged).alias("precision"),
            F.when(threshold.isNotNull(), tp / F.col("total_p")).alias("recall"),
        )
    )


def calibration(
    scored: DataFrame, label: str, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compare mean ``prob`` with the observed positive rate in equal-width probability bins."""
    bin_index = F.when(F.col("prob") == 1, n_bins - 1).otherwise(
        F.floor(F.col("prob") * n_bins)
    )
    return (
        scored.groupBy(*by, bin_index.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(label) == 1).alias("n_positives"),
            F.avg("prob").alias("mean_prob"),
        )
        .withColumn("positive_rate", share("n_positives", "n_rows"))
    )
