"""Precision-recall and ROC curves with one point per row, and the areas under them.

Rows are ranked by descending score with nulls last; ties are broken by id rather than merged. With
``tp`` the cumulative count of positives at a rank, average precision is the mean of ``tp / rank``
over the positives, and AUC is the fraction of positive-negative pairs in which the positive ranks
first. No interpolation is applied, and division by zero yields null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from rarelens.frames import create_local_dataframe
from rarelens.functions.columns import share
from rarelens.layout import Layout
from rarelens.operators.ordering import (
    POSITION,
    SLICE,
    GroupedOrder,
    RowFilter,
    SortKeys,
    sum_over_all_slices,
    sum_over_preceding_slices,
    with_row_numbers,
    sort_into_slices,
    with_carry_rows,
)
from rarelens.operators.score_gaps import SortedKeyIndex, count_in_shards
from rarelens.shared import CloudpickleBroadcast
from rarelens.sources.scratch import materialise

# Maximum number of scored positives, across all models, to collect and broadcast (48 MB).
BROADCAST_POSITIVES = 2_000_000


def _ranking_order(
    scored_df: DataFrame, layout: Layout, score: str, by: Sequence[str]
) -> SortKeys:
    """Build sort keys by score, then id. NaN, which Spark would sort first, is treated as null."""
    score_col = F.nanvl(score, F.lit(None))
    sort_keys = [score_col.desc_nulls_last(), F.col(layout.id)]
    if [scored_df.schema[name].dataType for name in by] != [IntegerType()]:
        return sort_keys
    # Spark sorts much faster when the first key has high cardinality, which a model index lacks.
    # Combine the index and the clipped score into a single leading sort key.
    group_index = F.coalesce(F.col(by[0]), F.lit(2.0**31))
    clipped_score = F.least(F.greatest(score_col, F.lit(-1000.0)), F.lit(1000.0))
    return GroupedOrder([group_index * 4096 - clipped_score, *sort_keys])


def curves(
    scored_df: DataFrame,
    layout: Layout,
    score: str = "prob",
    by: Sequence[str] = (),
    keep: RowFilter | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Add precision-recall and ROC curve columns to rows labelled 0 or 1, per ``by`` group.

    New columns: ``rank``, ``tp``, ``fp``, ``precision``, ``recall``, ``fpr``, the deltas
    ``recall_step`` and ``fpr_step`` from the previous rank, ``n_positives`` and ``n_negatives``.
    Pass ``n_rows``, the row count of ``scored_df``, to limit how many rows each task sorts.
    """
    label = F.col(layout.label)
    sort_keys = _ranking_order(scored_df, layout, score, by)

    def count_class(target_label: int, class_col: str, total_col: str) -> Column:
        # Each row has the count for its own class; the other class's count is the remainder.
        return F.when(label == target_label, F.col(class_col)).otherwise(
            F.col(total_col) - F.col(class_col)
        )

    counts = {
        "rank": F.col("row_number"),
        "tp": count_class(1, "within_number", "row_number"),
        "fp": count_class(0, "within_number", "row_number"),
        "n_positives": count_class(1, "within_rows", "group_rows"),
        "n_negatives": count_class(0, "within_rows", "group_rows"),
    }
    rates = {
        "precision": share("tp", "rank"),
        "recall": share("tp", "n_positives"),
        "fpr": share("fp", "n_negatives"),
        "recall_step": share(label, "n_positives"),
        "fpr_step": share(1 - label, "n_negatives"),
    }
    return (
        with_row_numbers(scored_df, sort_keys, by, layout.label, keep, n_rows)
        .withColumns(counts)
        .drop("row_number", "group_rows", "within_number", "within_rows")
        .withColumns(rates)
    )


def downsample_curves(curve_df: DataFrame, every: int = 100) -> DataFrame:
    """Keep every ``every``-th point and both endpoints, for plotting."""
    rank = F.col("rank")
    last_rank = F.col("n_positives") + F.col("n_negatives")
    return curve_df.filter((rank == 1) | (rank == last_rank) | (rank % every == 0))


def curve_areas(is_positive: Column) -> list[Column]:
    """Build ``auc`` and ``average_precision`` aggregates over a curve, or just its positives."""
    specificity = share(F.col("n_negatives") - F.col("fp"), "n_negatives")
    return [
        F.avg(F.when(is_positive, specificity)).alias("auc"),
        F.avg(F.when(is_positive, share("tp", "rank"))).alias("average_precision"),
    ]


def ranking_metrics(
    scored_df: DataFrame,
    layout: Layout,
    score: str = "prob",
    by: Sequence[str] = (),
    mean_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute exact AUC and average precision per group, without building the curves.

    Only the ranks of the positives matter, so each sorted slice is reduced to its positives and one
    aggregate row for its negatives before anything is written. Also returns ``n_rows``,
    ``n_positives``, ``n_negatives`` and ``mean_<column>`` for each of ``mean_cols``.
    """
    positive_position = F.col("_hit")
    return (
        _rank_positives(scored_df, layout, score, by, mean_cols)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"),
            F.count(positive_position).alias("n_positives"),
            F.coalesce(F.max("n_negatives"), F.lit(0)).alias("n_negatives"),
            *curve_areas(positive_position.isNotNull()),
            *(
                share(F.sum(f"_sum_{c}"), F.sum(f"_count_{c}")).alias(f"mean_{c}")
                for c in mean_cols
            ),
        )
    )


def positive_ranks(
    scored_df: DataFrame, layout: Layout, score: str = "prob", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``tp``, ``fp`` and the group's ``n_positives`` and ``n_negatives`` per positive."""
    positives_df = _rank_positives(scored_df, layout, score, by, ()).filter(
        "_hit IS NOT NULL"
    )
    return positives_df.select(*by, "tp", "fp", "n_positives", "n_negatives")


def _rank_positives(
    scored_df: DataFrame,
    layout: Layout,
    score: str,
    by: Sequence[str],
    mean_cols: Sequence[str],
) -> DataFrame:
    """Return the ranked positives (non-null ``_hit``) and aggregate rows for the negatives."""
    slice_keys = [SLICE, *by]
    positive_position = F.col("_hit")
    projected_df = scored_df.select(
        *dict.fromkeys([*by, layout.id, layout.label, score, *mean_cols])
    )
    aggregated_df = materialise(
        sort_into_slices(projected_df, _ranking_order(scored_df, layout, score, by), by)
        .groupBy(
            *slice_keys, F.when(F.col(layout.label) == 1, F.col(POSITION)).alias("_hit")
        )
        .agg(
            F.count("*").alias("_rows"),
            F.min(POSITION).alias(POSITION),
            *(F.sum(name).alias(f"_sum_{name}") for name in mean_cols),
            *(F.count(name).alias(f"_count_{name}") for name in mean_cols),
        )
    )
    # Offset each slice by the row and positive counts of its group's preceding slices. Within a
    # slice, a positive's distance from the group's first position includes aggregated negatives.
    offsets_df = (
        aggregated_df.groupBy(*slice_keys)
        .agg(F.sum("_rows").alias("_rows"), F.count(positive_position).alias("_hits"))
        .select(
            *slice_keys,
            sum_over_preceding_slices("_rows", by).alias("rank"),
            sum_over_preceding_slices("_hits", by).alias("tp"),
            sum_over_all_slices("_hits", by).alias("n_positives"),
            sum_over_all_slices(F.col("_rows") - F.col("_hits"), by).alias(
                "n_negatives"
            ),
        )
    )
    combined_df, running_window = with_carry_rows(aggregated_df, offsets_df, by)
    counts = {
        "rank": F.max("rank").over(running_window)
        + (positive_position - F.min(POSITION).over(running_window) + 1),
        "tp": F.max("tp").over(running_window)
        + F.count(positive_position).over(running_window),
        "n_positives": F.max("n_positives").over(running_window),
        "n_negatives": F.max("n_negatives").over(running_window),
    }
    return combined_df.withColumns(counts).withColumn("fp", F.col("rank") - F.col("tp"))


def model_metrics(
    scored_df: DataFrame, layout: Layout, score: str = "prob"
) -> DataFrame:
    """Compute ``ranking_metrics`` and ``mean_prob`` per integer ``model``.

    To avoid sorting the negatives, the positives are sorted and broadcast, and one scan counts the
    negatives in each gap between them. Above ``BROADCAST_POSITIVES``, the positives are sharded by
    score instead, with the same result.
    """
    is_positive = F.col(layout.label) == 1
    rows = scored_df.select(
        "model",
        (-F.col(score)).alias("key"),
        F.col(layout.id).cast("long").alias("id"),
        is_positive.alias("is_positive"),
        "prob",
    )
    positives_df = rows.filter("is_positive").select("model", "key", "id")
    positives_table = positives_df.limit(BROADCAST_POSITIVES + 1).toArrow()
    if positives_table.num_rows > BROADCAST_POSITIVES:
        return _sharded_metrics(rows)
    models, keys, ids = (column.to_numpy() for column in positives_table.columns)
    indexes = {
        m: SortedKeyIndex(keys[models == m], ids[models == m])
        for m in np.unique(models).tolist()
    }
    broadcast_indexes = CloudpickleBroadcast(scored_df.sparkSession, indexes)
    empty_index = SortedKeyIndex()

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Per model: the count of negatives in each gap, then the probability count and sum.
        totals_by_model = {}
        for batch in batches:
            models, keys, ids, positive_mask, probs = (
                c.to_numpy(zero_copy_only=False) for c in batch
            )
            for m in np.unique(models).tolist():
                index = broadcast_indexes.value.get(m, empty_index)
                model_mask = models == m
                totals = totals_by_model.setdefault(m, np.zeros(len(index) + 3))
                np.add.at(
                    totals,
                    index.rungs_ahead(keys[model_mask], ids[model_mask])[
                        ~positive_mask[model_mask]
                    ],
                    1,
                )
                totals[-2:] += np.count_nonzero(
                    ~np.isnan(probs[model_mask])
                ), np.nansum(probs[model_mask])
        for m, totals in totals_by_model.items():
            slots = np.flatnonzero(totals)
            columns = [np.full(len(slots), m), slots, totals[slots]]
            yield pa.record_batch(columns, ["model", "slot", "n"])

    partials_df = rows.mapInArrow(
        aggregate_partition, "model bigint, slot bigint, n double"
    )
    models, slots, slot_sums = (
        c.to_numpy() for c in partials_df.groupBy("model", "slot").sum("n").toArrow()
    )
    records = []
    for m in sorted({*indexes, *np.unique(models).tolist()}):
        tp = np.arange(1, len(indexes.get(m, empty_index)) + 1)
        totals = np.zeros(len(tp) + 3)
        totals[slots[models == m]] = slot_sums[models == m]
        fp = np.cumsum(totals[: len(tp)])
        n_negatives = totals[:-2].sum()
        auc = 1 - fp.mean() / n_negatives if len(tp) and n_negatives else None
        avg_precision = (tp / (tp + fp)).mean() if len(tp) else None
        counts = len(tp) + int(n_negatives), len(tp), int(n_negatives)
        records.append(
            (
                m,
                *counts,
                auc,
                avg_precision,
                totals[-1] / totals[-2] if totals[-2] else None,
            )
        )
    schema = (
        "model int, n_rows bigint, n_positives bigint, n_negatives bigint, auc double, "
        "average_precision double, mean_prob double"
    )
    return create_local_dataframe(scored_df.sparkSession, records, schema)


def _sharded_metrics(rows: DataFrame) -> DataFrame:
    tp = F.col("positives_before") + F.col("pos") + 1
    fp = F.col("negatives_before") + F.col("col")
    n_positives, n_negatives, n_probs, prob_sum = (
        F.sum(F.when(F.coalesce("pos", F.lit(0)) == 0, F.col(name)))
        for name in ("n_positives", "n_negatives", "n_probs", "prob_sum")
    )
    return (
        count_in_shards(rows)
        .select("*", F.posexplode_outer("negatives_ahead"))
        .groupBy(F.col("model").cast("int").alias("model"))
        .agg(
            (n_positives + n_negatives).alias("n_rows"),
            n_positives.alias("n_positives"),
            n_negatives.alias("n_negatives"),
            (1 - share(F.avg(fp), n_negatives)).alias("auc"),
            F.avg(tp / (tp + fp)).alias("average_precision"),
            share(prob_sum, n_probs).alias("mean_prob"),
        )
    )
