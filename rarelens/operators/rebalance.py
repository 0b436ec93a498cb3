"""Class rebalancing: class weights, exact random over- and undersampling, and SMOTE.

Sample sizes are exact. Random draws are hashes of the seed and the row ids, so a given seed
produces the same rows regardless of input order, partitioning or retries.

P and N denote the numbers of positives and negatives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.errors import ClassBalanceError
from rarelens.frames import fits_in_broadcast, broadcast_if_fits, get_partition_count
from rarelens.functions.columns import nested_literal, quoted, vector
from rarelens.functions.draws import DEFAULT_SEED, uniform, uniform_index
from rarelens.operators.labelled import Labelled
from rarelens.operators.neighbours import find_nearest_neighbours
from rarelens.operators.ordering import with_row_numbers
from rarelens.sources.scratch import materialise_with_metrics

# Number of nearest positive neighbours that SMOTE can interpolate towards.
SMOTE_NEIGHBOURS = 5

# Half-width of the undersampling waitlist, in standard deviations (see ``draw_negatives``).
# Sampling retries with a wider margin if this is too narrow.
WAITING_LIST_DEVIATIONS = 5.0

_DRAWS_PER_CHUNK = 1024


def class_weight(
    data: Labelled, negative_weight: float, positive_weight: float
) -> Column:
    return F.when(F.col(data.layout.label) == 1, float(positive_weight)).otherwise(
        float(negative_weight)
    )


def with_class_weights(data: Labelled) -> DataFrame:
    """Add ``weight_down`` (negatives weighted P/N) and ``weight_up`` (positives weighted N/P)."""
    data.require()
    return data.rows.withColumns(
        {
            "weight_down": class_weight(data, data.n_positives / data.n_negatives, 1),
            "weight_up": class_weight(data, 1, data.n_negatives / data.n_positives),
        }
    )


def _sample_positive_row_numbers(data: Labelled, seed: int) -> DataFrame:
    """Sample N positives with replacement, returning each ``draw_id`` and ``row_number``."""
    data.require()
    n_partitions = get_partition_count(data.spark, data.n_negatives)
    row_number = uniform_index(data.n_positives, seed, "oversample", "id")
    draws = data.spark.range(1, data.n_negatives + 1, numPartitions=n_partitions)
    return draws.select(F.col("id").alias("draw_id"), row_number.alias("row_number"))


def _apply_join_hint(data: Labelled, df: DataFrame) -> DataFrame:
    """Broadcast a table with one row per positive if it fits; otherwise the join shuffles it."""
    return broadcast_if_fits(df, data.n_positives, len(data.layout.columns))


def _join_positives(data: Labelled, draws: DataFrame) -> DataFrame:
    if fits_in_broadcast(data.n_positives, len(data.layout.columns)):
        # A table small enough to broadcast can be numbered in one partition without a shuffle.
        row_number = F.row_number().over(Window.orderBy(data.layout.id)).cast("long")
        positives = data.positives.coalesce(1).withColumn("row_number", row_number)
    else:
        positives = with_row_numbers(data.positives, [data.layout.id]).drop(
            "group_rows"
        )
    return draws.join(_apply_join_hint(data, positives), "row_number").drop(
        "row_number"
    )


def oversample(data: Labelled, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return all N negatives, and N positives sampled with replacement and numbered by ``draw_id``.

    The sample replaces the original positives, so any that are never drawn are omitted.
    """
    sampled_positives = _join_positives(data, _sample_positive_row_numbers(data, seed))
    return data.negatives.unionByName(sampled_positives, allowMissingColumns=True)


def oversampled_copies(data: Labelled, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each distinct positive sampled by ``oversample``, with its number of ``copies``.

    Using ``copies`` as weights gives the same fit as duplicating rows, from P rows instead of N.
    """
    copies = (
        _sample_positive_row_numbers(data, seed)
        .groupBy("row_number")
        .agg(F.count("*").alias("copies"))
    )
    return _join_positives(data, copies)


def draw_negatives(
    data: Labelled, seed: int = DEFAULT_SEED, repeats: int = 1
) -> DataFrame:
    """Sample exactly P distinct negatives, independently for each 1-based ``repeat_no``.

    Each negative gets a random key and the P lowest are selected. Keys are uniform, so the scan can
    accept or reject nearly all rows immediately; only a waitlist of about ``sqrt(P)`` rows near the
    threshold is ranked (ScaSRS; Meng, ICML 2013).
    """
    data.require(rare=True)
    sample_size = data.n_positives
    random_key = F.col("_ticket")
    keyed_negatives = data.negatives.withColumn(
        "repeat_no", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    ).withColumn("_ticket", uniform(seed, "undersample", "repeat_no", data.layout.id))

    def count_per_repeat(condition: str) -> Column:
        counts = (
            f"count_if({condition} AND repeat_no = {i + 1})" for i in range(repeats)
        )
        return F.expr(f"array({', '.join(counts)})")

    margin = WAITING_LIST_DEVIATIONS * (math.sqrt(sample_size) + 2)
    while True:
        low, high = (
            (sample_size + sign * margin) / data.n_negatives for sign in (-1, 1)
        )
        candidates, counts = materialise_with_metrics(
            keyed_negatives.filter(random_key < high).withColumn(
                "_accepted", random_key < low
            ),
            accepted=count_per_repeat("_accepted"),
            listed=count_per_repeat("true"),
        )
        if max(counts["accepted"]) <= sample_size <= min(counts["listed"]):
            break
        if low <= 0 and high >= 1:
            raise ClassBalanceError("there are fewer negatives now than were counted")
        margin *= 4

    n_remaining = nested_literal(
        [sample_size - n for n in counts["accepted"]], "array<bigint>"
    )
    rank_window = Window.partitionBy("repeat_no").orderBy(random_key, data.layout.id)
    waitlist_sample = (
        candidates.filter("NOT _accepted")
        .withColumn("_place", F.row_number().over(rank_window))
        .filter(F.col("_place") <= F.element_at(n_remaining, F.col("repeat_no")))
        .drop("_place")
    )
    return (
        candidates.filter("_accepted")
        .unionByName(waitlist_sample)
        .drop("_ticket", "_accepted")
    )


def undersample(data: Labelled, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return all P positives and exactly P negatives sampled without replacement."""
    return draw_negatives(data, seed).drop("repeat_no").unionByName(data.positives)


def max_synthetic_per_positive(data: Labelled) -> int:
    """Return how many synthetic rows each positive can get without outnumbering the negatives."""
    data.require(rare=True)
    return (data.n_negatives - data.n_positives) // data.n_positives


def synthesise(
    data: Labelled,
    seed: int = DEFAULT_SEED,
    per_positive: int | None = None,
    k: int = SMOTE_NEIGHBOURS,
    reach: float = 1.0,
) -> DataFrame:
    """Generate synthetic positives with SMOTE (Chawla et al., JAIR 16, 2002).

    Each positive gets ``per_positive`` new rows, by default ``max_synthetic_per_positive``. A new
    row keeps its parent's id and is numbered by ``draw_id``. Its features are interpolated by a
    single uniform fraction ``gap`` towards ``neighbour_id``, chosen at random from the parent's
    ``k`` nearest positives. Features are not scaled. ``reach`` below 1 uses approximate neighbours.
    """
    data.require(min_positives=k + 1)
    layout = data.layout
    n_draws = max_synthetic_per_positive(data) if per_positive is None else per_positive
    neighbours = _find_positive_neighbours(data, k, reach)
    parents = neighbours.join(_apply_join_hint(data, data.positives), layout.id)

    # Repartition each parent's draws in chunks before exploding them, to avoid skew when a few
    # positives must each generate millions of rows.
    chunk_start = F.col("_chunk")
    chunk_starts = F.sequence(
        F.lit(1).cast("long"), F.lit(max(n_draws, 1)), F.lit(_DRAWS_PER_CHUNK)
    )
    draw_ids = F.sequence(
        chunk_start, F.least(chunk_start + (_DRAWS_PER_CHUNK - 1), F.lit(n_draws))
    )
    neighbour_index = uniform_index(
        k, seed, "smote neighbour", layout.id, "draw_id"
    ).cast("int")
    interpolated_features = [
        f"{x} + gap * (get(_target, {i}) - {x}) AS {x}"
        for i, x in enumerate(map(quoted, layout.features))
    ]
    return (
        parents.withColumn("_chunk", F.explode(chunk_starts))
        .filter(chunk_start <= n_draws)
        .repartition(
            get_partition_count(data.spark, n_draws * data.n_positives),
            layout.id,
            "_chunk",
        )
        .withColumn("draw_id", F.explode(draw_ids))
        .select("*", F.inline(F.slice("_choices", neighbour_index, 1)))
        .withColumn("gap", uniform(seed, "smote gap", layout.id, "draw_id"))
        .selectExpr(
            quoted(layout.id), "draw_id", "neighbour_id", "gap", *interpolated_features
        )
        .withColumn(layout.label, F.lit(1))
    )


def _find_positive_neighbours(data: Labelled, k: int, reach: float) -> DataFrame:
    """Find each positive's ``k`` nearest positives.

    ``_choices`` holds their ids and features, nearest first.
    """
    points = data.positives.select(
        F.col(data.layout.id).alias("id"), vector(data.layout.features).alias("vector")
    )
    neighbour_vectors = points.selectExpr("id AS neighbour_id", "vector AS _target")
    neighbours = F.sort_array(
        F.collect_list(F.struct("neighbour_rank", "neighbour_id", "_target"))
    )
    return (
        find_nearest_neighbours(points, k, reach)
        .join(_apply_join_hint(data, neighbour_vectors), "neighbour_id")
        .groupBy(F.col("id").alias(data.layout.id))
        .agg(neighbours.alias("_choices"))
    )


def smote(
    data: Labelled,
    seed: int = DEFAULT_SEED,
    per_positive: int | None = None,
    k: int = SMOTE_NEIGHBOURS,
    reach: float = 1.0,
) -> DataFrame:
    """Return the original rows plus the rows from ``synthesise``, flagged by ``is_synthetic``."""
    synthetic = synthesise(data, seed, per_positive, k, reach).drop(
        "neighbour_id", "gap"
    )
    combined = data.rows.unionByName(synthetic, allowMissingColumns=True)
    return combined.withColumn("is_synthetic", F.col("draw_id").isNotNull())
