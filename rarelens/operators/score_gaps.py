"""Rank the positives among the negatives without sorting the negatives.

A ``SortedKeyIndex`` is a sorted set of ``(key, id)`` pairs. Indexing the positives and counting the
negatives in each gap between them gives every positive's rank. When there are too many positives
for one index, sampled boundaries range-partition each model's scores into shards, and each shard
builds its own index.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.functions.draws import DEFAULT_SEED, uniform
from rarelens.session import SMALL_ARROW_BATCH_CONF, apply_conf_defaults
from rarelens.shared import CloudpickleBroadcast
from rarelens.sources.scratch import materialise

# Target row counts per shard. Positives are held in memory, while negatives are streamed.
SHARD_POSITIVES = 500_000
SHARD_NEGATIVES = 8_000_000

# Shard limit per class. Beyond it, shards grow in size instead, which bounds the sample to 50 MB.
MAX_SHARDS = 2**16
_SAMPLES_PER_SHARD = 16

# A task buffers this many rows per shard before partitioning, so each shuffled block holds many
# rows. Partitioning uses about 100 bytes per row, so the buffered row count is clamped.
_DEALT_PER_SHARD = 64
_FEWEST_DEALT, _MOST_DEALT = 2**17, 2**21

_ENTRY = np.dtype([("key", np.float64), ("id", np.int64)])
_BLOCK = (
    "model bigint, shard bigint, is_negative boolean, entries binary, n_probs bigint, "
    "prob_sum double"
)
_SHARD = (
    "model bigint, shard bigint, n_positives bigint, n_negatives bigint, n_probs bigint, "
    "prob_sum double, negatives_ahead array<bigint>"
)


class SortedKeyIndex:
    """Index of ``(key, id)`` pairs ordered by key and then id. NaN keys sort last."""

    def __init__(self, keys: np.ndarray = (), ids: np.ndarray = ()) -> None:
        self._keys = np.sort(keys)
        self._ids = np.sort(ids)
        self._codes = np.sort(self._code(self._keys.searchsorted(keys), ids))

    def __len__(self) -> int:
        return len(self._ids)

    def rungs_ahead(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """For each pair, count the entries with a lower key, or the same key and a lower id."""
        ranks = self._keys.searchsorted(keys)
        tied = np.flatnonzero(self._keys.searchsorted(keys, side="right") > ranks)
        ranks[tied] = self._codes.searchsorted(self._code(ranks[tied], ids[tied]))
        return ranks

    def _code(self, key_ranks: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return key_ranks * (len(self) + 1) + self._ids.searchsorted(ids)


def count_in_shards(rows: DataFrame) -> DataFrame:
    """Aggregate scored rows into one row per model and shard.

    The input columns are ``model``, ``key``, ``id``, ``is_positive`` and ``prob``. Each output row
    has the shard's class counts, the count and sum of its probabilities, and the class totals of
    earlier shards (``positives_before`` and ``negatives_before``). ``negatives_ahead`` gives, for
    each positive in order, the number of negatives preceding it within the shard. Rows are shuffled
    once, packed at 16 bytes each.
    """
    apply_conf_defaults(rows.sparkSession, SMALL_ARROW_BATCH_CONF)
    boundaries = _sample_shard_boundaries(rows)
    boundaries_bc = CloudpickleBroadcast(rows.sparkSession, boundaries)
    shards_df = materialise(
        rows.mapInArrow(
            lambda batches: _partition_into_shards(batches, boundaries_bc.value), _BLOCK
        )
        .repartition(_n_shards(boundaries), "model", "shard")
        .sortWithinPartitions("model", "shard", "is_negative")
        .mapInArrow(_count_shard_batches, _SHARD)
    )
    cumulative_window = Window.partitionBy("model").orderBy("shard")
    offset_cols = (
        (F.sum(f"n_{label}").over(cumulative_window) - F.col(f"n_{label}")).alias(
            f"{label}_before"
        )
        for label in ("positives", "negatives")
    )
    # Safe to broadcast: there are at most about twice ``MAX_SHARDS`` offsets.
    return shards_df.join(
        F.broadcast(shards_df.select("model", "shard", *offset_cols)),
        ["model", "shard"],
    )


def _sample_shard_boundaries(rows: DataFrame) -> dict[int, SortedKeyIndex]:
    """Choose each model's shard boundaries from a sample of the rows.

    Both classes are sampled; otherwise a good model's last shard would get nearly all negatives.
    """
    class_counts = rows.agg(
        F.count_if("is_positive"), F.count_if(~F.col("is_positive"))
    ).first()
    positive_rate, negative_rate = (
        _SAMPLES_PER_SHARD / max(rows_per_shard, class_count / MAX_SHARDS)
        for rows_per_shard, class_count in zip(
            (SHARD_POSITIVES, SHARD_NEGATIVES), class_counts
        )
    )
    rate = F.when(F.col("is_positive"), positive_rate).otherwise(negative_rate)
    sample_df = rows.filter(uniform(DEFAULT_SEED, "shard cuts", "id") < rate)
    model, key, ids = (
        c.to_numpy() for c in sample_df.select("model", "key", "id").toArrow().columns
    )
    boundary_idx = np.lexsort((ids, key, model))[
        _SAMPLES_PER_SHARD // 2 :: _SAMPLES_PER_SHARD
    ]
    model, key, ids = model[boundary_idx], key[boundary_idx], ids[boundary_idx]
    return {
        m: SortedKeyIndex(key[model == m], ids[model == m])
        for m in np.unique(model).tolist()
    }


def _n_shards(boundaries: dict[int, SortedKeyIndex]) -> int:
    return 1 + sum(
        len(model_boundaries) + 1 for model_boundaries in boundaries.values()
    )


def _partition_into_shards(
    batches: Iterable[pa.RecordBatch], boundaries: dict[int, SortedKeyIndex]
) -> Iterator[pa.RecordBatch]:
    buffer_rows = min(
        _MOST_DEALT, max(_FEWEST_DEALT, _DEALT_PER_SHARD * _n_shards(boundaries))
    )
    for table in _coalesce_batches(batches, buffer_rows):
        model, key, ids, is_positive, prob = (
            column.to_numpy() for column in table.columns
        )
        entries = np.rec.fromarrays([key, ids], _ENTRY)
        for m in np.unique(model).tolist():
            row_idx = np.flatnonzero(model == m)
            row_block_ids = (
                2
                * boundaries.get(m, SortedKeyIndex()).rungs_ahead(
                    key[row_idx], ids[row_idx]
                )
                + ~is_positive[row_idx]
            )
            order = np.argsort(row_block_ids)
            block_ids, starts = np.unique(row_block_ids[order], return_index=True)
            row_idx = row_idx[order]
            yield pa.record_batch(
                {
                    "model": np.full(len(block_ids), m),
                    "shard": block_ids // 2,
                    "is_negative": block_ids % 2 == 1,
                    "entries": [
                        block.tobytes()
                        for block in np.split(entries[row_idx], starts[1:])
                    ],
                    "n_probs": np.add.reduceat(
                        ~np.isnan(prob[row_idx]), starts, dtype=np.int64
                    ),
                    "prob_sum": np.add.reduceat(np.nan_to_num(prob[row_idx]), starts),
                }
            )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index each shard's positives, then stream its negatives and count them per gap.

    Within a shard, positive blocks must arrive before negative blocks.
    """
    blocks = (block for batch in batches for block in batch.to_pylist())
    for (model, shard), shard_blocks in itertools.groupby(
        blocks, operator.itemgetter("model", "shard")
    ):
        positive_bytes = bytearray()
        positive_index = None
        gap_counts = None
        n_probs = 0
        prob_sum = 0.0
        # The empty sentinel block ensures the index is built even if the shard has no negatives.
        for block in itertools.chain(
            shard_blocks, [{"is_negative": True, "entries": b""}]
        ):
            n_probs += block.get("n_probs", 0)
            prob_sum += block.get("prob_sum", 0)
            if not block["is_negative"]:
                positive_bytes += block["entries"]
                continue
            if positive_index is None:
                positives = np.frombuffer(positive_bytes, _ENTRY)
                positive_index = SortedKeyIndex(positives["key"], positives["id"])
                gap_counts = np.zeros(len(positives) + 1, np.int64)
            negatives = np.frombuffer(block["entries"], _ENTRY)
            np.add.at(
                gap_counts,
                positive_index.rungs_ahead(negatives["key"], negatives["id"]),
                1,
            )
        shard_key = {"model": model, "shard": shard}
        counts = {
            "n_positives": len(positive_index),
            "n_negatives": gap_counts.sum(),
            "n_probs": n_probs,
        }
        sums = {"prob_sum": prob_sum, "negatives_ahead": gap_counts[:-1].cumsum()}
        yield pa.RecordBatch.from_pylist([shard_key | counts | sums])
