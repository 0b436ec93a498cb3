"""The Spark job shared by byte-level and word-level cross-document substring deduplication.

A *window* is a fixed number of consecutive units (bytes or words). A ``Method`` selects *anchors*
so that equal windows always contain an equal anchor at the same offset. The job has three passes:

1. Shuffle only the anchor hashes to find anchors shared between documents. Every duplicate window
   contains one, so this filters out most of the corpus with no false negatives.
2. Extract the *piece* of text around each shared anchor and partition the pieces by anchor. Within
   each shard, the method compares the actual text to find windows seen in an earlier document.
3. Merge each document's duplicate windows into maximal spans and remove them.

Hashes are only used to generate candidates, so a collision costs time but never changes the result.
Pieces overlap and can total many times the size of a repetitive corpus. In that case the second
pass runs in *waves*, each processing a subset of the anchors, to bound disk usage.

Hot keys are handled in three ways. Frequent anchors and pieces are compacted before each shuffle,
and again whenever a shard's buffer fills. A piece that recurs within one text is shuffled once,
with the relative offsets of its occurrences in ``echoes``. Finally, the pieces of a *hot* anchor,
whose contexts may all differ, are exploded into single windows and partitioned by full content.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.frames import union_all
from rarelens.llm import corpus
from rarelens.llm.texts import (
    Bytes,
    Words,
    binary_array,
    dense_ids,
    expand_counts,
    counts_to_offsets,
    run_starts,
    slice_batches,
)

# Target shard sizes for the first and second pass, respectively.
BUCKET_ANCHORS = 500_000
SHARD_PIECES = 16_000

# Each shard is sub-partitioned by anchor into this many lanes, so that each fits in the CPU cache.
_LANES = 8

# Approximate limit on destinations per task; more buckets require intermediate relay shuffles.
FAN_OUT = 1024

# Approximate limit on the total size of one wave's pieces, as a multiple of the corpus text size.
WAVE_SIZE = 2.0

# Keys with more than FREQUENT copies per buffer are compacted. Tasks flush at BUFFERED_PIECES rows.
FREQUENT = 4
BUFFERED_PIECES = 150_000

# An anchor is hot if it has more pieces than an average shard, and at least MIN_CROWD of them.
# The MAX_CROWDED largest are broadcast (8 MB); any others only make their shards slower.
MIN_CROWD = 500
MAX_CROWDED = 2**20

# A negative ``at`` marks a summary record for ``-1 - at`` anchors that were already emitted.
_ANCHOR = np.dtype([("hash", "u4"), ("at", "i4"), ("indexed", "?"), ("doc_id", "i8")])
_CELL = "bucket long, cell binary, onward binary, sender long"
_PIECE = (
    "route long, doc_id long, text_key long, start int, windows int, lead int, indexed boolean,"
    " piece binary, echoes array<int>"
)
_PIECE_HEADER_BYTES = 24
NO_DOCUMENT = np.iinfo(np.int64).max


class Anchors(NamedTuple):
    """Anchors as parallel arrays. Positions are unit offsets within each anchor's own text."""

    hash: np.ndarray
    row: np.ndarray
    at: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray
    # Every anchor probes for an earlier match, but only indexed anchors can be matched against.
    indexed: np.ndarray


class Method(Protocol):
    window: int
    units: type[Bytes] | type[Words]
    bytes_per_anchor: float
    bytes_per_piece: float

    def anchors(self, texts: Bytes | Words) -> Anchors: ...

    def repeated_windows(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return windows also found under a smaller ``doc_id``, as sorted (piece, offset) pairs."""


class _Routing(NamedTuple):
    buckets: int
    waves: int
    shards: int
    crowded: Broadcast[np.ndarray]


def remove_repeats(
    docs: DataFrame, method: Method, size: str, kept_ddl: str
) -> DataFrame:
    """Deduplicate, adding ``size`` (in units), ``n_removed``, ``spans`` and a ``kept_ddl`` column."""
    doc_id = F.col("doc_id").cast("long")
    text = corpus.text_or_empty()
    texts = docs.select(doc_id.alias("doc_id"), text.alias("text")).dropna(
        subset="doc_id"
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_anchors = int(n_bytes / method.bytes_per_anchor)
    n_buckets = corpus.shard_count(docs.sparkSession, n_anchors, BUCKET_ANCHORS)

    anchor_stats, n_pieces = _find_shared_anchors(texts, method, n_buckets)
    piece_bytes = n_pieces * (method.bytes_per_piece + _PIECE_HEADER_BYTES)
    n_waves = max(1, math.ceil(piece_bytes / (WAVE_SIZE * max(n_bytes, 1))))
    n_shards = corpus.shard_count(docs.sparkSession, n_pieces // n_waves, SHARD_PIECES)
    routing = _Routing(
        n_buckets,
        n_waves,
        n_shards,
        _broadcast_hot_keys(anchor_stats, n_pieces / (n_waves * n_shards)),
    )
    shared_anchors = anchor_stats.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "values"
    )
    candidates = texts.join(shared_anchors, "doc_id").withColumn(
        "text_key", F.xxhash64("text")
    )
    if n_waves > 1:
        candidates = corpus.store(candidates)
    ranges = union_all(
        _find_repeated_ranges(candidates, method, routing, i) for i in range(n_waves)
    )
    return remove_ranges(docs, ranges, method.units, size, kept_ddl)


def remove_ranges(
    docs: DataFrame,
    found: DataFrame,
    units: type[Bytes] | type[Words],
    size: str,
    kept_ddl: str,
) -> DataFrame:
    """Remove the ``spans`` (packed as ``start << 32 | end``) of each ``(doc_id, text_key)``."""
    doc_id = F.col("doc_id").cast("long")
    text = corpus.text_or_empty()
    spans = F.flatten(F.collect_list("spans")).alias("spans")
    ranges = corpus.store(found.groupBy("doc_id", "text_key").agg(spans))
    joined = corpus.join_metadata(
        docs, ranges, doc_id=doc_id, text_key=F.xxhash64(text)
    )

    def remove_spans(batches):
        for batch in slice_batches(batches):
            yield _apply_removals(units(batch["text"]), batch["ranges"])

    schema = f"{size} long, n_removed long, spans array<struct<start: int, end: int>>, {kept_ddl}"
    return corpus.with_computed_columns(
        joined, remove_spans, schema, text=text, ranges=F.col("spans")
    )


def _find_shared_anchors(
    texts: DataFrame, method: Method, n_buckets: int
) -> tuple[DataFrame, int]:
    """Find the shared anchor positions per ``doc_id`` and the count of each frequent ``route``.

    Anchors are shuffled as one packed binary cell per bucket and batch slice, because one Spark row
    per anchor would be several times larger. With more than ``FAN_OUT`` buckets the cells would be
    nearly empty, so they are first shuffled by bucket range to relays, which merge the cells from
    many tasks and repartition them.
    """
    span = 1
    while span * FAN_OUT < n_buckets:
        span *= FAN_OUT

    def build_cells(span, batches):
        # A retried task must send each anchor to the same relay, however its rows are batched.
        partition_id = TaskContext.get().partitionId()
        for batch in slice_batches(batches):
            extracted = method.anchors(method.units(batch["text"]))
            routing_keys = _compute_routing_keys(extracted.hash, n_buckets)
            order = np.argsort(routing_keys)
            routing_keys = routing_keys[order]
            anchors = np.empty(len(order), _ANCHOR)
            anchors["hash"], anchors["at"] = routing_keys, extracted.at[order]
            anchors["indexed"] = extracted.indexed[order]
            anchors["doc_id"] = batch["doc_id"].to_numpy()[extracted.row[order]]
            frequent, keep_mask = _compact_anchor_runs(anchors, routing_keys)
            yield _pack_anchors(
                anchors[keep_mask], routing_keys[keep_mask] >> 32, span, partition_id
            )
            # Frequent anchors already count as shared; negative buckets pass them straight through.
            frequent = frequent[np.argsort(frequent["doc_id"] % n_buckets)]
            yield _pack_anchors(
                frequent, -1 - frequent["doc_id"] % n_buckets, span, partition_id
            )

    cells = corpus.map_batches(texts, partial(build_cells, span), _CELL)
    while span > 1:
        # Each range has one relay per bucket, and senders are hash-partitioned across them.
        relay_id = F.col("bucket") * span + F.pmod(F.xxhash64("sender"), F.lit(span))
        cells, span = cells.withColumn("sender", relay_id), span // FAN_OUT
        cells = corpus.map_shards(
            cells, "sender", n_buckets, partial(_repack_anchors, span), _CELL
        )
    schema = "doc_id long, route long, value long"
    matches = corpus.map_shards(
        cells, "bucket", n_buckets, _match_bucket_anchors, schema
    )
    anchor_stats = matches.groupBy("doc_id", "route").agg(
        F.collect_set("value").alias("values")
    )
    return corpus.store_and_sum(anchor_stats, F.size("values"))


def _compute_routing_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build 64-bit keys from the bucket id (upper half) and the hash's low 32 bits (lower half)."""
    shift = np.uint64(32)
    bucket_ids = (hashes >> shift) * np.uint64(0x9E3779B1) % np.uint64(n_buckets)
    return (bucket_ids << shift | hashes.astype(np.uint32)).view(np.int64)


def _pack_anchors(
    anchors: np.ndarray, bucket_ids: np.ndarray, span: int, sender: int
) -> list:
    """Pack sorted anchors into one cell per ``span`` buckets, with bucket ids if ``span > 1``."""
    starts = run_starts(bucket_ids // span)
    bounds = np.append(starts, len(anchors))
    cells = binary_array(anchors.view(np.uint8), bounds * _ANCHOR.itemsize)
    if span == 1:
        return [bucket_ids[starts], cells, *[pa.nulls(len(starts))] * 2]
    destinations = binary_array(bucket_ids.astype(np.int32).view(np.uint8), 4 * bounds)
    return [
        bucket_ids[starts] // span,
        cells,
        destinations,
        np.full(len(starts), sender),
    ]


def _repack_anchors(span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    combined = pa.concat_batches(batches)
    bucket_ids = Bytes(combined["onward"]).data.view(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    anchors = Bytes(combined["cell"]).data.view(_ANCHOR).take(order)
    yield _pack_anchors(anchors, bucket_ids[order], span, combined["sender"][0].as_py())


def _summarise_anchor_runs(
    anchors: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each run's minimum indexed ``doc_id``, maximum ``doc_id`` and anchor count."""
    indexed_doc_ids = np.where(anchors["indexed"], anchors["doc_id"], NO_DOCUMENT)
    weights = np.where(anchors["at"] < 0, -1 - anchors["at"], 1)
    return (
        np.minimum.reduceat(indexed_doc_ids, starts),
        np.maximum.reduceat(anchors["doc_id"], starts),
        np.add.reduceat(weights, starts, dtype=np.int64),
    )


def _find_long_runs(
    keys: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs longer than ``threshold`` in sorted ``keys``.

    Returns the indices of their elements, each element's run id, and each run's start offset within
    those indices.
    """
    starts = run_starts(keys)
    sizes = np.diff(starts, append=len(keys))
    is_long = sizes > threshold
    run_ids, offsets = expand_counts(sizes[is_long])
    return starts[is_long][run_ids] + offsets, run_ids, np.flatnonzero(offsets == 0)


def _compact_anchor_runs(
    anchors: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Overwrite the start of each long run with a two-record summary that gives the same matches.

    Returns the non-summary anchors of these runs, which count as shared, and a mask of the records
    to keep.
    """
    indices, _, starts = _find_long_runs(keys, FREQUENT)
    frequent = anchors[indices]
    min_doc, max_doc, counts = _summarise_anchor_runs(frequent, starts)
    heads = indices[starts]
    anchors["doc_id"][heads], anchors["doc_id"][heads + 1] = (
        np.minimum(min_doc, max_doc),
        max_doc,
    )
    anchors["indexed"][heads], anchors["indexed"][heads + 1] = min_doc <= max_doc, False
    anchors["at"][heads], anchors["at"][heads + 1] = -1 - np.minimum(counts, 2**30), -1
    keep_mask = np.ones(len(anchors), bool)
    keep_mask[indices] = False
    keep_mask[heads] = keep_mask[heads + 1] = True
    return frequent[frequent["at"] >= 0], keep_mask


def _sort_by_hash(chunks: list[np.ndarray]) -> np.ndarray:
    anchors = np.concatenate(chunks).view(_ANCHOR)
    keys = anchors["hash"].astype(np.int64) << 31 | np.arange(len(anchors))
    return anchors.take(np.sort(keys) & (2**31 - 1))


def _match_bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Match one bucket's anchors against the indexed anchors of earlier documents.

    Yields the positions on both sides of each match, then the counts of candidate hot keys.
    """

    def to_position_columns(anchors):
        return [
            anchors["doc_id"].copy(),
            pa.nulls(len(anchors)),
            anchors["at"].astype(np.int64),
        ]

    buffer = []
    n_buffered = 0
    limit = 2 * BUCKET_ANCHORS
    for batch in batches:
        bucket = batch["bucket"][0].as_py()
        packed = Bytes(batch["cell"]).data
        if bucket < 0:
            yield to_position_columns(packed.view(_ANCHOR))
            continue
        buffer.append(packed)
        n_buffered += len(packed) // _ANCHOR.itemsize
        if n_buffered > limit:
            anchors = _sort_by_hash(buffer)
            frequent, keep_mask = _compact_anchor_runs(anchors, anchors["hash"])
            yield to_position_columns(frequent)
            buffer = [anchors[keep_mask].view(np.uint8)]
            n_buffered = keep_mask.sum()
            limit = max(limit, 2 * n_buffered)
    if buffer:
        anchors = _sort_by_hash(buffer)
        indices, run_ids, starts = _find_long_runs(anchors["hash"], 1)
        anchors = anchors[indices]
        min_doc, max_doc, counts = _summarise_anchor_runs(anchors, starts)
        doc_ids = anchors["doc_id"]
        is_shared = (doc_ids > min_doc[run_ids]) | anchors["indexed"] & (
            doc_ids < max_doc[run_ids]
        )
        yield to_position_columns(anchors[is_shared & (anchors["at"] >= 0)])
        is_hot_candidate = counts >= MIN_CROWD
        routing_keys = bucket << 32 | anchors["hash"][starts[is_hot_candidate]].astype(
            np.int64
        )
        yield [pa.nulls(len(routing_keys)), routing_keys, counts[is_hot_candidate]]


def _broadcast_hot_keys(
    anchor_stats: DataFrame, pieces_per_shard: float
) -> Broadcast[np.ndarray]:
    """Broadcast the sorted routing keys of hot anchors, followed by a max-int64 sentinel."""
    count = F.col("values")[0]
    hot_keys = anchor_stats.filter(
        F.col("route").isNotNull() & (count > pieces_per_shard)
    )
    top_keys = (
        hot_keys.orderBy(count.desc()).limit(MAX_CROWDED).toArrow()["route"].to_numpy()
    )
    return anchor_stats.sparkSession.sparkContext.broadcast(
        np.sort(np.append(top_keys, 2**63 - 1))
    )


def _find_repeated_ranges(
    candidates: DataFrame, method: Method, routing: _Routing, wave: int
) -> DataFrame:
    """Find one wave's unmerged ``spans`` (``start << 32 | end``) per ``(doc_id, text_key)``."""

    def build_pieces(batches):
        hot_keys = routing.crowded.value
        for buffer in _coalesce_batches(
            _extract_pieces(batch, method, routing, wave)
            for batch in slice_batches(batches)
        ):
            duplicates, pieces = _split_duplicate_pieces(buffer)
            yield duplicates.columns
            for batch in slice_batches([pieces], column="piece"):
                routing_keys = batch["route"].to_numpy()
                is_hot = (
                    hot_keys[np.searchsorted(hot_keys, routing_keys)] == routing_keys
                )
                duplicates, exploded = _split_duplicate_pieces(
                    _explode_windows(batch.filter(is_hot), method)
                )
                non_hot = batch.filter(~is_hot)
                for output in (
                    duplicates,
                    *_deduplicate_pieces_within_text(exploded),
                    *_deduplicate_pieces_within_text(non_hot),
                ):
                    yield output.columns

    def compare_pieces(batches):
        buffer = []
        n_buffered = 0
        limit = 2 * SHARD_PIECES
        for batch in batches:
            yield _full_piece_ranges(
                batch.filter(batch["piece"].is_null()), method.window
            )
            buffer.append(batch.filter(batch["piece"].is_valid()))
            n_buffered += len(buffer[-1])
            if n_buffered > limit:
                duplicates, remaining = _split_duplicate_pieces(
                    pa.concat_batches(buffer)
                )
                yield _full_piece_ranges(duplicates, method.window)
                buffer = [remaining]
                n_buffered = len(remaining)
                limit = max(limit, 2 * len(remaining))
        for pieces in _split_by_lane(pa.concat_batches(buffer)):
            piece_idx, offset = method.repeated_windows(pieces)
            starts = run_starts((piece_idx << 32) + offset - np.arange(len(piece_idx)))
            n_windows = np.diff(starts, append=len(piece_idx))
            yield _build_ranges(
                pieces, piece_idx[starts], offset[starts], n_windows + method.window - 1
            )

    pieces = corpus.map_batches(candidates, build_pieces, _PIECE)
    shard = F.pmod(F.xxhash64("route"), F.lit(routing.shards))
    lane = F.pmod(F.hash("route"), F.lit(_LANES))
    pieces = pieces.withColumns({"route": shard, "lane": lane})
    schema = "doc_id long, text_key long, span long"
    ranges = corpus.map_shards(pieces, "route", routing.shards, compare_pieces, schema)
    spans_by_text = ranges.groupBy("doc_id", "text_key").agg(
        F.collect_set("span").alias("spans")
    )
    return corpus.store(spans_by_text)


def _split_by_lane(pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lanes = pieces["lane"].to_numpy()
    return (pieces.filter(lanes == lane) for lane in np.unique(lanes))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BUFFERED_PIECES:
            combined, buffer = pa.concat_batches(buffer), []
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _extract_pieces(
    batch: pa.RecordBatch, method: Method, routing: _Routing, wave: int
) -> pa.RecordBatch:
    """Extract the text covering all windows of each shared anchor assigned to ``wave``."""
    units = method.units(batch["text"])
    rows, positions = _elements(batch["values"])
    batch_positions = units.offsets[rows] + positions
    is_shared = np.zeros(units.offsets[-1], bool)
    # Rows with the same id receive each other's positions, which only adds candidates.
    is_shared[batch_positions[batch_positions < units.offsets[rows + 1]]] = True
    anchors = method.anchors(units)
    selected = np.flatnonzero(is_shared[units.offsets[anchors.row] + anchors.at])
    selected = selected[
        anchors.hash[selected].astype(np.uint32) % routing.waves == wave
    ]
    anchors = Anchors(*(values[selected] for values in anchors))
    starts = units.offsets[anchors.row] + anchors.first_window
    n_windows = anchors.last_window - anchors.first_window + 1
    return pa.record_batch(
        {
            "route": _compute_routing_keys(anchors.hash, routing.buckets),
            "doc_id": batch["doc_id"].take(anchors.row),
            "text_key": batch["text_key"].take(anchors.row),
            "start": anchors.first_window,
            "windows": n_windows,
            "lead": anchors.at - anchors.first_window,
            "indexed": anchors.indexed,
            "piece": units.cut(starts, starts + n_windows + method.window - 1),
            "echoes": pa.nulls(len(starts), pa.list_(pa.int32())),
        }
    )


def _replace(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.column_names}
    )


def _split_duplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split into later documents' copies of frequent pieces (with text nulled) and the rest."""
    content_ids = dense_ids(pieces["piece"])
    doc_ids = pieces["doc_id"].to_numpy()
    min_doc = np.full(len(content_ids), NO_DOCUMENT)
    np.minimum.at(min_doc, content_ids, doc_ids)
    is_duplicate = (np.bincount(content_ids)[content_ids] > FREQUENT) & (
        doc_ids > min_doc[content_ids]
    )
    duplicates = pieces.filter(is_duplicate)
    without_text = _replace(
        duplicates, route=duplicates["doc_id"], piece=pa.nulls(len(duplicates))
    )
    return without_text, pieces.filter(~is_duplicate)


def _deduplicate_pieces_within_text(pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Deduplicate pieces per text, storing each copy's offset from the kept one in ``echoes``."""
    group_ids = dense_ids(
        dense_ids(pieces["piece"]) << 32 | dense_ids(pieces["doc_id"])
    )
    has_duplicates = np.bincount(group_ids)[group_ids] > 1
    yield pieces.filter(~has_duplicates)
    pieces = pieces.filter(has_duplicates)
    group_ids = group_ids[has_duplicates]
    for name in ("text_key", "lead", "indexed"):
        group_ids = dense_ids(group_ids << 32 | dense_ids(pieces[name]))
    order = np.argsort(group_ids, kind="stable")
    counts = np.bincount(group_ids)
    first_idx = order[counts_to_offsets(counts)[:-1]]
    starts = pieces["start"].to_numpy()
    deltas = starts[order] - np.repeat(starts[first_idx], counts)
    copy_offsets = pa.LargeListArray.from_arrays(counts_to_offsets(counts), deltas)
    yield _replace(pieces.take(first_idx), echoes=copy_offsets)


def _explode_windows(pieces: pa.RecordBatch, method: Method) -> pa.RecordBatch:
    piece_idx, offset = expand_counts(pieces["windows"].to_numpy())
    exploded = pieces.take(piece_idx)
    units = method.units(pieces["piece"])
    starts = units.offsets[piece_idx] + offset
    content = units.cut(starts, starts + method.window)
    return _replace(
        exploded,
        route=Bytes(content).hashes().view(np.int64),
        start=exploded["start"].to_numpy() + offset,
        windows=np.ones_like(offset),
        lead=exploded["lead"].to_numpy() - offset,
        piece=content,
    )


def _build_ranges(
    pieces: pa.RecordBatch, piece: np.ndarray, offset, length: np.ndarray
) -> list:
    start = pieces["start"].to_numpy()[piece].astype(np.int64) + offset
    end = start + length
    copy_offsets = pieces["echoes"].take(piece)
    rows, deltas = _elements(copy_offsets)
    rows, copy_start, copy_end = _merge_ranges(
        rows, start[rows] + deltas, end[rows] + deltas
    )
    piece = np.append(piece, piece[rows])
    span = np.append(start, copy_start) << 32 | np.append(end, copy_end)
    return [pieces["doc_id"].take(piece), pieces["text_key"].take(piece), span]


def _full_piece_ranges(pieces: pa.RecordBatch, window: int) -> list:
    return _build_ranges(
        pieces, np.arange(len(pieces)), 0, pieces["windows"].to_numpy() + window - 1
    )


def _elements(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Explode a list array into row indices and values, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()


def _merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each group and return them in ascending order."""
    # Packing the group id into the upper 32 bits prevents merges across groups.
    starts = np.sort(group_ids << 32 | starts)
    ends = np.sort(group_ids << 32 | ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def _apply_removals(units: Bytes | Words, ranges: pa.Array) -> list:
    """Return each text's size, removed unit count, merged removed spans and remaining content."""
    row, packed = _elements(ranges)
    row, starts, ends = _merge_ranges(row, packed >> 32, packed & 0xFFFFFFFF)
    span_offsets = np.searchsorted(row, np.arange(len(ranges) + 1))
    boundaries = (units.offsets[row, None] + np.column_stack([starts, ends])).ravel()
    lengths = np.diff(boundaries, prepend=0, append=units.offsets[-1])
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return [
        np.diff(units.offsets),
        np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        pa.LargeListArray.from_arrays(span_offsets, spans),
        units.keep(np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)),
    ]
