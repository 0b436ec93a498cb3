"""Byte-level substring deduplication using difference-cover suffix sorting.

A corpus-wide suffix array would move every suffix through a dozen shuffles, although only
neighbours with a long common prefix matter. Instead, suffixes are partitioned by the minimiser of
that prefix, which keeps all such neighbours in the same shard (see ``repeats``). Each shard is then
sorted with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.llm import difference_cover
from rarelens.llm.repeats import NO_DOCUMENT, Anchors, remove_ranges, remove_repeats
from rarelens.llm.texts import (
    Bytes,
    binary_array,
    expand_counts,
    run_starts,
    mix64,
    window_hashes,
)

# Number of windows hashed per block, chosen to keep the arrays in the CPU cache.
_BLOCK_WINDOWS = 15_000


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, sharded: bool = True
) -> DataFrame:
    """Remove every ``length``-byte substring also found in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed spans, as half-open UTF-8 byte
    ranges) and ``kept_bytes``, which is binary because a span may split a multi-byte character.

    Substrings never cross document boundaries and are matched against the original input, not the
    deduplicated output. Repeats within a document are kept, and rows with the same id are not
    deduplicated against each other. Rows with a null id are excluded from matching. Null text is
    treated as empty, and long texts are not truncated.

    With ``sharded=False``, a single corpus-wide suffix array gives the same result at a much higher
    cost (see ``difference_cover``).
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    columns = "n_bytes", "kept_bytes binary"
    if sharded:
        return remove_repeats(docs, SuffixSorting(length), *columns)
    spans = F.expr(f"array(shiftleft(bigint(pos), 32) + pos + {length})")
    ranges = difference_cover.repeated_windows(docs, length).withColumn("spans", spans)
    return remove_ranges(docs, ranges, Bytes, *columns)


class SuffixSorting:
    units = Bytes

    def __init__(self, window: int):
        self.window = window
        # An anchor is about half a window long, rounded to whole 8-byte lanes.
        self._lanes = max(1, window // 16)
        self._choices = window - 8 * self._lanes + 1
        self.bytes_per_anchor = (self._choices + 1) / 2
        self.bytes_per_piece = window - 1 + self.bytes_per_anchor

    def anchors(self, texts: Bytes) -> Anchors:
        """Return each window's minimiser (lowest-hash substring), usually shared by neighbours."""
        padded = np.append(texts.data, np.zeros(self.window, np.uint8))
        block_starts = range(0, len(texts.data) + 1, _BLOCK_WINDOWS)
        minimisers = (self._minimisers(padded, start) for start in block_starts)
        hashes, positions, first, last = map(np.concatenate, zip(*minimisers))
        row = np.searchsorted(texts.offsets[1:-1], positions, side="right")
        text_start = texts.offsets[row]
        first = np.maximum(first, text_start)
        last = np.minimum(last, texts.offsets[row + 1] - self.window)
        in_bounds = first <= last
        minimisers = Anchors(
            hashes,
            row,
            positions - text_start,
            first - text_start,
            last - text_start,
            in_bounds,
        )
        return Anchors(*(values[in_bounds] for values in minimisers))

    def _minimisers(self, data: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
        """Return the hash, position, and first and last window of each minimiser in one block."""
        block = data[start : start + _BLOCK_WINDOWS + self.window - 1]
        lanes = np.ndarray(len(block) - 7, np.uint64, block, strides=1)
        hashes = window_hashes(mix64(lanes), self._lanes, stride=8)
        packed_keys = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        argmins = _sliding_minimum(packed_keys, self._choices).astype(np.uint32)
        first = run_starts(argmins)
        positions = argmins[first].astype(np.int64)
        last = np.append(first[1:], len(argmins)) - 1
        return hashes[positions], start + positions, start + first, start + last

    def repeated_windows(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes of a shard's distinct pieces, then compare adjacent prefixes."""
        doc_ids = pieces["doc_id"].to_numpy()
        encoded = pieces["piece"].dictionary_encode()
        content_ids = encoded.indices.to_numpy()
        distinct = Bytes(encoded.dictionary)
        sizes = np.diff(distinct.offsets)
        min_doc_by_content = np.full(len(sizes), NO_DOCUMENT)
        np.minimum.at(min_doc_by_content, content_ids, doc_ids)

        # A unique separator after each piece terminates comparisons, bounding the recursion depth.
        separators = 257 + np.arange(len(sizes))
        symbols = np.insert(
            distinct.data + np.int64(1), distinct.offsets[1:], separators
        )
        # Only suffixes with a full window before the separator can start a repeat.
        mask_lengths = np.column_stack(
            [sizes - self.window + 1, np.full(len(sizes), self.window)]
        )
        suffixes = build_suffix_array(
            symbols, np.tile([True, False], len(sizes)).repeat(mask_lengths.ravel())
        )
        suffix_content_ids = np.repeat(np.arange(len(sizes)), sizes + 1)[suffixes]
        starts = suffixes - suffix_content_ids

        prefix_bytes = sliding_window_view(distinct.data, self.window)[starts].ravel()
        prefixes = binary_array(prefix_bytes, np.arange(len(starts) + 1) * self.window)
        is_new_prefix = np.append(True, pc.not_equal(prefixes[1:], prefixes[:-1]))
        min_doc_by_prefix = np.minimum.reduceat(
            min_doc_by_content[suffix_content_ids], np.flatnonzero(is_new_prefix)
        )
        min_doc_by_position = np.empty(len(distinct.data), np.int64)
        min_doc_by_position[starts] = min_doc_by_prefix[np.cumsum(is_new_prefix) - 1]

        piece_idx, offset = expand_counts(pieces["windows"].to_numpy())
        is_repeated = (
            min_doc_by_position[distinct.offsets[content_ids[piece_idx]] + offset]
            < doc_ids[piece_idx]
        )
        return piece_idx[is_repeated], offset[is_repeated]


def build_suffix_array(
    symbols: np.ndarray, mask: np.ndarray | None = None
) -> np.ndarray:
    """Build the suffix array of a sequence of positive integers, optionally filtered by ``mask``."""
    n = len(symbols)
    mask = np.ones(n, bool) if mask is None else mask
    if n < 2:
        return np.flatnonzero(mask)
    text = np.append(symbols, [0, 0, 0])

    # Sort and rank the triples at the positions of the difference cover {1, 2} modulo 3.
    sample = np.append(np.arange(1, n + 1, 3), np.arange(2, n, 3))
    triples = _encode_composite_keys(text[:-2], text[1:-1], text[2:])[sample]
    order = _fast_argsort(triples)
    triple_ranks = np.empty_like(order)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)

    # Break ties by recursively sorting the suffixes of the rank sequence.
    needs_rank = np.zeros(n + 3, bool)
    for steps in range(3):
        needs_rank[steps : n + steps] |= mask
    if triple_ranks[order[-1]] < len(triple_ranks):
        order = build_suffix_array(triple_ranks, needs_rank[sample])
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)

    # Any two suffixes reach the sample within two steps, so its ranks can sort and merge the rest.
    def build_sort_keys(starts: np.ndarray, steps: int) -> np.ndarray:
        return _encode_composite_keys(
            *(text[step:][starts] for step in range(steps)), rank[steps:][starts]
        )

    sampled = sampled.compress(mask[sampled])
    unsampled = 3 * np.flatnonzero(mask[::3])
    unsampled = unsampled[_fast_argsort(build_sort_keys(unsampled, 1))]
    merge_positions = np.arange(len(unsampled))
    residue = sampled - sampled // 3 * 3
    for steps in (1, 2):
        sort_keys = build_sort_keys(
            np.append(unsampled, sampled.compress(residue == steps)), steps
        )
        merge_positions += np.searchsorted(
            sort_keys[len(unsampled) :], sort_keys[: len(unsampled)]
        )
    merged = np.full(len(unsampled) + len(sampled), -1)
    merged[merge_positions] = unsampled
    merged[np.flatnonzero(merged < 0)] = sampled
    return merged


def _encode_composite_keys(keys: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Encode non-negative integer columns as one key per row, preserving lexicographic order."""
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, using a plain sort (several times faster) if key and index fit in int64."""
    shift = len(keys).bit_length()
    if int(keys.max(initial=0)) << shift >= 2**63:
        return np.argsort(keys)
    return np.sort(keys << shift | np.arange(len(keys))) & (1 << shift) - 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
