"""Executor-side helpers that represent text batches as flat NumPy arrays of bytes or words."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels need a few dozen bytes of working memory per byte of text.
SLICE_BYTES = 2**20

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``target_bytes`` of ``column``.

    Rows are never split, so an oversized row produces a larger slice.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        if len(ends):
            step = ends[-1] // max(1, round(ends[-1] / target_bytes)) + 1
            for start, end in itertools.pairwise(
                [*run_starts(ends // step), len(ends)]
            ):
                yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return parent_idx, np.arange(len(parent_idx)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer ids, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes 64-bit values uniformly."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(symbols: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Compute a rolling hash of each full window of ``width`` symbols spaced ``stride`` apart.

    The symbols must already be well mixed.
    """
    n_windows = max(0, len(symbols) - (width - 1) * stride)
    hashes = np.zeros(n_windows, np.uint64)
    for start in range(0, width * stride, stride):
        hashes += symbols[start : start + n_windows]
        hashes *= np.uint64(_HASH_BASE)
    return hashes


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range using a single polynomial prefix sum."""
    powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers * (data + np.uint16(1)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(np.full(len(data) + 1, _INVERSE_HASH_BASE, np.uint64))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array delimited by ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Bytes:
    """A flat byte buffer of non-null texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def hashes(self) -> np.ndarray:
        """Return one hash per text."""
        return range_hashes(self.data, self.offsets[:-1], self.offsets[1:])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return copies of the given byte ranges, which may overlap."""
        return _extract_byte_ranges(self.data, starts, ends)

    def keep(self, mask: np.ndarray) -> pa.Array:
        """Filter each text to the bytes selected by ``mask``."""
        return binary_array(self.data[mask], counts_to_offsets(mask)[self.offsets])


class Words:
    """Texts split on ASCII whitespace; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        raw = Bytes(pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" "))
        is_space = (raw.data == 32) | (raw.data - np.uint8(9) < 5)
        after_word = np.concatenate([[False], ~is_space[:-1]])
        mask = ~is_space | after_word
        self.offsets = np.searchsorted(
            np.flatnonzero(is_space & after_word), raw.offsets
        )
        # Normalise whitespace so that every word is followed by exactly one space.
        self._data = np.where(is_space, np.uint8(32), raw.data)[mask]
        self._bounds = np.concatenate([[0], np.flatnonzero(self._data == 32) + 1])

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return range_hashes(self._data, self._bounds[:-1], self._bounds[1:])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range, joined by single spaces. Ranges must be non-empty."""
        return _extract_byte_ranges(
            self._data, self._bounds[starts], self._bounds[ends] - 1
        )

    def keep(self, mask: np.ndarray) -> pa.Array:
        """Filter each text to the words selected by ``mask``, joined by single spaces."""
        words = Bytes(binary_array(self._data, self._bounds).filter(pa.array(mask)))
        bounds = words.offsets[counts_to_offsets(mask)[self.offsets]]
        return words.cut(bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - 1))


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    sizes = ends - starts
    ranges = pa.LargeListViewArray.from_arrays(starts, sizes, pa.array(data))
    return binary_array(ranges.flatten().to_numpy(), counts_to_offsets(sizes))
