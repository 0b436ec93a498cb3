"""Order MinHash sketches (Marçais et al., 2019) of texts as sequences of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rarelens.llm.texts import (
    Words,
    expand_counts,
    counts_to_offsets,
    run_starts,
    mix64,
    window_hashes,
)


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch texts as sequences of shingles, each made of ``shingle`` consecutive words.

    Two texts are similar if ``1 - edit distance / max length``, measured in shingles, is at least
    ``threshold``. Each of the ``sketches`` hash functions selects the ``picks`` shingles with the
    smallest hashes, and the sketch is those shingles in text order. Sketches match only if they
    have the same shingles in the same order, which is likely only at a small edit distance.

    With the defaults, a pair at the threshold matches on about 30% of the sketches and has a false
    negative probability of about 1e-7; for texts of under a dozen words it is at most 1e-4.
    """

    threshold: float = 0.8
    shingle: int = 5
    picks: int = 3
    sketches: int = 48
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle, self.picks, self.sketches) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all counts be at least 1"
            )

    def allowed_edits(self, max_length):
        """Return the unrounded edit distance limit, given the longer text's shingle count."""
        return max_length * (1 - self.threshold) + 1e-6

    def shingles(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and counts for the texts ``words[offsets[i]:offsets[i + 1]]``.

        An empty text, or one shorter than a shingle, is padded to a single shingle.
        """
        padded = np.insert(mix64(words), np.repeat(offsets[1:], self.shingle), 0)
        sizes = np.maximum(np.diff(offsets) - self.shingle + 1, 1)
        row, pos = expand_counts(sizes)
        return (
            window_hashes(padded, self.shingle)[
                offsets[row] + self.shingle * row + pos
            ],
            sizes,
        )

    def sketch(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a row of sketch hashes per text, repeating its first shingle if it has too few."""
        labelled = label_occurrences(shingles, sizes)
        starts = counts_to_offsets(sizes)[:-1]
        high_bits = labelled << np.uint64(32)
        positions = np.arange(len(labelled), dtype=np.uint64)
        multipliers = mix64(
            np.arange(1, self.sketches + 1) + (self.seed << 32)
        ) | np.uint64(1)
        min_positions = np.empty((self.picks, len(sizes), self.sketches), np.uint32)
        sort_keys = np.empty_like(high_bits)
        for j, multiplier in enumerate(multipliers):
            np.multiply(high_bits, multiplier, out=sort_keys)
            sort_keys |= positions
            for selected in min_positions:
                selected[:, j] = np.minimum.reduceat(sort_keys, starts)
                sort_keys[selected[:, j]] |= np.uint64(0xFFFFFFFF << 32)
        sketch_hashes = multipliers
        for selected in np.sort(min_positions, axis=0):
            sketch_hashes = mix64(sketch_hashes + labelled[selected])
        return sketch_hashes.view(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of lower-cased word hashes and each text's offsets into it."""
    words = Words(pc.utf8_lower(texts))
    return words.hashes(), words.offsets


def label_occurrences(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each item with its occurrence index within its text, so that repeats are distinct."""
    hashes = mix64(items)
    shift = np.uint64(len(items).bit_length())
    salted = hashes + np.repeat(mix64(np.arange(len(sizes))), sizes)
    sorted_keys = np.sort(salted << shift | np.arange(len(items), dtype=np.uint64))
    _, occurrence = expand_counts(
        np.diff(run_starts(sorted_keys >> shift), append=len(items))
    )
    repeats = np.flatnonzero(occurrence)
    positions = sorted_keys[repeats] & (np.uint64(1) << shift) - np.uint64(1)
    hashes[positions] = mix64(hashes[positions] + occurrence[repeats].astype(np.uint64))
    return hashes
