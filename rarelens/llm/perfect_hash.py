"""Minimal perfect hashing of digests using cascaded bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into twice as many bits and keeps those with no collision. A
key's slot is the rank of its bit, so n keys map to slots 0 to n - 1, using about 3.3 bits per key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rarelens.llm.texts import Bytes, mix64

DIGEST_BYTES = 32


class PerfectHash(NamedTuple):
    level_sizes: list[int]
    bits: bytes

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. Digests outside the key set get -1 or an arbitrary slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        rank = np.cumsum(bits) - 1
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(digests[pending], level, size)
            is_set = bits[positions]
            slots[pending[is_set]] = rank[positions[is_set]]
            pending, offset = pending[~is_set], offset + size
        return slots


def build_perfect_hash(digests: np.ndarray) -> PerfectHash:
    """Build a perfect hash from distinct digests in the format returned by ``as_uint64_lanes``."""
    levels = []
    while len(digests):
        size = 8 * (len(digests) // 4 + 1)
        positions = _hash_positions(digests, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        digests = digests[~levels[-1][positions]]
    bits = b"".join(np.packbits(level).tobytes() for level in levels)
    return PerfectHash([len(level) for level in levels], bits)


def as_uint64_lanes(digests: pa.Array) -> np.ndarray:
    """View single or concatenated binary digests as a matrix with four 64-bit lanes per digest."""
    return Bytes(digests).data.view(np.uint64).reshape(-1, DIGEST_BYTES // 8)


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(digests), level + 1, np.uint64)
    for lane in digests.T:
        hashes = mix64(mix64(hashes) ^ lane)
    return (hashes % np.uint64(size)).astype(np.int64)
