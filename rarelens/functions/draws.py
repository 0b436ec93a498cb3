"""Deterministic random values derived from a seed and a row's keys.

``rand(seed)`` depends on partitioning, so its values can change with task retries or cluster size.
Hashing the keys avoids this. ``salt`` separates independent uses of the same seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarelens.functions.columns import as_column

DEFAULT_SEED = 2024


def _bits(seed: int, salt: str, keys: tuple[Column | str, ...]) -> Column:
    hash_inputs = [as_column(key).cast("long") for key in (F.lit(seed), *keys)]
    return F.xxhash64(F.lit(salt), *hash_inputs)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) per combination of integer ``keys``."""
    return (F.shiftrightunsigned(_bits(seed, salt, keys), 12) + 0.5) / float(2**52)


def uniform_index(size: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform integer in ``1..size`` per combination of integer ``keys``."""
    return F.pmod(_bits(seed, salt, keys), F.lit(size)) + 1
