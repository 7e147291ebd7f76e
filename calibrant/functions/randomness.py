"""Deterministic pseudo-random numbers derived from a row's key.

``rand()`` depends on partitioning, so a recomputed task could move a row from calibration into
training. Hashing the key gives the same value on every run, for any row order and cluster size.
Each ``purpose`` salts the hash, giving an independent stream under the same seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

Key = str | Sequence[str]

TIE_BREAK_WIDTH = 1e-5


def shuffle_key(key: Key, seed: int, purpose: str) -> Column:
    """Return a seeded 64-bit hash that sorts distinct keys in pseudo-random order."""
    if seed is None:
        raise ValueError(f"A seed is required, so that the {purpose} can be repeated.")
    key_columns = [key] if isinstance(key, str) else key
    return xxhash64(lit(f"{seed}:{purpose}"), *key_columns)


def uniform(key: Key, seed: int, purpose: str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1) for each key."""
    return shiftrightunsigned(shuffle_key(key, seed, purpose), 11) / float(2**53)


def tie_break_noise(
    key: Key, seed: int, purpose: str = "noise", width: float = TIE_BREAK_WIDTH
) -> Column:
    """Return uniform jitter in [0, ``width``), small enough to reorder only nearly equal values."""
    return uniform(key, seed, purpose) * width
