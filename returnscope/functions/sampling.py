"""Seeded, partition-independent random draws.

A draw is a hash of (seed, attribute name, row key), so the same seed and
input give the same values whatever the partitioning, retries or executor
losses; nothing depends on row order or on ``rand()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def seeded_hash(seed: int, salt: str, keys: list[Column | str]) -> Column:
    """64-bit hash of the seed, an attribute name and the row key."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)


def seeded_uniform(seed: int, salt: str, keys: list[Column | str]) -> Column:
    """A value in [0, 1) drawn per row."""
    bits = seeded_hash(seed, salt, keys).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / float(1 << 53)


def seeded_index(seed: int, salt: str, keys: list[Column | str], size: Column) -> Column:
    """An index in [0, size) drawn per row, every index equally likely."""
    return F.pmod(seeded_hash(seed, salt, keys), size)
