"""Repeatable hashing for sampling and hold-out splits.

``h(s)`` is the first 8 hex digits of the MD5 of ``s`` (UTF-8) read as an
unsigned 32-bit integer.  Sampling on ``h(seed:key)`` instead of ``rand()``
gives the same rows whatever the partitioning, on every re-run and after a
lost executor recomputes a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_32 = 4294967296


def h32(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("long")


def seeded_h32(seed: int, key: Column | str) -> Column:
    """``h(seed + ':' + key)`` with the seed written in decimal."""
    key = F.col(key) if isinstance(key, str) else key
    return h32(F.concat(F.lit(f"{seed}:"), key))


def in_fraction(seed: int, key: Column | str, fraction: float) -> Column:
    """Bernoulli membership test: ``h(seed:key) < fraction * 2^32``."""
    return seeded_h32(seed, key) < F.lit(fraction * TWO_32)


def in_holdout(key: Column | str, share: float = 0.2, seed: int = 0) -> Column:
    """Hold-out membership: ``h(seed:key) >= (1 - share) * 2^32``."""
    return seeded_h32(seed, key) >= F.lit((1.0 - share) * TWO_32)


def fingerprint(df: DataFrame, *cols: Column | str) -> str:
    """A name for the rows of ``df``, whatever their order: their count and two sums of 64-bit hashes."""
    sums = [F.sum(F.xxhash64(*cols, F.lit(salt)).cast("decimal(20,0)")) for salt in (0, 1)]
    return ":".join(str(value) for value in df.agg(F.count(F.lit(1)), *sums).head())
