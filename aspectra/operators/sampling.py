"""Repeatable sampling by key hash.

``DataFrame.sample`` and ``rand()`` depend on how rows are split into
partitions, so a re-run (or a recomputed partition) can pick other rows.
These samplers decide membership from a hash of the key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.hashing import in_fraction, seeded_h32


def sample_fraction(df: DataFrame, key: str, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Bernoulli sample by key: all rows of a kept key are kept."""
    return df.where(in_fraction(seed, F.col(key), fraction))


def sample_keys(df: DataFrame, key: str, n: int = 5000, seed: int = 0) -> DataFrame:
    """The ``n`` distinct keys with the smallest ``h(seed:key)``, ties to the smaller key.

    A distributed top-n: each task keeps its ``n`` best keys before the final
    merge, so memory is bounded by the sample size, not by the table.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.orderBy(seeded_h32(seed, F.col(key)), F.col(key)).limit(n)


def sample_n(df: DataFrame, key: str, n: int = 5000, seed: int = 0) -> DataFrame:
    """Every row of the ``n`` sampled keys (repeats and versions included)."""
    kept = sample_keys(df, key, n, seed)
    return df.join(kept, key, "left_semi")
