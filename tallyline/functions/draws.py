"""Deterministic hash-based sampling.

Random values are derived by hashing a seed and a key. Unlike ``rand`` and ``sample``, this does not depend on
partitioning or row order, so a task retried after an executor loss samples the same rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lot(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniformly distributed bigint."""
    return F.xxhash64(F.lit(seed), *key_cols)


def is_sampled(percentage: int, seed: int, *key_cols: Column | str) -> Column:
    """Return a predicate that selects each distinct key with probability `percentage` / 100."""
    return F.pmod(lot(seed, *key_cols), F.lit(100)) < percentage
