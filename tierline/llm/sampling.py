"""Deterministic hash-based sampling that is independent of partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def hash_to_uniform(*key_cols: str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(*key_cols), lit(1 << 52)) / (1 << 52)


def sample_bottom_k(
    df: DataFrame, k: int, total_rows: int, *key_cols: str
) -> DataFrame:
    """Return the ``k`` rows out of ``total_rows`` with the lowest ``hash_to_uniform`` value.

    A limit alone would send ``k`` rows from every partition to a single task, so rows that hash
    well above the expected cutoff are filtered out first.
    """
    return (
        df.filter(hash_to_uniform(*key_cols) * total_rows < 2 * k + 64)
        .orderBy(hash_to_uniform(*key_cols))
        .limit(k)
    )
