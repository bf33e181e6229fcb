"""Reproducible random ordering and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.conventions import DEFAULT_SEED


def shuffled_order(key: str, seed: int) -> list[str]:
    """Return SQL sort keys that order rows by a seeded hash of a unique key, independent of file layout."""
    return [f"xxhash64({int(seed)}L, {key})", key]


def seeded_sample(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly, or all if there are fewer. Each task keeps only its top ``size`` rows."""
    if size < 1:
        raise ValueError(f"The sample size must be at least 1, not {size}")
    return df.orderBy(*map(expr, shuffled_order(key, seed))).limit(size)
