"""Bounded samples for fitting models."""

from pyspark.sql import DataFrame

from riskloom.llm.columns import uniform_hash

# Oversampling margin, so that the hash filter almost never returns too few rows.
SPARE_SHARE, SPARE_ROWS = 1.1, 300


def bounded_sample(df: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, ordered by hash.

    Rows are prefiltered on the hash, so that tasks emit about ``size`` rows in total rather than that many each.
    """
    if size < 1:
        raise ValueError(f"The sample size must be at least 1, not {size}")
    key_hash = uniform_hash(seed, key_col)
    fraction = (size * SPARE_SHARE + SPARE_ROWS) / max(df.count(), 1)
    return df.filter(key_hash < fraction).orderBy(key_hash, key_col).limit(size)
