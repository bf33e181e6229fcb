"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

# Regex character class contents: space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = r"\x20\x09-\x0D"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text")
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda evaluated: func(evaluated))[0]


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *columns), 11) / float(
        2**53
    )
