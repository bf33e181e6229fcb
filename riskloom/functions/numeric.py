"""Numeric expressions with explicit handling of nulls and division by zero."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    least,
    lit,
    nullif,
    rint,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.conventions import MISSING_DATE_SENTINEL


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float
) -> Column:
    """Divide two columns, returning ``default`` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(float(default)))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def nullify_date_sentinel(column: str) -> Column:
    """Replace the missing-date sentinel in a day offset column with null."""
    return nullif(column, lit(MISSING_DATE_SENTINEL))


def row_mean_and_std(columns: Sequence[str]) -> tuple[Column, Column]:
    """Compute the row-wise mean and sample standard deviation, ignoring nulls.

    The mean is null if all values are null; the standard deviation is null with fewer than two non-null values.
    """
    values = [col(name) for name in columns]
    count = sum(value.isNotNull().cast("int") for value in values)
    mean = try_divide(sum(zeroifnull(value) for value in values), count)
    sum_of_squares = sum(zeroifnull(F.pow(value - mean, 2)) for value in values)
    return mean, when(count > 1, sqrt(try_divide(sum_of_squares, count - 1)))


def logistic(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def probability_bin(probability: Column, num_bins: int) -> Column:
    """Return the 1-based index among equal-width bins over [0, 1]. Only the last bin includes its upper edge.

    Floating-point multiplication can round across a bin edge, so the original value is compared to the nearest edge.
    """
    nearest_edge = rint(probability * num_bins)
    bin_index = when(
        probability >= nearest_edge / num_bins, nearest_edge + 1
    ).otherwise(nearest_edge)
    return when(
        probability.between(0.0, 1.0), least(bin_index, lit(num_bins)).cast("int")
    )
