"""Exact quantiles for groups too large for a single task, without a full sort.

The first pass builds a fine-grained log-scale histogram per group to find the buckets containing the target
ranks. The second pass ranks only the values in those buckets, across tasks. Typically well under 1% of values
are shuffled, and no task holds an entire group as it would with Spark's ``percentile``.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.actions import collect_summary
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import running_totals
from riskloom.sources.scratch import Workspace

MEDIAN = {"median": Fraction(1, 2)}
# Maps a finite ``value`` to an order-preserving bucket 0.2% wide. Doubles occupy at most 1.5 million buckets.
VALUE_BUCKET_SQL = (
    "if(value = 0, 0L, bigint(sign(value) * (ln(abs(value)) + 1000) * 500))"
)


def explode_numeric_values(
    df: DataFrame, array_sql: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode a SQL array of doubles into ``column_index`` and ``value`` rows; non-finite values become null."""
    # Projecting the array separately keeps downstream operators in one codegen loop, however wide the input.
    exploded_df = df.selectExpr(*group_cols, f"{array_sql} AS _values").selectExpr(
        *group_cols, "posexplode_outer(_values)"
    )
    finite_value_sql = "if(abs(col) < double('infinity'), col, NULL) AS value"
    return exploded_df.filter("pos IS NOT NULL").selectExpr(
        *group_cols, "pos AS column_index", finite_value_sql
    )


def explode_weighted_values(df: DataFrame, array_sql: str) -> DataFrame:
    """Like :func:`explode_numeric_values` for equal-length arrays, but with per-batch value counts as ``weight``.

    There is no shuffle, so a value may appear in several rows. Materialize the result if it is reused: it is far
    cheaper to scan than hundreds of columns.
    """
    arrays_df = df.selectExpr(f"{array_sql} AS _values")
    return arrays_df.mapInArrow(
        _count_batch_values, "column_index int, value double, weight bigint"
    )


def _count_batch_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for arrays in (batch.column(0).drop_null() for batch in batches):
        if not len(flat_values := arrays.flatten()):
            continue
        # Adding zero normalizes -0.0 to 0.0, matching Spark.
        values = np.add(
            flat_values.to_numpy(zero_copy_only=False).reshape(len(arrays), -1).T,
            0.0,
            order="C",
        )
        values[~np.isfinite(values)] = np.inf
        values.sort(axis=1)
        is_run_start = np.ones(values.shape, bool)
        is_run_start[:, 1:] = values[:, 1:] != values[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        distinct_values = values.ravel()[run_starts]
        yield pa.record_batch(
            {
                "column_index": (run_starts // len(arrays)).astype(np.int32),
                "value": pa.array(distinct_values, mask=np.isinf(distinct_values)),
                "weight": np.diff(run_starts, append=values.size),
            }
        )


def column_medians(df: DataFrame, array_sql: str) -> dict[int, float]:
    """Compute the exact median for each array index that has finite values, scanning the input once."""
    with Workspace(df.sparkSession, "medians") as workspace:
        medians_df = exact_quantiles(
            workspace.store(explode_weighted_values(df, array_sql)),
            ["column_index"],
            MEDIAN,
            weight="weight",
        )
        return dict(collect_summary(medians_df, "columns"))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    levels: Mapping[str, Fraction],
    impute_median: bool = False,
    weight: str = "1",
) -> DataFrame:
    """Return linearly interpolated quantiles: one row per group with a non-null ``value``, one column per level.

    Nulls are ignored, or imputed with the median of the non-null values if ``impute_median`` is set. ``weight``
    is a SQL expression for each row's frequency weight.
    """
    rank_aliases: dict[str, str] = {}

    def observed_value_sql(rank: str) -> str:
        return rank_aliases.setdefault(rank, f"_at_{len(rank_aliases)}")

    def imputed_value_sql(rank: str) -> str:
        # Imputed medians sort to the middle and shift the ranks of larger values by the null count.
        median = _interpolation_sql(Fraction(1, 2), "_known", observed_value_sql)
        return f"least(greatest({median}, {observed_value_sql(f'{rank} - _nulls')}), {observed_value_sql(rank)})"

    count_sql, value_at = (
        ("(_known + _nulls)", imputed_value_sql)
        if impute_median
        else ("_known", observed_value_sql)
    )
    quantile_exprs = [
        f"{_interpolation_sql(level, count_sql, value_at)} AS {name}"
        for name, level in levels.items()
    ]
    return _order_statistics(df, group_cols, rank_aliases, weight).selectExpr(
        *group_cols, *quantile_exprs
    )


def _interpolation_sql(level: Fraction, count_sql: str, value_at) -> str:
    """Build SQL that interpolates a quantile. Ranks use integer arithmetic, so they are exact at any row count."""
    scaled_rank = f"({count_sql} - 1) * {level.numerator}"
    denominator = level.denominator
    lower = value_at(f"{scaled_rank} DIV {denominator}")
    upper = value_at(f"({scaled_rank} + {denominator - 1}) DIV {denominator}")
    return f"({lower} + ({upper} - {lower}) * ({scaled_rank} % {denominator} / {denominator}))"


def _order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_aliases: Mapping[str, str],
    weight: str,
) -> DataFrame:
    """Return the value at each zero-based ascending rank, given as SQL over the ``_known`` and ``_nulls`` counts."""
    bucketed_df = df.selectExpr(
        *group_cols, "value", f"{VALUE_BUCKET_SQL} AS _band", f"{weight} AS _weight"
    )
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    bucket_counts_df = bucketed_df.groupBy(*group_cols, "_band").agg(
        expr("sum(nvl2(value, _weight, 0)) AS _rows"), expr("sum(_weight) AS _cells")
    )
    histogram_df = bucket_counts_df.selectExpr(
        "* EXCEPT (_cells)",
        f"sum(_rows) OVER ({group_window} ORDER BY _band) - _rows AS _before",
        f"sum(_rows) OVER ({group_window}) AS _known",
        f"sum(_cells - _rows) OVER ({group_window}) AS _nulls",
    )
    contains_target_rank = " OR ".join(
        f"{rank} BETWEEN _before AND _before + _rows - 1" for rank in rank_aliases
    )
    candidates_df = Lookup.of_few(
        histogram_df.filter(contains_target_rank).drop("_rows"), [*group_cols, "_band"]
    ).join(bucketed_df, "inner")

    value_counts_df = candidates_df.groupBy(*candidates_df.drop("_weight").columns).agg(
        expr("sum(_weight) AS count")
    )
    ranked_df = running_totals(
        value_counts_df, [*group_cols, "_band"], ["value"], ["count"]
    )
    agg_exprs = [
        f"min(value) FILTER (WHERE {rank} - _before BETWEEN count_running - count AND count_running - 1) AS {alias}"
        for rank, alias in rank_aliases.items()
    ]
    return ranked_df.groupBy(*group_cols, "_known", "_nulls").agg(*map(expr, agg_exprs))
