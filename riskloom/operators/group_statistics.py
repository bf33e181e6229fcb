"""Compute the mean, exact median, minimum, maximum and sample standard deviation of many measures per key.

An exact median requires ordered values. Regular groups are sorted in memory after one shuffle. Skewed groups
above a row limit, such as pooled accounts or the null key, are detected first and never collected into one task:
their moments are merged from partial aggregates, and their medians are computed by distributed selection.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.operators.frames import union_all
from riskloom.operators.lookup import Lookup
from riskloom.operators.quantiles import MEDIAN, exact_quantiles, explode_numeric_values

STATISTICS = ("mean", "median", "min", "max", "std")
GROUP_LIMIT_SETTING = "spark.riskloom.groups.maxRowsInMemory"
DEFAULT_GROUP_LIMIT = 100_000

# Statistics of a sorted array. Summing in sorted order makes the results independent of input row order.
_SORTED_VALUES_STATS_SQL = """sorted -> aggregate(
    sorted, 0D, (total, x) -> total + x,
    total -> transform(
        array(if(get(sorted, 0) = get(sorted, size(sorted) - 1), sorted[0], try_divide(total, size(sorted)))),
        mean -> array(
            mean,
            (get(sorted, int((size(sorted) - 1) / 2)) + get(sorted, int(size(sorted) / 2))) / 2,
            get(sorted, 0),
            get(sorted, size(sorted) - 1),
            aggregate(
                sorted, 0D, (squares, x) -> squares + pow(x - mean, 2D),
                squares -> if(size(sorted) > 1, sqrt(squares / (size(sorted) - 1)), NULL))))[0])"""
# Statistics of a 0/1 measure, derived from its count of ones and the group's row count, ``size``.
_FLAG_STATS_SQL = """ones -> array(
    ones / size, (sign(2 * ones - size) + 1) / 2, double(ones = size), double(ones > 0),
    sqrt(try_divide(ones / size * (size - ones), size - 1)))"""


@dataclass(frozen=True)
class AggregationSpec:
    """Aggregations to compute per key, as mappings from output name to SQL expression.

    Each entry in ``measures`` produces ``<name>_<statistic>`` columns over its non-null values. Measures listed
    in ``flags`` are predicates, treated as 1 if true and 0 otherwise; their statistics are derived from a count,
    without sorting. ``counts`` counts rows matching a predicate, and ``distinct_counts`` counts distinct
    non-null values.
    """

    measures: Mapping[str, str]
    flags: Collection[str] = ()
    counts: Mapping[str, str] = field(default_factory=dict)
    distinct_counts: Mapping[str, str] = field(default_factory=dict)

    @property
    def amounts(self) -> dict[str, str]:
        return {
            name: f"double({expr})"
            for name, expr in self.measures.items()
            if name not in self.flags
        }

    def unpacked(self, packed_col: str = "packed") -> dict[str, str]:
        """Map each output name to the SQL that extracts it from the struct built by :func:`packed_statistics`."""
        measure_index = {
            name: index for index, name in enumerate([*self.amounts, *self.flags])
        }
        stat_exprs = {
            f"{name}_{statistic}": f"{packed_col}.statistics[{measure_index[name] * len(STATISTICS) + offset}]"
            for name in self.measures
            for offset, statistic in enumerate(STATISTICS)
        }
        count_exprs = {
            name: f"{packed_col}.counts[{index}]"
            for index, name in enumerate(self.counts)
        }
        distinct_count_exprs = {
            name: f"{packed_col}.variety[{index}]"
            for index, name in enumerate(self.distinct_counts)
        }
        return count_exprs | stat_exprs | distinct_count_exprs

    def selection(self, packed_col: str = "packed") -> list[str]:
        return [f"{expr} AS {name}" for name, expr in self.unpacked(packed_col).items()]


def group_statistics(df: DataFrame, key: str, spec: AggregationSpec) -> DataFrame:
    """Return one row per key with the aggregates defined in ``spec``. Null keys form a single group."""
    return packed_statistics(df, key, spec).selectExpr(key, *spec.selection())


def find_skewed_keys(df: DataFrame, key: str) -> Lookup:
    """Find the keys whose row count exceeds the in-memory group limit. Only the key column is read."""
    limit = int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))
    return Lookup.of_few(
        df.groupBy(key).count().filter(f"count > {limit}").select(key), [key]
    )


def packed_statistics(
    df: DataFrame, key: str, spec: AggregationSpec, skewed_keys: Lookup | None = None
) -> DataFrame:
    """Compute :func:`group_statistics` as a single ``packed`` struct column, which is much cheaper to plan and join.

    Pass ``skewed_keys`` if the result of :func:`find_skewed_keys` can be obtained more cheaply elsewhere.
    """
    skewed_keys = skewed_keys or find_skewed_keys(df, key)
    regular_df = skewed_keys.join(df, "left_anti") if skewed_keys.row_count else df
    # Shuffle the narrow rows before aggregating, because partial value lists would be larger than their input rows.
    aggregated_df = _aggregate_regular_groups(regular_df.repartition(key), [key], spec)
    if skewed_keys.row_count:
        aggregated_df = union_all(
            [
                aggregated_df,
                _aggregate_skewed_groups(skewed_keys.join(df, "left_semi"), key, spec),
            ]
        )
    return pack_groups(aggregated_df, [key])


def colocated_statistics(
    df: DataFrame, keys: Sequence[str], spec: AggregationSpec
) -> DataFrame:
    """Compute :func:`packed_statistics` for data with no skewed keys, avoiding a shuffle if partitioned by key."""
    return pack_groups(_aggregate_regular_groups(df, keys, spec), keys)


def pack_groups(aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the ``packed`` struct from per-group aggregates.

    Expects the :func:`count_expressions` columns, ``variety`` (distinct counts) and ``amounts`` (measure statistics).
    """
    stats_expr = (
        f"flatten(concat(amounts, transform(flags, {_FLAG_STATS_SQL}))) AS statistics"
    )
    return aggregated_df.selectExpr(
        *keys, f"struct(counts, variety, {stats_expr}) AS packed"
    )


def _aggregate_regular_groups(
    df: DataFrame, keys: Sequence[str], spec: AggregationSpec
) -> DataFrame:
    sorted_values = typed_array_sql(
        "array<double>", "sort_array(collect_list({}))", spec.amounts.values()
    )
    distinct_counts = typed_array_sql(
        "bigint", "size(collect_set({}))", spec.distinct_counts.values()
    )
    agg_exprs = [
        *count_expressions(spec),
        f"transform({sorted_values}, {_SORTED_VALUES_STATS_SQL}) AS amounts",
        f"{distinct_counts} AS variety",
    ]
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _aggregate_skewed_groups(
    df: DataFrame, key: str, spec: AggregationSpec
) -> DataFrame:
    moments = typed_array_sql(
        "array<double>",
        "array(mean({0}), min({0}), max({0}), std({0}))",
        spec.amounts.values(),
    )
    distinct_counts = typed_array_sql(
        "bigint", "count(DISTINCT {})", spec.distinct_counts.values()
    )
    agg_exprs = [
        *count_expressions(spec),
        f"{moments} AS moments",
        f"{distinct_counts} AS variety",
    ]
    aggregated_df = df.groupBy(key).agg(*map(F.expr, agg_exprs))

    exploded_df = explode_numeric_values(
        df, typed_array_sql("double", "{}", spec.amounts.values()), [key]
    )
    medians_by_index = F.expr(
        "map_from_entries(collect_list(struct(column_index, median))) AS medians"
    )
    medians_df = (
        exact_quantiles(exploded_df, [key, "column_index"], MEDIAN)
        .groupBy(col(key).alias("owner"))
        .agg(medians_by_index)
    )
    stats_expr = (
        "transform(moments, (others, index) -> array_insert(others, 2, medians[index]))"
    )
    joined_df = aggregated_df.join(medians_df, F.expr(f"{key} <=> owner"), "left")
    return joined_df.selectExpr(
        "* EXCEPT (moments, owner, medians)", f"{stats_expr} AS amounts"
    )


def count_expressions(spec: AggregationSpec) -> list[str]:
    return [
        "count(*) AS size",
        f"{typed_array_sql('bigint', 'count_if({})', spec.counts.values())} AS counts",
        f"{typed_array_sql('bigint', 'count_if({})', (spec.measures[name] for name in spec.flags))} AS flags",
    ]


def typed_array_sql(element_type: str, template: str, exprs) -> str:
    return f"cast(array({', '.join(map(template.format, exprs))}) AS array<{element_type}>)"
