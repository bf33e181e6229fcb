"""Running totals and row numbers over groups of any size.

A window partitioned only by group sorts the whole group in one task. Here the rows are range-partitioned by
group and sort keys, which splits a large group into consecutive slices of similar size. Values are then
accumulated within each partition, and an offset table with one row per slice accounts for the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.lookup import Lookup
from riskloom.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    with_next: bool = False,
) -> DataFrame:
    """Add ``<value>_running`` (including the current row) and ``<value>_total`` within each group.

    ``order_by`` lists ascending SQL sort expressions that must leave no ties within a group. ``value_cols`` must be
    numeric and non-null; only integer sums are exact. ``with_next`` also adds ``<value>_next``, the value
    in the group's next row.
    """
    sorted_df = _materialize_sorted_partitions(df, group_cols, order_by)
    agg_exprs = []
    offset_exprs = []
    local_exprs = []
    output_exprs = []
    partition_window = "PARTITION BY _part ORDER BY _place"
    for name in value_cols:
        group_running_sum = (
            f"sum({name}) OVER ({_partition_by_clause(group_cols)} ORDER BY _part)"
        )
        agg_exprs.append(f"sum({name}) AS {name}")
        offset_exprs += [
            f"{group_running_sum} - sum({name}) OVER ({partition_window}) AS _{name}_offset",
            f"sum({name}) OVER ({_partition_by_clause(group_cols)}) AS {name}_total",
        ]
        local_exprs.append(
            f"sum({name}) OVER ({partition_window} ROWS UNBOUNDED PRECEDING) AS _{name}_here"
        )
        output_exprs += [
            f"_{name}_here + _{name}_offset AS {name}_running",
            f"{name}_total",
        ]
        if with_next:
            agg_exprs.append(f"min_by({name}, _place) AS _{name}_first")
            offset_exprs.append(
                f"lead(_{name}_first) OVER ({_partition_by_clause(group_cols)} ORDER BY _part) AS _{name}_beyond"
            )
            local_exprs.append(
                f"lead({name}) OVER ({partition_window}) AS _{name}_following"
            )
            output_exprs.append(
                f"if(_place = _last, _{name}_beyond, _{name}_following) AS {name}_next"
            )
    slices_df = sorted_df.groupBy("_part", *group_cols).agg(
        *map(expr, ["max(_place) AS _place", *agg_exprs])
    )
    offset_lookup = Lookup.of_few(
        slices_df.selectExpr("_part", *group_cols, "_place AS _last", *offset_exprs),
        ["_part", *group_cols],
    )
    # The window requires a shuffle; repartitioning by partition ID keeps tasks as balanced as the range partitions.
    local_totals_df = sorted_df.repartitionById(
        max(sorted_df.rdd.getNumPartitions(), 1), "_part"
    ).selectExpr("*", *local_exprs)
    return offset_lookup.join(local_totals_df, "inner").selectExpr(
        *df.columns, *output_exprs
    )


def row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a one-based ``row_number`` and ``group_rows`` per group. See :func:`running_totals` for ``order_by``."""
    sorted_df = _materialize_sorted_partitions(df, group_cols, order_by)
    slices_df = sorted_df.groupBy("_part", *group_cols).agg(
        expr("count(*) AS _rows"), expr("min(_place) AS _first")
    )
    offsets_df = slices_df.selectExpr(
        "_part",
        *group_cols,
        f"sum(_rows) OVER ({_partition_by_clause(group_cols)} ORDER BY _part) - _rows - _first + 1 AS _offset",
        f"sum(_rows) OVER ({_partition_by_clause(group_cols)}) AS group_rows",
    )
    joined_df = Lookup.of_few(offsets_df, ["_part", *group_cols]).join(
        sorted_df, "inner"
    )
    return joined_df.selectExpr(
        *df.columns, "_place + _offset AS row_number", "group_rows"
    )


def _materialize_sorted_partitions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID ``_part`` and a per-partition sequence ``_place``.

    Range boundaries are sampled, so the result is materialized to stay consistent across readers and task retries.
    """
    sort_keys = [expr(key) for key in (*group_cols, *order_by)]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )


def _partition_by_clause(group_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
