"""Build the feature matrix, its manifest and join coverage summaries."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from riskloom.conventions import APPLICANT_ID_COL, SPLIT_COL, TARGET_COL
from riskloom.features.application import engineer_applications
from riskloom.features.blocks import APPLICANT_BLOCKS
from riskloom.features.history import build_block_summary, packed_block
from riskloom.functions.sql_text import quoted
from riskloom.operators.actions import (
    collect_summary,
    run_concurrently,
    map_concurrently,
)
from riskloom.operators.frames import union_all
from riskloom.operators.group_statistics import AggregationSpec
from riskloom.operators.lookup import Lookup
from riskloom.quality.matrix_contract import leaky_names
from riskloom.quality.profile import filled_counts
from riskloom.sources.outputs import Outputs

MATRIX_FILENAME = "feature_matrix.parquet"


class PackedBlock(NamedTuple):
    """Per-applicant features in the ``packed`` column, with an optional separate lookup for pooled accounts."""

    module: str
    rows: DataFrame
    summary: AggregationSpec
    pooled: Lookup | None = None


def build_feature_matrix(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build all features for every training and test application from the eight raw tables.

    Applicants with no records in a history table get nulls in all of that block's columns. Each aggregated block
    is partitioned by applicant and has one row per applicant, so the joins cannot be skewed.
    """
    train_df = tables["application_train"]
    test_df = tables["application_test"]
    applications, *block_results = run_concurrently(
        train_df.sparkSession,
        partial(engineer_applications, train_df, test_df),
        *(partial(packed_block, block, tables) for block in APPLICANT_BLOCKS),
    )
    return join_blocks(
        applications,
        [
            PackedBlock(block.module, *result)
            for block, result in zip(APPLICANT_BLOCKS, block_results)
        ],
    )


def join_blocks(applications: DataFrame, blocks: Sequence[PackedBlock]) -> DataFrame:
    """Left-join all blocks to the applications. Raise if column names are duplicated or suggest target leakage."""
    matrix, columns = applications, {
        name: quoted(name)
        for name in (SPLIT_COL, APPLICANT_ID_COL, TARGET_COL, *applications.columns)
    }
    for block in blocks:
        features = block.summary.unpacked(f"_{block.module}")
        if duplicate_columns := sorted(columns.keys() & features.keys()):
            raise ValueError(
                f"The {block.module} block would repeat the columns {duplicate_columns}"
            )
        columns |= features
        matrix = matrix.join(
            block.rows.withColumnRenamed("packed", f"_{block.module}"),
            APPLICANT_ID_COL,
            "left",
        )
    for module, _, _, pooled in blocks:
        if pooled is not None:
            joined_df = replace(
                pooled, table=pooled.table.withColumnRenamed("packed", "_pooled")
            ).join(matrix)
            matrix = joined_df.withColumn(
                f"_{module}", coalesce(f"_{module}", "_pooled")
            ).drop("_pooled")
    if leakage_columns := leaky_names(columns):
        raise ValueError(f"These columns may leak the label: {leakage_columns}")
    return matrix.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
    )


def write_feature_matrix(
    tables: Mapping[str, DataFrame], outputs: Outputs
) -> DataFrame:
    """Write :func:`build_feature_matrix` output partitioned by split, producing both matrices in one pass."""
    return outputs.parquet(MATRIX_FILENAME, build_feature_matrix(tables), SPLIT_COL)


def manifest(matrix: DataFrame) -> DataFrame:
    """Return each column's source module, data type and null fraction (training rows only for the target)."""
    name = col("column_name")
    module = when(name == APPLICANT_ID_COL, "identifier").when(
        name == TARGET_COL, "target"
    )
    for block in APPLICANT_BLOCKS:
        module = module.when(name.startswith(block.prefix), block.module)
    counts_df = filled_counts(matrix, scopes={TARGET_COL: f"{SPLIT_COL} = 'train'"})
    return counts_df.filter(name != SPLIT_COL).select(
        name.alias("feature_name"),
        module.otherwise("application_base").alias("source_module"),
        "dtype",
        F.expr(
            "round(try_divide(row_count - non_null_count, row_count), 8) AS null_fraction"
        ),
        (name == TARGET_COL).alias("is_target"),
        (name == APPLICANT_ID_COL).alias("is_identifier"),
    )


def summarise_join_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each block's feature count and its match rates for training and test applicants.

    Reads only ID columns and uses a single aggregation instead of ten semi-joins.
    """
    spark = tables["application_train"].sparkSession
    summaries = map_concurrently(
        spark, lambda block: build_block_summary(block, tables), APPLICANT_BLOCKS
    )
    table_names = [
        "application_train",
        "application_test",
        *(block.table for block in APPLICANT_BLOCKS),
    ]
    ids_df = union_all(
        tables[name].selectExpr(APPLICANT_ID_COL, f"{index} AS origin")
        for index, name in enumerate(table_names)
    )
    count_exprs = [
        F.expr(f"count_if(origin = {index}) AS {name}")
        for index, name in enumerate(table_names)
    ]

    def build_match_rate_sql(split: str, table: str) -> str:
        matched = f"sum(if({table} > 0 AND {APPLICANT_ID_COL} IS NOT NULL, application_{split}, 0))"
        return f"round(try_divide({matched}, sum(application_{split})), 8) AS {split}_entity_match_rate"

    entries = [
        f"""struct('{block.module}' AS module_name, {len(summary.unpacked())} AS feature_count,
            {build_match_rate_sql("train", block.table)}, {build_match_rate_sql("test", block.table)})"""
        for block, summary in zip(APPLICANT_BLOCKS, summaries)
    ]
    counts_df = ids_df.groupBy(APPLICANT_ID_COL).agg(*count_exprs)
    return counts_df.selectExpr(f"array({', '.join(entries)}) AS entries").selectExpr(
        "inline(entries)"
    )


def summarise_stored_matrix(matrix: DataFrame) -> dict:
    """Compute shapes and :func:`summarise_join_coverage` metrics cheaply from a stored matrix's record counts."""
    match_rate_exprs = [
        f"round(count({block.prefix}record_count) / count(*), 8) AS {block.module}"
        for block in APPLICANT_BLOCKS
    ]
    stats_df = matrix.groupBy(SPLIT_COL).agg(
        count("*").alias("rows"), *map(F.expr, match_rate_exprs)
    )
    stats_by_split = {
        row[SPLIT_COL]: row.asDict() for row in collect_summary(stats_df, "splits")
    }
    train_stats = stats_by_split.get("train", {})
    test_stats = stats_by_split.get("test", {})
    modules = [
        {
            "module_name": block.module,
            "feature_count": sum(
                name.startswith(block.prefix) for name in matrix.columns
            ),
            "train_entity_match_rate": train_stats.get(block.module),
            "test_entity_match_rate": test_stats.get(block.module),
        }
        for block in APPLICANT_BLOCKS
    ]
    num_columns = len(matrix.columns) - 1
    return {
        "train_shape": [train_stats.get("rows", 0), num_columns],
        "test_shape": [test_stats.get("rows", 0), num_columns - 1],
        "modules": modules,
    }
