"""Aggregate credit history tables. A block's record counts, status counts and statistics share one shuffle."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
)

from riskloom.conventions import APPLICANT_ID_COL
from riskloom.features.blocks import BUREAU, BUREAU_BALANCE, FeatureBlock
from riskloom.functions.sql_text import text_literal
from riskloom.operators.actions import collect_summary, run_concurrently
from riskloom.operators.frames import require_columns
from riskloom.operators.group_statistics import (
    AggregationSpec,
    group_statistics,
    find_skewed_keys,
    packed_statistics,
)
from riskloom.sources.catalog import BUREAU_CREDIT_ID

# Without a fixed token list every status becomes a column, so cap the cardinality as Spark's pivot does.
MAX_STATUS_COLUMNS = 10_000
_TOKEN = "_status_token"


def normalise_status(status: Column) -> Column:
    """Normalise a status to alphanumeric snake_case for use in feature names, falling back to ``unknown``."""
    sanitised = regexp_replace(lower(status), "[^a-z0-9]+", "_")
    return coalesce(regexp_substr(sanitised, lit("[^_](?:.*[^_])?")), lit("unknown"))


def build_status_conditions(
    block: FeatureBlock, history_df: DataFrame, tokens: Sequence[str] | None = None
) -> dict[str, str]:
    """Map each status count feature to a SQL predicate on the status token. Defaults to all tokens in the data."""
    if block.status_column not in history_df.columns:
        return {}
    if tokens is None:
        tokens_df = (
            with_status_token(block, history_df.select(block.status_column).distinct())
            .select(_TOKEN)
            .distinct()
        )
        tokens = sorted(
            row[0]
            for row in collect_summary(
                tokens_df, f"statuses in {block.table}", MAX_STATUS_COLUMNS
            )
        )
    return {
        block.status_feature(token): f"{_TOKEN} = {text_literal(token)}"
        for token in tokens
    }


def pivot_status_counts(block: FeatureBlock, history_df: DataFrame) -> DataFrame:
    """Return one row per applicant with a count column for each status token in the table."""
    count_exprs = [
        f"count_if({condition}) AS {name}"
        for name, condition in build_status_conditions(block, history_df).items()
    ]
    if not count_exprs:
        return history_df.select(APPLICANT_ID_COL).distinct()
    return (
        with_status_token(block, history_df)
        .groupBy(APPLICANT_ID_COL)
        .agg(*map(F.expr, count_exprs))
    )


def build_credit_features(balance_df: DataFrame) -> DataFrame:
    """Aggregate monthly statuses to one row per bureau credit (a credit held with another lender)."""
    require_columns(balance_df, [BUREAU_CREDIT_ID], BUREAU_BALANCE.table)
    return group_statistics(
        balance_df, BUREAU_CREDIT_ID, build_credit_summary(balance_df.columns)
    )


def build_block_summary(
    block: FeatureBlock,
    tables: Mapping[str, DataFrame],
    tokens: Sequence[str] | None = None,
) -> AggregationSpec:
    """Build a block's aggregation spec for the given tables, skipping measures with missing source columns."""
    spec = build_base_summary(block, tables[block.table], tokens)
    if not can_join_bureau_balance(block, tables):
        return spec
    return replace(
        spec,
        measures=spec.measures
        | build_linked_summary(tables[BUREAU_BALANCE.table].columns).measures,
    )


def build_base_summary(
    block: FeatureBlock, history_df: DataFrame, tokens: Sequence[str] | None = None
) -> AggregationSpec:
    """Build the part of :func:`build_block_summary` that depends only on the block's own table."""
    count_conditions = {
        f"{block.prefix}record_count": "true"
    } | build_status_conditions(block, history_df, tokens)
    return replace(
        _build_measure_summary(block, history_df.columns), counts=count_conditions
    )


def build_linked_summary(balance_cols: Collection[str]) -> AggregationSpec:
    """Build the bureau block's spec for rolling up the per-credit aggregates in the ``packed`` column."""
    per_credit_exprs = build_credit_summary(balance_cols).unpacked()
    return AggregationSpec(
        {
            f"{BUREAU.prefix}linked_{name}": expr
            for name, expr in per_credit_exprs.items()
        }
    )


def packed_block(
    block: FeatureBlock,
    tables: Mapping[str, DataFrame],
    tokens: Sequence[str] | None = None,
) -> tuple[DataFrame, AggregationSpec]:
    """Return a block's per-applicant features in a ``packed`` column, along with the spec that unpacks them."""
    history_df = tables[block.table]
    require_columns(history_df, [APPLICANT_ID_COL], block.table)

    def join_bureau_balance() -> DataFrame:
        if not can_join_bureau_balance(block, tables):
            return history_df
        balance_df = tables[BUREAU_BALANCE.table]
        return history_df.join(
            packed_statistics(
                balance_df, BUREAU_CREDIT_ID, build_credit_summary(balance_df.columns)
            ),
            BUREAU_CREDIT_ID,
            "left",
        )

    records_df, spec, skewed_keys = run_concurrently(
        history_df.sparkSession,
        join_bureau_balance,
        lambda: build_block_summary(block, tables, tokens),
        lambda: find_skewed_keys(history_df, APPLICANT_ID_COL),
    )
    return (
        packed_statistics(
            with_status_token(block, records_df), APPLICANT_ID_COL, spec, skewed_keys
        ),
        spec,
    )


def build_block_features(
    block: FeatureBlock,
    tables: Mapping[str, DataFrame],
    tokens: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate the block's table to one feature row per applicant. Null IDs form a single group.

    Pass ``tokens`` to pin the status count columns and keep the schema stable across input batches.
    """
    packed_df, spec = packed_block(block, tables, tokens)
    return packed_df.selectExpr(APPLICANT_ID_COL, *spec.selection())


def with_status_token(block: FeatureBlock, df: DataFrame) -> DataFrame:
    if block.status_column not in df.columns:
        return df
    return df.withColumn(_TOKEN, normalise_status(col(block.status_column)))


def can_join_bureau_balance(
    block: FeatureBlock, tables: Mapping[str, DataFrame]
) -> bool:
    return block == BUREAU and all(
        BUREAU_CREDIT_ID in tables[side.table].columns
        for side in (BUREAU, BUREAU_BALANCE)
    )


def _build_measure_summary(
    block: FeatureBlock, columns: Collection[str]
) -> AggregationSpec:
    available_measures = [
        measure for measure in block.measures if set(measure.sources) <= set(columns)
    ]
    return AggregationSpec(
        measures={
            block.prefix + measure.name: measure.formula
            for measure in available_measures
        },
        flags=[
            block.prefix + measure.name
            for measure in available_measures
            if measure.is_flag
        ],
    )


def build_credit_summary(columns: Collection[str]) -> AggregationSpec:
    distinct_counts = (
        {f"{BUREAU_BALANCE.prefix}status_nunique": "status"}
        if "status" in columns
        else {}
    )
    return replace(
        _build_measure_summary(BUREAU_BALANCE, columns), distinct_counts=distinct_counts
    )
