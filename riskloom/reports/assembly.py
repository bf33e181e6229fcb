"""Build one report per case and report type, with a stable ID and either an LLM reply or deterministic text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from riskloom.functions.sql_text import text_array
from riskloom.functions.text import tidy_lines
from riskloom.operators.running import row_numbers
from riskloom.reports.narratives import (
    EMPTY_REPLY,
    NO_LANGUAGE_MODEL,
    REPORT_TYPES,
    by_report_type,
    fallback_reason,
    narratives,
)

MAX_SUPPORTING_ENTRIES = 5
REPORT_KEY = ("line_id", "report_type")


def explode_report_types(
    cases_df: DataFrame, report_types: Sequence[str] = REPORT_TYPES
) -> DataFrame:
    """Return one row per case and ``report_type``, with a zero-based ``type_position``."""
    if not report_types or not set(report_types) <= set(REPORT_TYPES):
        raise ValueError(
            f"Choose report types from {list(REPORT_TYPES)}, not {list(report_types)}"
        )
    ordered_types = [
        report_type for report_type in REPORT_TYPES if report_type in report_types
    ]
    return cases_df.selectExpr(
        "*", f"posexplode({text_array(ordered_types)}) AS (type_position, report_type)"
    )


def assign_report_ids(
    cases_df: DataFrame, report_types: Sequence[str] = REPORT_TYPES
) -> DataFrame:
    """Apply :func:`explode_report_types`, adding ``report_id`` and an ``ordinal`` by line and type per source file."""
    reports_df = explode_report_types(
        row_numbers(cases_df, ["source_method"], ["line_id"]), report_types
    )
    return reports_df.selectExpr(
        "* EXCEPT (row_number, group_rows)",
        f"(row_number - 1) * {len(set(report_types))} + type_position + 1 AS ordinal",
        "'rr_' || left(sha1(concat_ws('|', applicant_id, report_type, method, ordinal)), 12) AS report_id",
    )


def supporting_features() -> Column:
    """Concatenate a case's leading risk-increasing and risk-decreasing entries, preserving their stored order."""
    direction_exprs = [
        f"""transform(slice({direction}, 1, {MAX_SUPPORTING_ENTRIES}), entry -> struct(
            'risk_{direction}' AS direction, entry.feature_name AS feature_name, entry.contribution AS contribution))"""
        for direction in ("increasing", "decreasing")
    ]
    return expr(f"concat({', '.join(direction_exprs)})")


def normalize_text(df: DataFrame, column: str) -> DataFrame:
    """Replace a text column with ``normalized_text`` (its trimmed, non-empty lines) and ``line_count``."""
    return df.withColumn(column, tidy_lines(col(column))).selectExpr(
        f"* EXCEPT ({column})",
        f"array_join({column}, '\\n') AS normalized_text",
        f"size({column}) AS line_count",
    )


def with_replies(reports_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Left-join stored replies, at most one per ``line_id`` and ``report_type``. A null ``reply`` counts as empty."""
    filled_replies_df = replies_df.select(
        *REPORT_KEY, coalesce("reply", lit("")).alias("reply")
    )
    return reports_df.join(filled_replies_df, list(REPORT_KEY), "left")


def with_generated_text(reports_df: DataFrame) -> DataFrame:
    """Add ``outcome``, ``fallback_generated``, ``failure_reason`` and ``generated_text``.

    The optional ``reply`` and ``reply_error`` columns hold the language model's response or error.
    A usable reply becomes the report text; other reports fall back to the deterministic narrative and record why.
    """
    missing_cols = {
        name: lit(None).cast("string")
        for name in ("reply", "reply_error")
        if name not in reports_df.columns
    }
    normalized_df = normalize_text(
        reports_df.withColumns(missing_cols).withColumn("replied", isnotnull("reply")),
        "reply",
    )
    outcome = expr("""CASE
        WHEN NOT explanation_generated THEN 'source_not_generated'
        WHEN NOT replied THEN 'no_reply'
        WHEN line_count = 0 THEN 'empty_reply'
        ELSE 'generated' END""")
    reply_failure_reason = when(col("replied"), EMPTY_REPLY).otherwise(
        coalesce("reply_error", lit(NO_LANGUAGE_MODEL))
    )
    is_fallback = col("fallback_generated")
    fallback_text = by_report_type(narratives(col("failure_reason")))
    return (
        normalized_df.withColumn("outcome", outcome)
        .withColumn("fallback_generated", expr("outcome != 'generated'"))
        .withColumn(
            "failure_reason", when(is_fallback, fallback_reason(reply_failure_reason))
        )
        .withColumn(
            "generated_text",
            when(is_fallback, fallback_text).otherwise(col("normalized_text")),
        )
        .drop("replied", "reply_error", "normalized_text", "line_count")
    )


def report_totals(reports_df: DataFrame, allow_fallback: bool = True) -> dict[str, int]:
    """Count generated and fallback reports. Raise if fallback is disabled and any reply is missing or empty."""
    missing_reply_sql = "outcome IN ('no_reply', 'empty_reply')"
    total, fallback_count, missing_reply_count, sample_reason = reports_df.selectExpr(
        "count(*)",
        "count_if(fallback_generated)",
        f"count_if({missing_reply_sql})",
        f"min(failure_reason) FILTER (WHERE {missing_reply_sql})",
    ).first()
    if missing_reply_count and not allow_fallback:
        raise RuntimeError(
            f"Fallback is switched off, but {missing_reply_count} reports have no usable reply: {sample_reason}"
        )
    return {
        "total_reports": total,
        "generated_reports": total - fallback_count,
        "fallback_reports": fallback_count,
    }
