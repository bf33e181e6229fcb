"""Rank each row's ``contributions`` and build the explanation payloads used by reports and lookups."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct

from riskloom.conventions import APPLICANT_ID_COL
from riskloom.sources.outputs import utc_now

DEFAULT_TOP_K = 10
INCREASING = "top_risk_increasing_features"
DECREASING = "top_risk_decreasing_features"
KEY_FEATURES = "feature_contributions"
# Default SQL expressions for optional payload fields.
_OPTIONAL_COLUMN_DEFAULTS = {
    "split_name": "string(NULL)",
    "cohort_name": "string(NULL)",
    "actual_label": "int(NULL)",
    "failure_reason": "string(NULL)",
    "failed_feature_count": "0",
}


def sort_by_absolute_contribution(array_expr: str) -> Column:
    """Sort an array by descending absolute contribution, breaking ties by name. Null yields an empty array."""
    keyed_expr = f"transform(coalesce({array_expr}, array()), entry -> struct(-abs(entry.contribution), entry))"
    return expr(f"sort_array({keyed_expr}).entry")


def with_top_contributions(
    explanations_df: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Add the ``top_k`` ``increasing`` and ``decreasing`` contributions, and the ``2 * top_k`` largest as ``key``.

    All three arrays share one sort by absolute value, with ties broken by name. Null contributions yield empty arrays.
    """
    if top_k < 1:
        raise ValueError(f"top_k must be at least 1, not {top_k}")
    return explanations_df.withColumn(
        "_ranked", sort_by_absolute_contribution("contributions")
    ).selectExpr(
        "* EXCEPT (_ranked)",
        f"slice(filter(_ranked, entry -> entry.contribution > 0), 1, {top_k}) AS increasing",
        f"slice(filter(_ranked, entry -> entry.contribution < 0), 1, {top_k}) AS decreasing",
        f"slice(_ranked, 1, {2 * top_k}) AS key",
    )


def build_payloads(
    ranked_df: DataFrame, method: str, threshold: float, metadata: Mapping[str, Column]
) -> DataFrame:
    """Build a payload per row with probability, label and ranked contributions. A ``failure_reason`` marks it failed."""
    missing_cols = {
        name: expr(default)
        for name, default in _OPTIONAL_COLUMN_DEFAULTS.items()
        if name not in ranked_df.columns
    }
    metadata_fields = {**metadata, "generated_at": lit(utc_now())}
    return ranked_df.withColumns(missing_cols).select(
        lit(method).alias("explanation_method"),
        col(APPLICANT_ID_COL).alias("applicant_id"),
        "split_name",
        "cohort_name",
        "predicted_probability",
        "predicted_label",
        "actual_label",
        lit(threshold).alias("threshold"),
        isnull("failure_reason").alias("explanation_generated"),
        "failure_reason",
        "failed_feature_count",
        col("increasing").alias(INCREASING),
        col("decreasing").alias(DECREASING),
        col("key").alias(KEY_FEATURES),
        struct(*(value.alias(name) for name, value in metadata_fields.items())).alias(
            "metadata"
        ),
    )
