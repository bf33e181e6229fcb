"""Deterministic fallback narratives for reports that have no language model output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, when

from riskloom.functions.text import (
    fill_template,
    format_fixed_point,
    text_or_default,
    format_boolean,
)

# Static report text.
DISCLAIMER = (
    "Draft narrative output for internal review only. "
    "This text is not legal advice and is not a final adverse action notice."
)
NO_EVIDENCE = "no strong feature-level evidence was available"
NO_LANGUAGE_MODEL = "local LLM unavailable"
EMPTY_REPLY = "Generated text is empty after normalization"
SOURCE_FAILED = (
    "Source explainability payload indicates explanation was not generated: "
)
TEMPLATES = {
    "plain": (
        "Applicant {applicant_id} has predicted default probability {probability} compared with threshold "
        "{threshold}. The main risk-increasing factors in the structured explanation were {raising}. "
        "Risk-mitigating factors included {lowering}. This narrative was generated by deterministic fallback "
        "mode because {reason}. {disclaimer}"
    ),
    "underwriter": (
        "- Applicant ID: {applicant_id}\n"
        "- Score context: predicted_probability={probability}, threshold={threshold}\n"
        "- Primary risk-increasing factors: {raising}\n"
        "- Primary risk-decreasing factors: {lowering}\n"
        "- Cohort/method: cohort={cohort}, method={method}\n"
        "- Generation mode: deterministic fallback (reason={reason}; "
        "source_explanation_generated={generated}; source_failure_reason={source_failure})\n"
        "- Disclaimer: {disclaimer}"
    ),
    "adverse-action": (
        "Draft explanatory statement: based on the current model output, this case was evaluated with "
        "predicted_probability={probability} against threshold={threshold}. Principal factors associated with "
        "elevated modeled risk were {raising}. Factors associated with lower modeled risk included {lowering}. "
        "This text was produced using deterministic fallback mode because {reason}. Context: "
        "predicted_label={predicted_label}, actual_label={actual_label}, cohort={cohort}, method={method}. "
        "{disclaimer}"
    ),
}
REPORT_TYPES = tuple(TEMPLATES)
MAX_NAMED_FEATURES = 3


def fallback_reason(default: Column | None = None) -> Column:
    """Return the reason a case uses the fallback narrative. A failed explanation takes precedence."""
    source_failed = concat(lit(SOURCE_FAILED), _source_failure_reason("unknown reason"))
    default_reason = lit(NO_LANGUAGE_MODEL) if default is None else default
    return when(col("explanation_generated"), default_reason).otherwise(source_failed)


def narratives(reason: Column) -> dict[str, Column]:
    """Build a narrative column expression for each report type."""
    fields = {
        "applicant_id": col("applicant_id"),
        "probability": format_fixed_point("predicted_probability", 3),
        "threshold": format_fixed_point("threshold", 3),
        "raising": _feature_phrase("increasing"),
        "lowering": _feature_phrase("decreasing"),
        "cohort": text_or_default("cohort_name", "unknown"),
        "method": col("method"),
        "generated": format_boolean("explanation_generated"),
        "source_failure": _source_failure_reason("none"),
        "predicted_label": text_or_default("predicted_label", "None"),
        "actual_label": text_or_default("actual_label", "None"),
        "reason": reason,
        "disclaimer": lit(DISCLAIMER),
    }
    return {
        report_type: fill_template(template, **fields)
        for report_type, template in TEMPLATES.items()
    }


def by_report_type(exprs_by_type: dict[str, Column]) -> Column:
    """Select the expression that matches the row's ``report_type``."""
    return coalesce(
        *(
            when(col("report_type") == name, expr)
            for name, expr in exprs_by_type.items()
        )
    )


def render_narratives(cases: DataFrame, report_type: str) -> DataFrame:
    """Render each case's deterministic narrative for the given report type."""
    return cases.select(
        "line_id",
        "applicant_id",
        narratives(fallback_reason())[report_type].alias("generated_text"),
    )


def _source_failure_reason(default: str) -> Column:
    return text_or_default(nullif("source_failure_reason", lit("")), default)


def _feature_phrase(features_col: str) -> Column:
    """Format the first feature names in an array column as "a", "a, and b" or "a, b, and c"."""
    names = f"{features_col}.feature_name"
    count = f"least(size({features_col}), {MAX_NAMED_FEATURES})"
    return F.expr(
        f"""CASE {count}
        WHEN 0 THEN '{NO_EVIDENCE}'
        WHEN 1 THEN {names}[0]
        ELSE array_join(slice({names}, 1, {count} - 1), ', ') || ', and ' || {names}[{count} - 1] END"""
    )
