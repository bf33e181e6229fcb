"""Parse raw explanation lines. Each line is blank, invalid or a valid case, and is parsed exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    is_variant_null,
    isnotnull,
    regexp_replace,
    struct,
    transform,
    when,
)

from riskloom.conventions import EXPLANATION_METHODS
from riskloom.explain.payloads import DECREASING, INCREASING
from riskloom.functions import json_values as json
from riskloom.functions.text import is_blank, strip
from riskloom.operators.frames import with_column_evaluated_once
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize

AUTO = "auto"
QUARANTINE_FILE = "quarantine.jsonl"
DEFAULT_CASE_LIMIT = 50
ERROR_COLUMNS = ("line_id", "source_method", "error_code", "line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line into typed fields. Invalid lines get an ``error_code`` and keep their ``line_text``."""
    text = col("line_text")
    payload = col("payload")
    parsed_df = with_column_evaluated_once(
        lines_df.filter(~is_blank(text)),
        "payload",
        json.parse(lines_df.sparkSession, text),
    )

    applicant_id = json.identifier_at(payload, text, "$.applicant_id")
    probability, threshold = (
        json.number_at(payload, f"$.{name}")
        for name in ("predicted_probability", "threshold")
    )
    error_code = (
        when(payload.isNull(), "invalid_json")
        .when(~json.is_object(payload), "not_an_object")
        .when(applicant_id.isNull(), "missing_applicant_id")
        .when(probability.isNull(), "bad_probability")
        .when(threshold.isNull(), "bad_threshold")
    )
    payload_method = json.text_at(payload, "$.explanation_method")
    generated_flag = json.at(payload, "$.explanation_generated")
    fields = {
        "method": when(
            payload_method.isin(*EXPLANATION_METHODS), payload_method
        ).otherwise(col("source_method")),
        "applicant_id": regexp_replace(applicant_id, r"\A(?=[0-9]++\z)0+(?=[0-9])", ""),
        "cohort_name": json.text_at(payload, "$.cohort_name"),
        "predicted_probability": probability,
        "threshold": threshold,
        "predicted_label": json.integer_at(payload, "$.predicted_label"),
        "actual_label": json.integer_at(payload, "$.actual_label"),
        "explanation_generated": coalesce(
            json.boolean_at(generated_flag), ~is_variant_null(generated_flag)
        ),
        "source_failure_reason": json.text_at(payload, "$.failure_reason"),
        "increasing": _clean_entries(json.items_at(payload, f"$.{INCREASING}")),
        "decreasing": _clean_entries(json.items_at(payload, f"$.{DECREASING}")),
        "error_code": error_code,
    }
    return (
        parsed_df.withColumns(fields)
        .withColumn("line_text", when(isnotnull("error_code"), text))
        .drop("payload")
    )


def select_valid_cases(parsed_df: DataFrame) -> DataFrame:
    """Return rows without parse errors. Duplicate lines and repeated applicants are not deduplicated."""
    return parsed_df.filter("error_code IS NULL").drop("error_code", "line_text")


def select_parse_errors(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("error_code IS NOT NULL").select(*ERROR_COLUMNS)


def load_cases(lines_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Parse the lines, quarantine invalid ones and return the valid cases. Raise if there are no valid cases."""
    parsed_df = materialize(parse_lines(lines_df))
    outputs.json_lines(QUARANTINE_FILE, select_parse_errors(parsed_df))
    cases_df = select_valid_cases(parsed_df)
    if cases_df.isEmpty():
        raise ValueError(
            f"No explanation line is usable; the faulty ones are in {outputs.path(QUARANTINE_FILE)}"
        )
    return cases_df


def filter_lines_by_source(lines_df: DataFrame, source: str = AUTO) -> DataFrame:
    """Return the lines from one method's source file; ``auto`` selects the preferred method if it has any lines."""
    if source not in (AUTO, *EXPLANATION_METHODS):
        raise ValueError(
            f"The source must be {AUTO} or one of {list(EXPLANATION_METHODS)}, not {source!r}"
        )
    if source == AUTO:
        preferred, fallback = EXPLANATION_METHODS
        source = (
            fallback
            if filter_lines_by_source(lines_df, preferred).isEmpty()
            else preferred
        )
    return lines_df.filter(col("source_method") == source)


def first_cases(cases_df: DataFrame, limit: int = DEFAULT_CASE_LIMIT) -> DataFrame:
    """Return the first ``limit`` cases ordered by ``line_id``."""
    if limit < 1:
        raise ValueError(f"The case limit must be at least 1, not {limit}")
    return cases_df.orderBy("line_id").limit(limit)


def outcome_counts(cases_df: DataFrame, reports_per_case: int) -> DataFrame:
    """Count generated and failed explanations by method and cohort."""
    return cases_df.groupBy("method", "cohort_name").agg(
        expr("count(*) AS case_count"),
        expr("count_if(explanation_generated) AS generated_count"),
        expr("count_if(NOT explanation_generated) AS failed_count"),
        expr("count(DISTINCT applicant_id) AS applicant_count"),
        expr("count_if(size(increasing) + size(decreasing) = 0) AS no_evidence_count"),
        expr(f"{reports_per_case} * count(*) AS report_count"),
    )


def _clean_entries(items: Column) -> Column:
    """Parse array items into trimmed feature names and numeric contributions, dropping entries without a name."""

    def parse_entry(item: Column) -> Column:
        name = strip(json.string_at(item, "$.feature_name"))
        return struct(
            name.alias("feature_name"),
            json.number_or_flag_at(item, "$.contribution").alias("contribution"),
        )

    return F.filter(
        transform(items, parse_entry), lambda entry: entry["feature_name"] != ""
    )
