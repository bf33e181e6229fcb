"""Answering ``/explain`` and ``/risk-report`` requests from stored explanations and reports.

The stored side is reduced to one row per key before it meets the requests, so an applicant who is both explained and
asked about very often is spread over the tasks like any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from riskloom.conventions import EXPLANATION_METHODS
from riskloom.functions import json_values as json
from riskloom.functions.sql_text import text_array
from riskloom.operators.frames import with_column_evaluated_once
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import row_numbers
from riskloom.reports.assembly import assign_report_ids
from riskloom.reports.cases import AUTO, select_valid_cases, parse_lines
from riskloom.reports.narratives import REPORT_TYPES
from riskloom.serving.requests import (
    EXPLAIN,
    INVALID_REQUEST,
    RISK_REPORT,
    choice,
    field_equals_boolean,
    parse_bodies,
)
from riskloom.sources.scratch import materialize

ALL_TYPES = "all"
NOT_FOUND = "not_found"
ANSWER_COLUMNS = (
    "request_id",
    "outcome",
    "resolved_method",
    "line_id",
    "cohort_name",
    "payload",
)
REPORT_FIELDS = (
    "report_id",
    "report_type",
    "method",
    "generated_text",
    "fallback_generated",
    "failure_reason",
    "generated_at",
)
REPORTS_PER_PAGE = 100
_REPORT_KEYS = ("applicant_id", "wanted")


def first_payloads(lines: DataFrame) -> DataFrame:
    """Return the payload with the lowest ``line_id`` and the payload count for each method and applicant.

    A payload is any JSON object with an ``applicant_id``, which is compared as a string.
    """
    raw_json = col("line_text")
    parsed_json = col("parsed")
    fields = {
        "applicant_id": json.identifier_at(parsed_json, raw_json, "$.applicant_id"),
        "cohort_name": json.text_at(parsed_json, "$.cohort_name"),
        "payload": raw_json,
        "payload_count": lit(1),
    }
    parsed = with_column_evaluated_once(
        lines, "parsed", json.parse(lines.sparkSession, raw_json)
    )
    return merge_first_payloads(
        parsed.withColumns(fields).filter("applicant_id IS NOT NULL")
    )


def merge_first_payloads(parts: DataFrame) -> DataFrame:
    """Merge partial :func:`first_payloads` results. Input order does not matter."""
    first = expr("min(struct(line_id, cohort_name, payload)) AS first")
    merged = parts.groupBy("source_method", "applicant_id").agg(
        first, F.sum("payload_count").alias("payload_count")
    )
    return merged.select("source_method", "applicant_id", "first.*", "payload_count")


def explanation_lookup(lines: DataFrame) -> Lookup:
    """Build a lookup keyed by applicant, with one column per method holding its first payload."""
    return payload_lookup(first_payloads(lines))


def payload_lookup(payloads: DataFrame) -> Lookup:
    """Build an :func:`explanation_lookup` from precomputed :func:`first_payloads` rows."""
    match = "struct(source_method AS resolved_method, line_id, cohort_name, payload)"
    agg_exprs = [
        f"min({match}) FILTER (WHERE source_method = '{name}') AS {name}"
        for name in EXPLANATION_METHODS
    ]
    return Lookup.of(
        payloads.groupBy("applicant_id").agg(*map(expr, agg_exprs)), ["applicant_id"]
    )


def explanation_responses(requests: DataFrame, explanations: Lookup) -> DataFrame:
    """Return a response for each distinct request, with its ``applicant_id``, ``method`` and ``may_generate``."""
    parsed = parse_bodies(requests, EXPLAIN).select(
        "request_id",
        "applicant_id",
        choice("explanation_method", EXPLANATION_METHODS, AUTO).alias("method"),
        field_equals_boolean("allow_generate_if_missing", True).alias("may_generate"),
    )
    preferences = ", ".join(
        f"if(method IN ('{AUTO}', '{name}'), {name}, NULL)"
        for name in EXPLANATION_METHODS
    )
    joined = explanations.join(parsed).withColumn(
        "match", expr(f"coalesce({preferences})")
    )
    return joined.select(*parsed.columns, _outcome("method", "match"), "match.*")


def report_ids(lines: DataFrame) -> DataFrame:
    """Compute the report IDs for the given lines without generating report text."""
    cases = select_valid_cases(parse_lines(lines)).select(
        "line_id", "source_method", "method", "applicant_id"
    )
    return assign_report_ids(materialize(cases))


def report_outcomes(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each distinct request's ``outcome``, ``report_count``, requested type (``wanted``) and options."""
    return report_outcomes_from_counts(requests, report_counts(reports))


def report_counts(reports: DataFrame) -> Lookup:
    """Count each applicant's reports by type and across all types."""
    return Lookup.of(
        _explode_report_join_keys(reports)
        .groupBy(*_REPORT_KEYS)
        .agg(count("*").alias("report_count")),
        _REPORT_KEYS,
    )


def report_outcomes_from_counts(requests: DataFrame, counts: Lookup) -> DataFrame:
    """Compute :func:`report_outcomes` from precomputed :func:`report_counts`."""
    joined = counts.join(_parse_report_requests(requests))
    return joined.select("*", _outcome("wanted", "report_count")).fillna(
        0, "report_count"
    )


def report_contents(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per distinct request and matching report, with a 1-based ``position``.

    Unmatched requests get a single row at position 0. Reports are joined in pages to avoid skew when an applicant has
    many reports and many requests.
    """
    outcomes = materialize(report_outcomes(requests, reports))
    requested_keys = Lookup.of(
        outcomes.filter("report_count > 0").select(*_REPORT_KEYS).distinct(),
        _REPORT_KEYS,
    )
    requested_reports = materialize(
        requested_keys.join(_explode_report_join_keys(reports), "left_semi")
    )
    report = struct(col("row_number").cast("int").alias("position"), *REPORT_FIELDS)
    pages = (
        row_numbers(requested_reports, _REPORT_KEYS, ["line_id", "type_order"])
        .groupBy(
            *_REPORT_KEYS, expr(f"(row_number - 1) DIV {REPORTS_PER_PAGE} AS page")
        )
        .agg(collect_list(report).alias("reports"))
    )
    request_pages = outcomes.selectExpr(
        "*",
        f"explode(sequence(0, greatest(report_count - 1, 0) DIV {REPORTS_PER_PAGE})) AS page",
    )
    responses = Lookup.of(pages, [*_REPORT_KEYS, "page"]).join(
        request_pages.repartition("request_id", "page")
    )
    applicant_expr = (
        f"if(outcome IN ('found', '{NOT_FOUND}'), applicant_id, NULL) AS applicant_id"
    )
    return responses.selectExpr(
        "request_id", "outcome", applicant_expr, "inline_outer(reports)"
    ).fillna(0, "position")


def report_responses(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the report IDs that match each distinct request's applicant and report types.

    Each response holds a single array, built once per key and only for requested keys. For applicants with too many
    reports to fit in one array, use :func:`report_contents`.
    """
    parsed = materialize(_parse_report_requests(requests))
    requested_reports = Lookup.of(
        parsed.select(*_REPORT_KEYS).distinct(), _REPORT_KEYS
    ).join(_explode_report_join_keys(reports), "left_semi")
    sorted_ids = expr(
        "sort_array(collect_list(struct(line_id, type_order, report_id))).report_id AS ids"
    )
    return (
        Lookup.of(
            requested_reports.groupBy(*_REPORT_KEYS).agg(sorted_ids), _REPORT_KEYS
        )
        .join(parsed)
        .select(
            "request_id",
            _outcome("wanted", "ids"),
            expr("coalesce(array_size(ids), 0) AS report_count"),
            expr("coalesce(ids, array()) AS report_ids"),
        )
    )


def _parse_report_requests(requests: DataFrame) -> DataFrame:
    return parse_bodies(requests, RISK_REPORT).select(
        "request_id",
        "applicant_id",
        choice("report_type", REPORT_TYPES, ALL_TYPES).alias("wanted"),
        choice("explanation_method_source", EXPLANATION_METHODS, AUTO).alias("source"),
        field_equals_boolean("allow_generate_if_missing", True).alias("may_generate"),
        (~field_equals_boolean("allow_fallback", False)).alias("may_fall_back"),
    )


def _explode_report_join_keys(reports: DataFrame) -> DataFrame:
    """Explode each report into one row per ``wanted`` join key value: its own type and ``ALL_TYPES``."""
    type_order = (
        f"array_position({text_array(REPORT_TYPES)}, report_type) AS type_order"
    )
    return reports.selectExpr(
        "*", type_order, f"explode(array(report_type, '{ALL_TYPES}')) AS wanted"
    )


def _outcome(choice_col: str, match_col: str) -> Column:
    return (
        when(isnull(choice_col), INVALID_REQUEST)
        .when(isnull("applicant_id"), "missing_applicant_id")
        .when(isnull(match_col), NOT_FOUND)
        .otherwise("found")
        .alias("outcome")
    )
