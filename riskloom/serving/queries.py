"""Build responses for a data directory's request log. Outputs go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.conventions import APPLICANT_ID_COL
from riskloom.features.application import union_splits
from riskloom.modeling.model import Model
from riskloom.reports.queries import read_stored_lines
from riskloom.serving import retrieval, scoring
from riskloom.serving.backfill import explain_missing, merge_explanations
from riskloom.serving.requests import EXPLAIN, RISK_REPORT, SCORE, deduplicate_requests
from riskloom.sources.catalog import read_table, read_tables
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize


def _read_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return deduplicate_requests(read_table(spark, data_dir, "api_requests"), endpoint)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request's score or error code, writing accepted and rejected requests separately."""
    responses = scoring.score_responses(
        _read_requests(spark, data_dir, SCORE), Model.in_service(spark, data_dir)
    )
    return scoring.write_responses(responses, Outputs.fresh(spark, "responses")).select(
        *scoring.RESPONSE_COLUMNS
    )


def score_request_feature_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, invalid and ignored features for each scoring request."""
    return scoring.find_feature_errors(
        _read_requests(spark, data_dir, SCORE),
        Model.in_service(spark, data_dir).features,
    )


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a stored explanation for each explanation request, according to its method preference."""
    lookup = retrieval.explanation_lookup(read_stored_lines(spark, data_dir))
    return retrieval.explanation_responses(
        _read_requests(spark, data_dir, EXPLAIN), lookup
    ).select(*retrieval.ANSWER_COLUMNS)


def risk_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report IDs that match each report request's applicant and report types."""
    reports = retrieval.report_ids(read_stored_lines(spark, data_dir))
    return retrieval.report_responses(
        _read_requests(spark, data_dir, RISK_REPORT), reports
    )


def backfill_missing_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and return requested but missing explanations; write a copy of the stored lines with them appended."""
    request_log, train, test = read_tables(
        spark, data_dir, ["api_requests", "application_train", "application_test"]
    ).values()
    lines = read_stored_lines(spark, data_dir)
    model = Model.in_service(spark, data_dir)
    explanations = materialize(
        explain_missing(request_log, lines, union_splits(train, test), model).drop(
            "contributions"
        )
    )
    Outputs.fresh(spark, "backfill").parquet(
        "explanation_lines.parquet", merge_explanations(lines, explanations, model)
    )
    feature_name_exprs = [
        f"{direction}.feature_name AS {direction}"
        for direction in ("increasing", "decreasing")
    ]
    return explanations.selectExpr(
        APPLICANT_ID_COL, "request_count", "predicted_probability", *feature_name_exprs
    )
