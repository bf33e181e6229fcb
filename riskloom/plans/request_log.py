"""Batch-process a log of service requests and count their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from riskloom.conventions import DEFAULT_THRESHOLD
from riskloom.modeling.model import Model
from riskloom.operators.actions import run_concurrently
from riskloom.operators.frames import union_all
from riskloom.reports.assembly import explode_report_types
from riskloom.reports.cases import select_valid_cases, parse_lines
from riskloom.serving import retrieval, scoring
from riskloom.serving.requests import EXPLAIN, RISK_REPORT, SCORE, deduplicate_requests
from riskloom.sources.outputs import Outputs

OUTPUTS = ("scores", "explanations.parquet", "reports.parquet")


def process_request_log(
    log_df: DataFrame,
    model: Model,
    lines_df: DataFrame,
    outputs: Outputs,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write responses for all three endpoints and return request counts by endpoint and outcome.

    Responses to report requests contain the report count. The report text is served from a report store.
    """
    outputs.claim(OUTPUTS)

    def process_score_requests() -> DataFrame:
        responses_df = scoring.score_responses(
            deduplicate_requests(log_df, SCORE), model, threshold
        )
        stored_df = scoring.write_responses(responses_df, outputs.within("scores"))
        return stored_df.selectExpr(
            f"'{SCORE}' AS endpoint", "coalesce(error_code, 'scored') AS outcome"
        )

    def process_explanation_requests() -> DataFrame:
        responses_df = retrieval.explanation_responses(
            deduplicate_requests(log_df, EXPLAIN),
            retrieval.explanation_lookup(lines_df),
        )
        stored_df = outputs.parquet(
            "explanations.parquet", responses_df.select(*retrieval.ANSWER_COLUMNS)
        )
        return stored_df.selectExpr(f"'{EXPLAIN}' AS endpoint", "outcome")

    def process_report_requests() -> DataFrame:
        available_reports_df = explode_report_types(
            select_valid_cases(parse_lines(lines_df))
        )
        responses_df = retrieval.report_outcomes(
            deduplicate_requests(log_df, RISK_REPORT), available_reports_df
        )
        stored_df = outputs.parquet(
            "reports.parquet",
            responses_df.select("request_id", "outcome", "report_count"),
        )
        return stored_df.selectExpr(f"'{RISK_REPORT}' AS endpoint", "outcome")

    outcomes_df = union_all(
        run_concurrently(
            outputs.spark,
            process_score_requests,
            process_explanation_requests,
            process_report_requests,
        )
    )
    return outcomes_df.groupBy("endpoint", "outcome").agg(
        count("*").alias("request_count")
    )
