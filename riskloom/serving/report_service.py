"""Serve stored reports for a request log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.reports.narratives import DISCLAIMER
from riskloom.reports.store import ReportStore
from riskloom.serving.requests import (
    RISK_REPORT,
    deduplicate_requests,
    requested_applicants,
)
from riskloom.serving.retrieval import report_contents
from riskloom.sources.outputs import Outputs

REPORT_RESPONSES_FILE = "report_answers.parquet"


def serve_reports(
    request_log: DataFrame, store: ReportStore, outputs: Outputs
) -> DataFrame:
    """Write and return every ``/risk-report`` request's answer: a row per stored report, with the disclaimer."""
    outputs.claim([REPORT_RESPONSES_FILE])
    requests = deduplicate_requests(request_log, RISK_REPORT)
    responses = report_contents(
        requests, store.covering(requested_applicants(requests, RISK_REPORT))
    )
    return outputs.parquet(
        REPORT_RESPONSES_FILE, responses.withColumn("disclaimer", lit(DISCLAIMER))
    )
