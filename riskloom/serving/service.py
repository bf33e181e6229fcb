"""Route requests to their endpoints and return one response per request."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from riskloom.conventions import DEFAULT_THRESHOLD
from riskloom.modeling.model import Model
from riskloom.operators.actions import run_concurrently
from riskloom.operators.frames import union_all
from riskloom.operators.lookup import Lookup
from riskloom.reports.assembly import explode_report_types
from riskloom.reports.cases import select_valid_cases, parse_lines
from riskloom.serving import retrieval
from riskloom.serving.requests import ALLOWED_FIELDS, EXPLAIN, RISK_REPORT, SCORE
from riskloom.serving.scoring import score_responses

UNKNOWN_ENDPOINT = "unknown_endpoint"


@dataclass(frozen=True)
class RequestService:
    """Serves requests from a model and per-applicant lookups of first explanations and report counts by type."""

    model: Model
    explanations: Lookup
    report_counts: Lookup
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def of(
        cls, model: Model, lines: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> "RequestService":
        lookups = run_concurrently(
            lines.sparkSession,
            lambda: retrieval.explanation_lookup(lines),
            lambda: retrieval.report_counts(
                explode_report_types(select_valid_cases(parse_lines(lines)))
            ),
        )
        return cls(model, *lookups, threshold)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Respond to deduplicated requests, replacing ``body`` with ``outcome`` and the endpoint's response fields.

        Requests are scanned once per endpoint, with no shuffle as long as the lookups are small enough to broadcast.
        """
        # Every endpoint preserves request_id, so pack the passthrough columns into it as a struct.
        passthrough = struct(
            *(name for name in requests.columns if name != "body")
        ).alias("request_id")
        score_requests, explain_requests, report_requests = (
            requests.filter(col("endpoint") == endpoint).select(
                passthrough, "sent_at", "body"
            )
            for endpoint in (SCORE, EXPLAIN, RISK_REPORT)
        )
        unknown_requests = requests.filter(
            ~col("endpoint").isin(*ALLOWED_FIELDS) | isnull("endpoint")
        )
        responses = [
            score_responses(score_requests, self.model, self.threshold).selectExpr(
                "request_id",
                "coalesce(error_code, 'scored') AS outcome",
                *("predicted_probability", "threshold", "predicted_label", "warning"),
            ),
            retrieval.explanation_responses(explain_requests, self.explanations).select(
                *retrieval.ANSWER_COLUMNS
            ),
            retrieval.report_outcomes_from_counts(
                report_requests, self.report_counts
            ).select("request_id", "outcome", "report_count"),
            unknown_requests.select(
                passthrough, lit(UNKNOWN_ENDPOINT).alias("outcome")
            ),
        ]
        return union_all(responses).selectExpr("request_id.*", "* EXCEPT (request_id)")
