"""Run pipeline stages on a directory of Parquet tables. Outputs are written to a new scratch directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, transform

from riskloom.conventions import APPLICANT_ID_COL, DEFAULT_CANDIDATE
from riskloom.evaluation.scores import CANDIDATE_COL
from riskloom.modeling.dataset import Matrices
from riskloom.modeling.model import Model
from riskloom.plans.model_review import write_model_review
from riskloom.plans.new_applicants import report_applicants
from riskloom.plans.request_log import process_request_log
from riskloom.reports.assembly import REPORT_KEY
from riskloom.reports.language_model import LanguageModel
from riskloom.reports.queries import read_stored_lines
from riskloom.serving.explanation_service import index_explanations, serve_explanations
from riskloom.serving.report_service import serve_reports
from riskloom.sources.catalog import read_table, read_tables
from riskloom.sources.outputs import Outputs

_REPORT_TEXT_COLUMNS = ("fallback_generated", "failure_reason", "generated_text")
_SERVED_REPORT_COLUMNS = (
    *(
        "request_id",
        "position",
        "outcome",
        "applicant_id",
        "report_id",
        "report_type",
        "method",
    ),
    *("generated_text", "fallback_generated", "failure_reason"),
)


def review_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model review and return each candidate's downsampled ROC, precision-recall and gain curves."""
    return write_model_review(
        read_table(spark, data_dir, "stored_predictions"),
        Outputs.fresh(spark, "review"),
    )


def report_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three reports with supporting features per unlabelled applicant; also write scores and explanations."""
    model = Model.in_service(spark, data_dir)
    applications_df = read_table(spark, data_dir, "application_test")
    return report_applicants(
        applications_df, model, Outputs.fresh(spark, "new-applicants")
    ).selectExpr(
        *(f"line_id AS {APPLICANT_ID_COL}", "report_type", "ordinal", "report_id"),
        *(
            "predicted_probability",
            "predicted_label",
            "supporting_features",
            "generated_text",
        ),
    )


def serve_indexed_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored explanations by applicant, then serve every explanation request using only that index."""
    outputs = Outputs.fresh(spark, "indexed-explanations")
    log_df = read_table(spark, data_dir, "api_requests")
    return serve_explanations(
        log_df,
        index_explanations(read_stored_lines(spark, data_dir), outputs.within("index")),
        outputs,
    )


def request_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses for the full request log and return request counts by endpoint and outcome."""
    log_df = read_table(spark, data_dir, "api_requests")
    model = Model.in_service(spark, data_dir)
    return process_request_log(
        log_df,
        model,
        read_stored_lines(spark, data_dir),
        Outputs.fresh(spark, "answers"),
    )


def _surrogate_columns() -> list[Column | str]:
    contributions = coalesce(
        transform("terms", lambda term: term.dropFields("bin")), array()
    )
    return [
        contributions.alias("contributions"),
        "intercept",
        "local_prediction",
        "fit_score",
    ]
