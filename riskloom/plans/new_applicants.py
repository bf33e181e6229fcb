"""End-to-end job that generates scores, explanations and reports for new applicants."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.conventions import APPLICANT_ID_COL, DEFAULT_THRESHOLD
from riskloom.explain.local import shapley_explanations, shapley_payloads
from riskloom.explain.payloads import DEFAULT_TOP_K
from riskloom.functions.sql_text import double_literal
from riskloom.modeling.model import Model
from riskloom.operators.actions import run_concurrently
from riskloom.operators.frames import spread
from riskloom.plans.reporting import SUMMARY, ReportOptions, report_cases
from riskloom.reports.store import REPORTS, REPORTS_CSV
from riskloom.sources.json_lines import payload_file
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import Workspace

PREDICTIONS = "predictions.parquet"
OUTPUTS = (PREDICTIONS, payload_file("shap"), REPORTS, REPORTS_CSV, SUMMARY)


def report_applicants(
    applications_df: DataFrame,
    model: Model,
    outputs: Outputs,
    options: ReportOptions = ReportOptions(),
    threshold: float = DEFAULT_THRESHOLD,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write each applicant's prediction, Shapley payload and reports, and return the reports.

    Reports are numbered in applicant ID order, and the applicant ID also serves as ``line_id``.
    """
    outputs.claim(OUTPUTS)
    inputs_df = spread(model.inputs(applications_df, APPLICANT_ID_COL))
    with Workspace(outputs.spark, "new-applicants") as workspace:
        explanations_df = workspace.store(
            shapley_explanations(inputs_df, model, threshold, top_k).drop(
                "contributions"
            )
        )
        cases_df = explanations_df.selectExpr(
            f"bigint({APPLICANT_ID_COL}) AS line_id",
            "'shap' AS source_method",
            "'shap' AS method",
            f"string({APPLICANT_ID_COL}) AS applicant_id",
            "string(NULL) AS cohort_name",
            "predicted_probability",
            f"{double_literal(threshold)} AS threshold",
            "predicted_label",
            "int(NULL) AS actual_label",
            "true AS explanation_generated",
            "string(NULL) AS source_failure_reason",
            "increasing",
            "decreasing",
        )
        payloads_df = shapley_payloads(
            explanations_df.withColumn("split_name", lit("test")), model, threshold
        )
        reports_df, *_ = run_concurrently(
            outputs.spark,
            partial(report_cases, cases_df, outputs, options),
            partial(
                outputs.parquet,
                PREDICTIONS,
                explanations_df.drop("increasing", "decreasing", "key"),
            ),
            partial(outputs.json_lines, payload_file("shap"), payloads_df),
        )
    return reports_df
