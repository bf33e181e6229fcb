"""Write and audit the reports for one explanation source as three outputs that must stay consistent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.actions import run_concurrently
from riskloom.operators.frames import create_local_dataframe, union_all
from riskloom.reports.assembly import assign_report_ids, with_generated_text
from riskloom.reports.cases import (
    select_valid_cases,
    filter_lines_by_source,
    parse_lines,
)
from riskloom.reports.store import REPORTS, REPORTS_CSV
from riskloom.sources import files
from riskloom.sources.outputs import Outputs, read_csv
from riskloom.sources.publication import PublishDestination
from riskloom.sources.scratch import Workspace

TOTALS_FILE = "totals.json"
_REPORT_SCHEMA = """line_id bigint, report_type string, source_method string, ordinal bigint, report_id string,
    applicant_id string, method string, cohort_name string, predicted_probability double, threshold double,
    fallback_generated boolean, failure_reason string, generated_text string"""
_AUDIT_METRICS = {
    "report_count": "count(*)",
    "applicant_count": "count(DISTINCT applicant_id)",
    "text_length": "coalesce(sum(length(generated_text)), 0)",
}


def write_report_set(lines_df: DataFrame, source: str, outputs: Outputs) -> None:
    """Write one source's deterministic reports as JSON Lines and CSV, plus totals. No valid cases yields an empty set.

    Pass the outputs of :meth:`PublishDestination.publishing` to publish all three atomically.
    """
    outputs.claim([REPORTS, REPORTS_CSV, TOTALS_FILE])
    with Workspace(outputs.spark, "report-set") as workspace:
        cases_df = workspace.store(
            select_valid_cases(parse_lines(filter_lines_by_source(lines_df, source)))
        )
        reports_df = workspace.store(
            with_generated_text(assign_report_ids(cases_df)).select(
                StructType.fromDDL(_REPORT_SCHEMA).names
            )
        )
        *_, totals = run_concurrently(
            outputs.spark,
            partial(outputs.json_lines, REPORTS, reports_df),
            partial(outputs.csv, REPORTS_CSV, reports_df),
            _compute_audit_metrics(reports_df).first,
        )
    outputs.document(
        TOTALS_FILE, totals.asDict() | {"source_method": totals.source_method or source}
    )


def audit_report_set(spark: SparkSession, destination: str) -> DataFrame:
    """Read back each output of the currently published set and return its source and three audit metrics."""
    published_dir = PublishDestination(spark, destination).current().folder
    schema = StructType.fromDDL(_REPORT_SCHEMA)
    totals = files.read_json_document(spark, f"{published_dir}/{TOTALS_FILE}")
    totals_schema = ", ".join(
        ["source_method string", *(f"{name} bigint" for name in _AUDIT_METRICS)]
    )
    metrics_by_output = {
        "jsonl": _compute_audit_metrics(
            spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .json(f"{published_dir}/{REPORTS}")
        ),
        "csv": _compute_audit_metrics(
            read_csv(spark, f"{published_dir}/{REPORTS_CSV}", schema)
        ),
        "totals": create_local_dataframe(
            spark,
            [[totals[name] for name in ("source_method", *_AUDIT_METRICS)]],
            totals_schema,
        ),
    }
    audit_df = union_all(
        metrics_df.selectExpr(f"'{name}' AS output_name", "*")
        for name, metrics_df in metrics_by_output.items()
    )
    return audit_df.fillna(totals["source_method"], "source_method")


def _compute_audit_metrics(reports_df: DataFrame) -> DataFrame:
    source_sql = "if(min(source_method) <=> max(source_method), min(source_method), 'mixed') AS source_method"
    return reports_df.selectExpr(
        source_sql, *(f"{expr} AS {name}" for name, expr in _AUDIT_METRICS.items())
    )
