"""Render each report as a Markdown document with metadata, narrative and evidence, using column expressions.

Documents are stored as table rows, since one file per report would not scale to millions of applicants.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, size, transform, when

from riskloom.functions import markdown
from riskloom.functions.text import fill_template, format_fixed_point, text_or_default
from riskloom.operators.actions import collect_summary
from riskloom.reports.store import REPORTS
from riskloom.sources.outputs import Outputs

OUTPUTS = DOCUMENTS, OVERVIEW = "documents.parquet", "overview.md"
_DOCUMENT_TEMPLATE = """# Applicant {applicant_id}: {report_type} report

| Report | Method | Cohort | Default probability | Threshold | Written by |
| --- | --- | --- | --- | --- | --- |
| {report_id} | {method} | {cohort_name} | {predicted_probability} | {threshold} | {written_by} |

## Narrative

{narrative}

## Evidence

{evidence}

> {disclaimer}
"""
_EVIDENCE_HEADER = "| Feature | Risk | Contribution |\n| --- | --- | --- |"
_STORED_REPORT_SCHEMA = """line_id bigint, report_type string, report_id string, applicant_id string, method string,
    cohort_name string, predicted_probability double, threshold double, fallback_generated boolean,
    generated_text string, disclaimer string,
    supporting_features array<struct<direction: string, feature_name: string, contribution: double>>"""


def read_finished_reports(spark: SparkSession, run_dir: str) -> DataFrame:
    """Read a run's reports, including backfilled ones, with only the columns needed for rendering."""
    return (
        spark.read.schema(_STORED_REPORT_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{run_dir}/{REPORTS}")
    )


def render_documents(reports: DataFrame) -> DataFrame:
    """Return each report's keys and rendered ``document``. Text is escaped, never truncated; nulls become "n/a"."""
    reports = reports.withColumn(
        "written_by", expr("if(fallback_generated, 'template', 'language model')")
    )
    keys = ("report_type", "report_id", "applicant_id", "method", "written_by")
    document = fill_template(
        _DOCUMENT_TEMPLATE,
        **{name: markdown.cell(name) for name in (*keys, "cohort_name", "disclaimer")},
        **{
            name: text_or_default(format_fixed_point(name, 3), markdown.ABSENT)
            for name in ("predicted_probability", "threshold")
        },
        narrative=text_or_default(markdown.escaped("generated_text"), markdown.ABSENT),
        evidence=_render_evidence(col("supporting_features")),
    )
    return reports.select("line_id", *keys, document.alias("document"))


def write_documents(reports: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the rendered documents and an overview page of report counts, and return the documents."""
    outputs.claim(OUTPUTS)
    documents = outputs.parquet(DOCUMENTS, render_documents(reports))
    counts = collect_summary(
        documents.groupBy("report_type", "method", "written_by").count(),
        "kinds of report",
    )
    counts_table = markdown.table(
        ("Report type", "Method", "Written by", "Reports"), sorted(counts, key=str)
    )
    total_line = f"Reports in `{DOCUMENTS}`: {sum(row['count'] for row in counts):,}"
    outputs.text(OVERVIEW, markdown.page("Risk reports", total_line, counts_table))
    return documents


def _render_evidence(features: Column) -> Column:
    def render_row(entry: Column) -> Column:
        return fill_template(
            "| {feature} | {effect} | {contribution} |",
            feature=markdown.cell(entry["feature_name"]),
            effect=when(entry["direction"] == "risk_increasing", "raises").otherwise(
                "lowers"
            ),
            contribution=text_or_default(
                format_fixed_point(entry["contribution"], 6), markdown.ABSENT
            ),
        )

    evidence_table = concat_ws(
        "\n", lit(_EVIDENCE_HEADER), transform(features, render_row)
    )
    return when(size(features) > 0, evidence_table).otherwise("None.")
