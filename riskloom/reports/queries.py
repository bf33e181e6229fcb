"""Build cases and reports from a data directory's explanation lines. Outputs go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import spread
from riskloom.reports import assembly, cases
from riskloom.reports.documents import write_documents
from riskloom.reports.narratives import REPORT_TYPES, render_narratives
from riskloom.sources import files
from riskloom.sources.catalog import table_path
from riskloom.sources.json_lines import read_explanations
from riskloom.sources.outputs import Outputs, read_csv
from riskloom.sources.scratch import materialize


def read_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``explanation_lines`` table, falling back to the directory's JSON Lines explanation files."""
    lines_path = table_path(data_dir, "explanation_lines")
    return spread(
        read_explanations(
            spark, lines_path if files.exists(spark, lines_path) else data_dir
        )
    )


def stored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.select_valid_cases(
        cases.parse_lines(read_stored_lines(spark, data_dir))
    )


def load_explanation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines as typed cases with cleaned feature lists, and quarantine invalid lines."""
    return cases.load_cases(
        read_stored_lines(spark, data_dir), Outputs.fresh(spark, "cases")
    )


def explanation_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid lines with their error reasons, and write them to a quarantine directory."""
    errors = materialize(
        cases.select_parse_errors(cases.parse_lines(read_stored_lines(spark, data_dir)))
    )
    Outputs.fresh(spark, "line-errors").json_lines(cases.QUARANTINE_FILE, errors)
    return errors


def explanation_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable explanations, failed explanations and the resulting reports by method and cohort."""
    return cases.outcome_counts(stored_cases(spark, data_dir), len(REPORT_TYPES))


def first_report_cases(
    spark: SparkSession, data_dir: str, limit: int = cases.DEFAULT_CASE_LIMIT
) -> DataFrame:
    """Return the cases for a limited report run: the first ``limit`` from the preferred explanation file."""
    preferred_lines = cases.filter_lines_by_source(read_stored_lines(spark, data_dir))
    selected = cases.first_cases(
        cases.select_valid_cases(cases.parse_lines(preferred_lines)), limit
    )
    position = "row_number() OVER (ORDER BY line_id) AS position"
    return selected.selectExpr(
        position,
        "line_id",
        "source_method",
        "applicant_id",
        "method",
        "predicted_probability",
    )


def supporting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top risk-increasing and risk-decreasing features that support each case's reports."""
    with_features = stored_cases(spark, data_dir).withColumn(
        "entries", assembly.supporting_features()
    )
    exploded = with_features.selectExpr(
        "line_id", "applicant_id", "posexplode_outer(entries) AS (place, entry)"
    )
    return exploded.filter("place IS NOT NULL").selectExpr(
        "line_id", "place + 1 AS position", "applicant_id", "entry.*"
    )


def plain_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a deterministic plain-language narrative for each case."""
    return render_narratives(stored_cases(spark, data_dir), "plain")


def underwriter_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a deterministic bulleted summary of each case for underwriters."""
    return render_narratives(stored_cases(spark, data_dir), "underwriter")


def adverse_action_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a deterministic adverse-action draft for each case."""
    return render_narratives(stored_cases(spark, data_dir), "adverse-action")


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reports to flat CSV with supporting features serialized as JSON, and return the rows read back."""
    reports = assembly.with_generated_text(
        assembly.assign_report_ids(materialize(stored_cases(spark, data_dir)))
    )
    exported = reports.select(
        *assembly.REPORT_KEY,
        *("report_id", "applicant_id", "failure_reason", "generated_text"),
        assembly.supporting_features().alias("supporting_features"),
    )
    outputs = Outputs.fresh(spark, "export")
    outputs.csv("reports.csv", exported)
    return read_csv(spark, outputs.path("reports.csv"), exported.schema)
