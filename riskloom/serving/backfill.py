"""Batch backfill of explanations and reports that were requested but not found."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, struct, to_json, when

from riskloom.conventions import (
    APPLICANT_ID_COL,
    DEFAULT_THRESHOLD,
    EXPLANATION_METHODS,
    SPLIT_COL,
)
from riskloom.explain.local import shapley_explanations, shapley_payloads
from riskloom.explain.payloads import DEFAULT_TOP_K
from riskloom.functions.sql_text import text_array
from riskloom.modeling.encoding import INPUTS_COLUMN
from riskloom.modeling.model import Model
from riskloom.operators.frames import union_all
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import row_numbers
from riskloom.reports.assembly import REPORT_KEY, assign_report_ids
from riskloom.reports.cases import AUTO, select_valid_cases, parse_lines
from riskloom.reports.narratives import NO_LANGUAGE_MODEL, REPORT_TYPES
from riskloom.reports.store import ReportStore, finished_reports, provenance
from riskloom.serving.requests import (
    EXPLAIN,
    RISK_REPORT,
    deduplicate_requests,
    requested_applicants,
)
from riskloom.serving.retrieval import (
    ALL_TYPES,
    NOT_FOUND,
    explanation_responses,
    explanation_lookup,
    report_outcomes,
)
from riskloom.sources.outputs import KEEP_NULL_FIELDS, Outputs
from riskloom.sources.scratch import Workspace

UNMET_REQUESTS = "unmet_requests.jsonl"
UNKNOWN_SOURCE = "The requested explanation source is unknown"
NO_CASE = "The applicant has no usable explanation in the requested source"
NO_FALLBACK = f"The request allows no fallback: {NO_LANGUAGE_MODEL}"


def explain_missing(
    request_log: DataFrame,
    lines: DataFrame,
    applications: DataFrame,
    model: Model,
    threshold: float = DEFAULT_THRESHOLD,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute missing Shapley explanations for known applicants whose requests allow generation.

    The result includes ``request_count``. ``applications`` contains both splits; if an ID appears in both, its
    training row is used.
    """
    responses = explanation_responses(
        deduplicate_requests(request_log, EXPLAIN), explanation_lookup(lines)
    )
    unmatched = responses.filter(
        f"outcome = '{NOT_FOUND}' AND may_generate AND method IN ('{AUTO}', 'shap')"
    )
    numeric_id = col("applicant_id").try_cast("bigint")
    request_counts = (
        unmatched.groupBy("applicant_id")
        .agg(count("*").alias("request_count"))
        .filter(numeric_id.cast("string") == col("applicant_id"))
        .select(numeric_id.alias(APPLICANT_ID_COL), "request_count")
    )
    rows = model.inputs(
        applications.join(request_counts, APPLICANT_ID_COL),
        APPLICANT_ID_COL,
        "request_count",
        SPLIT_COL,
    )
    preferred_row = expr(
        f"max_by(struct({SPLIT_COL}, {INPUTS_COLUMN}), {SPLIT_COL} = 'train') AS own"
    )
    inputs = (
        rows.groupBy(APPLICANT_ID_COL, "request_count")
        .agg(preferred_row)
        .select(APPLICANT_ID_COL, "request_count", "own.*")
    )
    return shapley_explanations(inputs, model, threshold, top_k)


def merge_explanations(
    lines: DataFrame,
    explanations: DataFrame,
    model: Model,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Append one line per newly explained applicant, leaving existing lines unchanged."""
    max_line_id = lines.selectExpr("coalesce(max(line_id), 0)").first()[0]
    payloads = shapley_payloads(explanations, model, threshold).select(
        "applicant_id", to_json(struct("*"), KEEP_NULL_FIELDS).alias("line_text")
    )
    numbered = row_numbers(payloads, [], ["applicant_id"])
    new_lines = numbered.selectExpr(
        f"{max_line_id} + row_number AS line_id", "'shap' AS source_method", "line_text"
    )
    return union_all([lines, new_lines])


def backfill_reports(
    request_log: DataFrame, lines: DataFrame, store: ReportStore, outputs: Outputs
) -> int:
    """Add missing reports to the store for requests that allow generation, and return the number added.

    The requested report types are built from the applicant's first case in the specified source, or in the
    highest-priority source that has one. Narratives are deterministic, and report IDs match those of a full run on the
    same lines. Requests that cannot be fulfilled are written to ``outputs`` with a reason. The backfill is idempotent.
    """
    outputs.claim([UNMET_REQUESTS])
    with Workspace(outputs.spark, "report-backfill") as workspace:
        cases = workspace.store(select_valid_cases(parse_lines(lines)))
        requests = deduplicate_requests(request_log, RISK_REPORT)
        outcomes = report_outcomes(
            requests, store.covering(requested_applicants(requests, RISK_REPORT))
        )
        candidates = workspace.store(
            _with_cases(
                outcomes.filter(f"outcome = '{NOT_FOUND}' AND may_generate"), cases
            )
        )
        outputs.json_lines(
            UNMET_REQUESTS, candidates.filter("reason IS NOT NULL").drop("line_id")
        )

        types_expr = f"explode(if(wanted = '{ALL_TYPES}', {text_array(REPORT_TYPES)}, array(wanted))) AS report_type"
        requested_reports = candidates.filter("reason IS NULL").selectExpr(
            "line_id", types_expr
        )
        request_counts = requested_reports.groupBy(*REPORT_KEY).agg(
            count("*").alias("request_count")
        )
        new_reports = workspace.store(
            finished_reports(
                assign_report_ids(cases).join(request_counts, list(REPORT_KEY)),
                provenance(),
            )
        )
        store.add(new_reports)
        return new_reports.count()


def _with_cases(requests: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each request with its matching case's ``line_id``, and a ``reason`` if it cannot be fulfilled."""
    agg_exprs = [
        f"min(line_id) FILTER (WHERE source_method = '{name}') AS {name}"
        for name in EXPLANATION_METHODS
    ]
    joined = Lookup.of(
        cases.groupBy("applicant_id").agg(*map(expr, agg_exprs)), ["applicant_id"]
    ).join(requests)
    preferences = ", ".join(
        f"if(source IN ('{AUTO}', '{name}'), {name}, NULL)"
        for name in EXPLANATION_METHODS
    )
    reason = (
        when(isnull("source"), UNKNOWN_SOURCE)
        .when(isnull("line_id"), NO_CASE)
        .when(~col("may_fall_back"), NO_FALLBACK)
    )
    resolved = joined.withColumn("line_id", expr(f"coalesce({preferences})"))
    return resolved.select(
        "request_id", "applicant_id", "wanted", "line_id", reason.alias("reason")
    )
