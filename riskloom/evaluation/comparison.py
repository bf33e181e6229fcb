"""Leaderboards and production candidate selection. These tables have one row per candidate."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from riskloom.conventions import DEFAULT_THRESHOLD
from riskloom.evaluation.metrics import compute_metrics
from riskloom.evaluation.scores import (
    CANDIDATE_COL,
    get_candidate_names,
    unpivot_scores,
)
from riskloom.functions.text import fill_template, format_fixed_point
from riskloom.operators.actions import collect_summary
from riskloom.operators.frames import create_local_dataframe
from riskloom.sources.outputs import utc_now

BASELINE, TUNED = "baseline", "tuned"
UNCALIBRATED = "none"
JUSTIFICATION_TEMPLATE = "Selected highest roc_auc candidate ({name}, {roc_auc}) with tie-breakers on PR AUC and F1."


def candidate_name(family: str, source: str, method: str = UNCALIBRATED) -> str:
    return f"{family}_{source}_{method}"


def parse_candidate_name(name: str) -> list[str]:
    """Split a candidate name into family, source and calibration method. The family may contain underscores."""
    parts = name.rsplit("_", 2)
    if len(parts) != 3:
        raise ValueError(
            f"{name!r} does not read <model_family>_<source>_<calibration_method>"
        )
    return parts


def rank_candidates(
    metrics_df: DataFrame, candidate_col: str = CANDIDATE_COL
) -> DataFrame:
    """Rank candidates by ROC AUC, breaking ties by average precision, then F1, then name."""
    # Round average precision so that floating-point summation order cannot break a true tie.
    order_by = f"roc_auc DESC NULLS LAST, round(pr_auc, 12) DESC NULLS LAST, f1 DESC NULLS LAST, {candidate_col}"
    return metrics_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS position"
    )


def build_leaderboard(metrics_df: DataFrame) -> DataFrame:
    """Add the parsed name components and rank to each candidate's overall metrics."""
    parsed_df = metrics_df.selectExpr(
        CANDIDATE_COL,
        f"regexp_replace({CANDIDATE_COL}, '(_[^_]*){{2}}$', '') AS model_family",
        f"split_part({CANDIDATE_COL}, '_', -2) AS source",
        f"split_part({CANDIDATE_COL}, '_', -1) AS calibration_method",
        f"source = '{TUNED}' AS is_tuned",
        f"calibration_method != '{UNCALIBRATED}' AS is_calibrated",
        f"* EXCEPT ({CANDIDATE_COL})",
    )
    return rank_candidates(parsed_df)


def compare_candidates(
    predictions_df: DataFrame,
    families: Collection[str] | None = None,
    source: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Build a leaderboard from a prediction table, reading only the selected candidates' score columns."""
    parsed_names = {
        name: parse_candidate_name(name) for name in get_candidate_names(predictions_df)
    }
    if unknown_families := set(families or ()) - {
        family for family, _, _ in parsed_names.values()
    }:
        raise ValueError(
            f"The predictions hold no candidate of the families {sorted(unknown_families)}"
        )
    selected_candidates = [
        name
        for name, (family, candidate_source, _) in parsed_names.items()
        if (families is None or family in families)
        and source in (None, candidate_source)
    ]
    return build_leaderboard(
        compute_metrics(
            unpivot_scores(predictions_df, selected_candidates), threshold=threshold
        )
    )


def select_best_per_source(leaderboard_df: DataFrame) -> DataFrame:
    """Return the top-ranked candidate per source with a justification. Raise if the leaderboard is empty.

    Only the tuned candidate is marked final, even if a baseline outperforms it: baselines are for comparison only.
    """
    roc_auc = coalesce(format_fixed_point("roc_auc", 6), lit("nan"))
    best_df = (
        leaderboard_df.selectExpr(
            "*", "position = min(position) OVER (PARTITION BY source) AS leads"
        )
        .filter("leads")
        .selectExpr("* EXCEPT (leads)", "is_tuned AS is_final")
        .withColumn(
            "justification",
            fill_template(
                JUSTIFICATION_TEMPLATE, name=col(CANDIDATE_COL), roc_auc=roc_auc
            ),
        )
    )
    best_rows = collect_summary(best_df, "sources")
    if not best_rows:
        raise ValueError("There is no candidate to choose from")
    return create_local_dataframe(
        leaderboard_df.sparkSession, best_rows, best_df.schema.toDDL()
    )


def build_selection_summary(candidate: Row, threshold: float) -> dict:
    """Convert a :func:`select_best_per_source` row to the summary read by downstream stages and the audit."""
    return candidate.asDict() | {
        "primary_metric": "roc_auc",
        "threshold": threshold,
        "generated_at": utc_now(),
    }
