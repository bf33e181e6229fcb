"""Approximate metrics with guaranteed error bounds. Only bounded aggregates are shuffled; rows are not ranked."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from riskloom.conventions import TARGET_COL
from riskloom.evaluation.metrics import PR_AUC, ROC_AUC, compute_metrics
from riskloom.evaluation.scores import CANDIDATE_COL
from riskloom.operators.actions import collect_summary
from riskloom.operators.frames import create_local_dataframe, union_all

# Bins per unit of log-odds, and the log-odds clipping bound. Binning on log-odds keeps bins narrow near 0 and 1.
GRID_RESOLUTION, GRID_END = 256, 32
_ESTIMATES_SCHEMA = f"{CANDIDATE_COL} string, row_count bigint, positive_count bigint, roc_auc double, pr_auc double"


def estimate_ranking_metrics(
    scores_df: DataFrame,
    candidates: Sequence[str],
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision from fixed score bins, within the given absolute tolerances.

    Scores in the same bin are treated as ties. The bins also give a worst-case error bound; candidates whose
    scores are too concentrated to meet the tolerances fall back to exact computation.
    """
    log_odds = f"if(score = 1, {GRID_END}, least(greatest(ln(score / (1 - score)), -{GRID_END}), {GRID_END}))"
    bins_df = scores_df.groupBy(
        CANDIDATE_COL, expr(f"floor({log_odds} * {GRID_RESOLUTION}) AS cell")
    ).agg(
        expr(f"count_if({TARGET_COL} = 1) AS positives"),
        expr(f"count_if(NOT {TARGET_COL} <=> 1) AS negatives"),
        expr("min(score) < max(score) AS is_mixed"),
    )
    window = f"OVER (PARTITION BY {CANDIDATE_COL} ORDER BY cell DESC)"
    cumulative_df = bins_df.selectExpr(
        "*",
        f"sum(positives) {window} AS positives_running",
        f"sum(negatives) {window} AS negatives_running",
    )
    first_positive_rank = "(positives_running - positives + 1)"
    max_precision = "try_divide(positives_running, positives_running + negatives_running - negatives)"
    min_precision = (
        f"{first_positive_rank} / ({first_positive_rank} + negatives_running)"
    )
    roc_error_bound = "sum(if(is_mixed, positives / 2 * negatives, 0)) / nullif(double(sum(positives)) * sum(negatives), 0)"
    pr_error_bound = f"sum(if(is_mixed, positives * ({max_precision} - {min_precision}), 0)) / nullif(sum(positives), 0)"
    summary_df = cumulative_df.groupBy(CANDIDATE_COL).agg(
        expr("sum(positives + negatives) AS row_count"),
        expr("sum(positives) AS positive_count"),
        expr(f"{ROC_AUC} AS roc_auc"),
        expr(f"{PR_AUC} AS pr_auc"),
        expr(
            f"{roc_error_bound} > {roc_tolerance} OR {pr_error_bound} > {pr_tolerance} AS too_coarse"
        ),
    )
    rows_by_candidate = {
        row[CANDIDATE_COL]: row for row in collect_summary(summary_df, "candidates")
    }
    estimate_rows = [
        row[:-1] for row in rows_by_candidate.values() if not row.too_coarse
    ]
    estimate_rows += [
        (name, 0, 0, None, 0.0) for name in candidates if name not in rows_by_candidate
    ]
    estimates_df = create_local_dataframe(
        scores_df.sparkSession, estimate_rows, _ESTIMATES_SCHEMA
    )
    fallback_candidates = [
        name for name, row in rows_by_candidate.items() if row.too_coarse
    ]
    if not fallback_candidates:
        return estimates_df
    exact_df = compute_metrics(
        scores_df.filter(col(CANDIDATE_COL).isin(fallback_candidates))
    ).withColumn("positive_count", expr("tp + fn"))
    return union_all([estimates_df, exact_df.select(*estimates_df.columns)])


def estimate_gain(scores_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate score cutoffs per risk decile, with exact population and default counts at or above each cutoff."""
    quantiles = ", ".join(str(decile / 10) for decile in range(9, 0, -1))
    percentiles_sql = (
        f"percentile_approx(score, array({quantiles}), {round(1 / rank_error)})"
    )
    cutoffs_df = scores_df.groupBy(CANDIDATE_COL).agg(
        expr(f"array_append({percentiles_sql}, min(score)) AS cutoffs")
    )
    # Collect the cutoffs (only ten per candidate) so that retried tasks use the same values.
    cutoffs_df = create_local_dataframe(
        scores_df.sparkSession,
        collect_summary(cutoffs_df, "candidates"),
        cutoffs_df.schema.toDDL(),
    )
    decile_structs = ", ".join(
        f"""struct({index + 1} AS decile, count(*) AS row_count, max(cutoffs[{index}]) AS cutoff,
            count_if(score >= cutoffs[{index}]) AS cumulative_population,
            count_if(score >= cutoffs[{index}] AND {TARGET_COL} = 1) AS cumulative_events)"""
        for index in range(10)
    )
    grouped = scores_df.join(broadcast(cutoffs_df), CANDIDATE_COL).groupBy(
        CANDIDATE_COL
    )
    totals_df = grouped.agg(
        expr(f"array({decile_structs}) AS deciles"),
        expr(f"count_if({TARGET_COL} = 1) AS events"),
    )
    lift = "coalesce(try_divide(cumulative_events / cumulative_population, events / row_count), 0)"
    return totals_df.selectExpr(CANDIDATE_COL, "events", "inline(deciles)").selectExpr(
        "* EXCEPT (events)", f"{lift} AS cumulative_lift"
    )
