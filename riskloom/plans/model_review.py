"""Human-readable model review: a leaderboard, plus five charts and a decile table per candidate."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from riskloom.conventions import DEFAULT_THRESHOLD
from riskloom.evaluation import curves
from riskloom.evaluation.charts import Chart
from riskloom.evaluation.comparison import compare_candidates
from riskloom.evaluation.outlines import CURVES, PIXEL_COLUMNS, downsample_curves
from riskloom.evaluation.scores import (
    CANDIDATE_COL,
    get_candidate_names,
    unpivot_scores,
)
from riskloom.functions import markdown
from riskloom.operators.actions import collect_summary, run_concurrently, memoize_action
from riskloom.sources.outputs import Outputs

OUTPUTS = REVIEW, CHARTS, OUTLINES = "review.md", "charts", "curve_outlines.parquet"
_ROC_CHART = Chart(
    "ROC curve", "False positive rate", "True positive rate", diagonal="Chance"
)
_PRECISION_RECALL_CHART = Chart("Precision and recall", "Recall", "Precision")
_GAIN_CHART = Chart(
    "Gain",
    "Share of applicants, riskiest first",
    "Share of defaults",
    diagonal="Chance",
)
_CALIBRATION_CHART = Chart(
    "Calibration",
    "Mean predicted probability",
    "Observed default rate",
    diagonal="Perfect",
)
_SCORES_CHART = Chart("Scores", "Predicted probability", "Applicants")
_LEADERBOARD_HEADERS = {
    "position": "Position",
    CANDIDATE_COL: "Candidate",
    "row_count": "Applicants",
    "roc_auc": "ROC AUC",
    "pr_auc": "Average precision",
    "f1": "F1",
    "brier_score": "Brier score",
}
_DECILE_HEADERS = {
    "bin": "Score decile",
    "row_count": "Applicants",
    "mean_predicted_probability": "Mean predicted probability",
    "observed_frequency": "Observed default rate",
}


def write_model_review(
    predictions_df: DataFrame, outputs: Outputs, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Write a review of every candidate in a prediction table and return the downsampled curves used in the charts.

    Rows are ranked once for all three curves and the deciles. Only downsampled curves and bins are collected, so their
    size depends only on the candidate count. Chart files are named by rank because candidate names are arbitrary text.
    Candidates without a valid score are listed on the page but have no rank or charts.
    """
    outputs.claim(OUTPUTS)
    candidate_names = get_candidate_names(predictions_df)
    scores_df = unpivot_scores(predictions_df)
    get_score_points = memoize_action(lambda: curves.score_points(scores_df))
    get_downsampled_curves = memoize_action(
        lambda: outputs.parquet(OUTLINES, downsample_curves(get_score_points()))
    )

    def collect_by_candidate(
        summary_df: DataFrame, sort_col: str
    ) -> dict[str, list[Row]]:
        max_rows = len(candidate_names) * len(CURVES) * 4 * PIXEL_COLUMNS
        rows_by_candidate = defaultdict(list)
        for row in sorted(
            collect_summary(summary_df, "chart points", max_rows),
            key=lambda row: row[sort_col],
        ):
            rows_by_candidate[row[CANDIDATE_COL]].append(row)
        return rows_by_candidate

    leaderboard, curve_points, deciles, histograms = run_concurrently(
        outputs.spark,
        lambda: collect_summary(
            compare_candidates(predictions_df, threshold=threshold), "candidates"
        ),
        lambda: collect_by_candidate(get_downsampled_curves(), "called"),
        lambda: collect_by_candidate(
            curves.calibration_bins(get_score_points()), "bin"
        ),
        lambda: collect_by_candidate(
            curves.score_histogram(scores_df, candidate_names), "bin"
        ),
    )
    leaderboard.sort(key=lambda candidate: candidate.position)
    blocks = [
        f"F1 counts a probability of {threshold} or more as a default.",
        _render_table(_LEADERBOARD_HEADERS, leaderboard),
    ]
    if unscored := sorted(
        set(candidate_names) - {candidate[CANDIDATE_COL] for candidate in leaderboard}
    ):
        blocks.append(
            f"Without any usable score: {', '.join(map(markdown.shown, unscored))}."
        )
    for candidate in leaderboard:
        name, images = candidate[CANDIDATE_COL], []
        for chart_type, svg in _render_charts(
            candidate, curve_points[name], deciles[name], histograms[name]
        ).items():
            path = f"{CHARTS}/{candidate.position}_{chart_type}.svg"
            outputs.text(path, svg)
            images.append(f"![{chart_type}]({path})")
        heading = f"## {candidate.position}. {markdown.shown(name)}"
        blocks += [
            heading,
            "\n".join(images),
            _render_table(_DECILE_HEADERS, deciles[name]),
        ]
    outputs.text(REVIEW, markdown.page("Model review", *blocks))
    return get_downsampled_curves()


def _render_charts(
    candidate: Row,
    curve_points: Sequence[Row],
    deciles: Sequence[Row],
    histogram: Sequence[Row],
) -> dict[str, str]:
    name = candidate[CANDIDATE_COL]
    points_by_curve = {
        curve: [(row.x, row.y) for row in curve_points if row.curve == curve]
        for curve in CURVES
    }
    # Average precision is the area under a step function: precision is constant over each recall increment.
    recalls = [0, *(recall for recall, _ in points_by_curve["precision_recall"])]
    steps = [
        (x, y)
        for prev_recall, (recall, y) in zip(
            recalls, points_by_curve["precision_recall"]
        )
        for x in (prev_recall, recall)
    ]
    calibration_points = [
        (row.mean_predicted_probability, row.observed_frequency) for row in deciles
    ]
    annotations = [
        (point, f"predicted {point[0]:.4f}, observed {point[1]:.4f}")
        for point in calibration_points
    ]
    auc = markdown.shown(candidate.roc_auc)
    avg_precision = markdown.shown(candidate.pr_auc)
    return {
        "roc": _ROC_CHART.line(
            f"{name}, area {auc}", [(0, 0), *points_by_curve["roc"]]
        ),
        "precision_recall": _PRECISION_RECALL_CHART.line(
            f"{name}, average precision {avg_precision}", steps
        ),
        "gain": _GAIN_CHART.line(name, [(0, 0), *points_by_curve["gain"]]),
        "calibration": _CALIBRATION_CHART.line(name, calibration_points, annotations),
        "scores": _SCORES_CHART.bars(name, [row.row_count for row in histogram]),
    }


def _render_table(headers: dict[str, str], rows: Sequence[Row]) -> str:
    return markdown.table(
        list(headers.values()), ([row[name] for name in headers] for row in rows)
    )
