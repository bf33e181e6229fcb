"""Evaluation queries over the stored predictions in a data directory. Outputs go to a new scratch directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from riskloom.conventions import DEFAULT_THRESHOLD
from riskloom.evaluation import estimates
from riskloom.evaluation.comparison import (
    TUNED,
    build_selection_summary,
    select_best_per_source,
    compare_candidates,
)
from riskloom.evaluation.metrics import (
    compute_training_class_balance,
    compute_fold_metrics,
    summarise_folds,
)
from riskloom.evaluation.scores import (
    CANDIDATE_COL,
    get_candidate_names,
    unpivot_scores,
)
from riskloom.operators.actions import collect_summary
from riskloom.sources.catalog import read_table
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_predictions")


def gain_lift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate risk decile cutoffs and compute the exact gain at each, without ranking rows."""
    return estimates.estimate_gain(unpivot_scores(_read_predictions(spark, data_dir)))


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's ROC AUC (within 0.002) and average precision (within 0.01) in a single scan."""
    predictions_df = _read_predictions(spark, data_dir)
    return estimates.estimate_ranking_metrics(
        unpivot_scores(predictions_df), get_candidate_names(predictions_df)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's training class balance and the positive class weight that offsets the imbalance."""
    return compute_training_class_balance(_read_predictions(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's ranking, classification and probability metrics per fold and overall."""
    return compute_fold_metrics(unpivot_scores(_read_predictions(spark, data_dir)))


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise candidate stability as the mean and standard deviation of ten metrics from :func:`fold_metrics`."""
    return summarise_folds(fold_metrics(spark, data_dir))


def calibration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare calibrated and uncalibrated tuned candidates on ranking and probability metrics."""
    id_cols = (CANDIDATE_COL, "model_family", "calibration_method", "is_calibrated")
    leaderboard_df = compare_candidates(
        _read_predictions(spark, data_dir), source=TUNED
    )
    return leaderboard_df.selectExpr(
        *id_cols, "roc_auc", "pr_auc", "f1", "brier_score", "log_loss", "position"
    )


def candidate_comparison(
    spark: SparkSession, data_dir: str, families: Collection[str] | None = None
) -> DataFrame:
    """Return a leaderboard of the given families' baseline and tuned candidates, and write it as CSV."""
    leaderboard_df = compare_candidates(_read_predictions(spark, data_dir), families)
    leaderboard_df = materialize(
        leaderboard_df.drop(
            "row_count", "tn", "fp", "fn", "tp", "brier_score", "log_loss"
        )
    )
    Outputs.fresh(spark, "comparison").report(
        "candidate_comparison.csv", leaderboard_df, "position"
    )
    return leaderboard_df


def select_best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best baseline and the final candidate with their justifications, and write each as JSON."""
    best_df = select_best_per_source(
        compare_candidates(_read_predictions(spark, data_dir))
    )
    outputs = Outputs.fresh(spark, "selection")
    for row in collect_summary(best_df, "sources"):
        outputs.document(
            f"best_{row.source}_candidate.json",
            build_selection_summary(row, DEFAULT_THRESHOLD),
        )
    return best_df.select(
        "source",
        CANDIDATE_COL,
        "model_family",
        "calibration_method",
        "roc_auc",
        "is_final",
        "justification",
    )
