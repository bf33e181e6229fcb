"""Ranking, classification and probability metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.conventions import DEFAULT_THRESHOLD, TARGET_COL
from riskloom.evaluation.scores import (
    CANDIDATE_COL,
    with_cumulative_counts,
    count_labels_by_score,
)
from riskloom.functions.sql_text import double_literal
from riskloom.operators.frames import create_local_dataframe, union_all

OVERALL = "overall"
LOG_LOSS_CLIP = 1e-6
SUMMARY_METRICS = (
    "roc_auc",
    "pr_auc",
    "precision",
    "recall",
    "f1",
    "accuracy",
    "tn",
    "fp",
    "fn",
    "tp",
)

# Aggregates over ``with_cumulative_counts``. For each negative, count higher-scored positives plus half the tied ones.
ROC_AUC = "try_divide(sum(negatives * (positives_running - positives / 2)), double(sum(positives)) * sum(negatives))"
# Average precision uses step-wise integration, whereas Spark ML's areaUnderPR uses the trapezoidal rule.
PR_AUC = """coalesce(try_divide(
    sum(positives * (positives_running / (positives_running + negatives_running))), sum(positives)), 0)"""

CONFUSION_RATES = (
    "coalesce(try_divide(tp, tp + fp), 0) AS precision",
    "coalesce(try_divide(tp, tp + fn), 0) AS recall",
    "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
    "coalesce(try_divide(tp + tn, tn + fp + fn + tp), 0) AS accuracy",
)


def compute_metrics(
    scores_df: DataFrame,
    group_cols: Sequence[str] = (CANDIDATE_COL,),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute exact metrics for each group of scored rows. ROC AUC is null if a group has only one class."""
    predicted_positive = f"score >= {double_literal(threshold)}"
    clipped_score = f"least(greatest(score, {double_literal(LOG_LOSS_CLIP)}), {double_literal(1 - LOG_LOSS_CLIP)})"
    agg_exprs = (
        "sum(positives + negatives) AS row_count",
        f"{ROC_AUC} AS roc_auc",
        f"{PR_AUC} AS pr_auc",
        f"sum(if({predicted_positive}, 0, negatives)) AS tn",
        f"sum(if({predicted_positive}, negatives, 0)) AS fp",
        f"sum(if({predicted_positive}, 0, positives)) AS fn",
        f"sum(if({predicted_positive}, positives, 0)) AS tp",
        "sum(positives * pow(1 - score, 2) + negatives * pow(score, 2)) AS squared_error",
        f"-sum(positives * ln({clipped_score}) + negatives * ln(1 - {clipped_score})) AS surprise",
    )
    totals_df = (
        with_cumulative_counts(count_labels_by_score(scores_df, group_cols), group_cols)
        .groupBy(*group_cols)
        .agg(*map(expr, agg_exprs))
    )
    loss_exprs = (
        "squared_error / row_count AS brier_score",
        "surprise / row_count AS log_loss",
    )
    return totals_df.selectExpr(
        "* EXCEPT (squared_error, surprise)", *CONFUSION_RATES, *loss_exprs
    )


def compute_fold_metrics(
    scores_df: DataFrame,
    candidate_col: str = CANDIDATE_COL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run :func:`compute_metrics` per fold and on all folds pooled, reported as fold ``overall``."""
    exploded_df = scores_df.withColumn(
        "fold", expr(f"explode(array(string(fold), '{OVERALL}'))")
    )
    return compute_metrics(exploded_df, [candidate_col, "fold"], threshold)


def summarise_folds(
    fold_metrics_df: DataFrame, candidate_col: str = CANDIDATE_COL
) -> DataFrame:
    """Compute each metric's mean and sample standard deviation over a candidate's rows, including ``overall``."""
    agg_exprs = [
        f"{stat}({metric}) AS {metric}_{stat}"
        for metric in SUMMARY_METRICS
        for stat in ("mean", "std")
    ]
    return fold_metrics_df.groupBy(candidate_col).agg(*map(expr, agg_exprs))


def compute_training_class_balance(labelled_df: DataFrame) -> DataFrame:
    """Compute training class counts and the positive class weight per held-out fold; ``none`` uses all rows."""
    fold_counts_df = labelled_df.groupBy(expr("string(fold) AS held_out_fold")).agg(
        expr("count(*) AS total"),
        expr(f"count_if({TARGET_COL} = 1) AS positive"),
        expr(f"count_if({TARGET_COL} = 0) AS negative"),
    )
    no_holdout_df = create_local_dataframe(
        labelled_df.sparkSession, [("none", 0, 0, 0)], fold_counts_df.schema.toDDL()
    )
    train_count_exprs = [
        f"sum({name}) OVER () - {name} AS {name}_count"
        for name in ("total", "positive", "negative")
    ]
    return (
        union_all([fold_counts_df, no_holdout_df])
        .selectExpr("held_out_fold", *train_count_exprs)
        .selectExpr(
            "*",
            "coalesce(try_divide(positive_count, total_count), 0) AS positive_rate",
            "coalesce(try_divide(nullif(negative_count, 0), positive_count), 1) AS positive_weight",
        )
    )
