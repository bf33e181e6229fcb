"""Calibration queries over the stored predictions in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from riskloom.calibration.isotonic import fit_isotonics
from riskloom.calibration.maps import apply_calibration, cross_fit
from riskloom.calibration.sigmoid import fit_sigmoids
from riskloom.conventions import DEFAULT_CANDIDATE
from riskloom.evaluation.comparison import UNCALIBRATED
from riskloom.evaluation.scores import (
    CANDIDATE_COL,
    get_candidate_names,
    count_labels_by_score,
    unpivot_scores,
)
from riskloom.operators.frames import create_local_dataframe
from riskloom.sources.catalog import read_table
from riskloom.sources.scratch import materialize


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid per uncalibrated candidate and return its parameters with the Brier score before and after."""
    counts = _load_uncalibrated_counts(spark, data_dir)
    rows = [
        (name, sigmoid.slope, sigmoid.intercept)
        for name, sigmoid in fit_sigmoids(counts, CANDIDATE_COL).items()
    ]
    params_df = create_local_dataframe(
        spark, rows, f"{CANDIDATE_COL} string, slope double, intercept double"
    )
    brier_template = "sum(positives * pow(1 - {0}, 2) + negatives * pow({0}, 2)) / sum(positives + negatives) AS {1}"
    return (
        counts.join(broadcast(params_df), CANDIDATE_COL)
        .withColumn("mapped", expr("1 / (1 + exp(-(slope * score + intercept)))"))
        .groupBy(*params_df.columns)
        .agg(
            expr("sum(positives + negatives) AS row_count"),
            expr(brier_template.format("score", "brier_before")),
            expr(brier_template.format("mapped", "brier_after")),
        )
        .select(
            CANDIDATE_COL,
            "row_count",
            "slope",
            "intercept",
            "brier_before",
            "brier_after",
        )
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the isotonic-calibrated default probability for each distinct score of each uncalibrated candidate."""
    counts = _load_uncalibrated_counts(spark, data_dir)
    return counts.selectExpr(
        CANDIDATE_COL,
        "score",
        "positives + negatives AS row_count",
        "positives AS positive_count",
    ).withColumn(
        "calibrated_probability",
        apply_calibration(fit_isotonics(counts, CANDIDATE_COL), CANDIDATE_COL),
    )


def cross_fitted_calibration(
    spark: SparkSession, data_dir: str, candidate: str = DEFAULT_CANDIDATE
) -> DataFrame:
    """Calibrate each applicant's score with sigmoid and isotonic calibrators fitted on the other folds."""
    scored_df = unpivot_scores(
        read_table(spark, data_dir, "stored_predictions"), [candidate]
    )
    return cross_fit(scored_df.select("sk_id_curr", "fold", "target", "score"))


def _load_uncalibrated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "stored_predictions")
    candidates = [
        name
        for name in get_candidate_names(predictions)
        if name.endswith(f"_{UNCALIBRATED}")
    ]
    return materialize(count_labels_by_score(unpivot_scores(predictions, candidates)))
