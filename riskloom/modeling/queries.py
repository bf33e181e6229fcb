"""Modelling queries over a directory of Parquet tables. Output files go to a new scratch directory."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.calibration.maps import CALIBRATION_METHODS
from riskloom.conventions import (
    APPLICANT_ID_COL,
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    TARGET_COL,
)
from riskloom.evaluation.comparison import UNCALIBRATED
from riskloom.evaluation.metrics import compute_fold_metrics
from riskloom.evaluation.scores import SCORE_PREFIX
from riskloom.features.application import union_splits, nullify_date_sentinels
from riskloom.modeling.binning import MAX_BINS
from riskloom.modeling.dataset import Matrices
from riskloom.modeling.encoding import CategoryCodes, feature_names, encode_features
from riskloom.modeling.folds import assign_folds
from riskloom.modeling.model import Model
from riskloom.sources.catalog import read_table, read_tables
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import new_scratch_path

_FOLD_COLUMNS = (APPLICANT_ID_COL, TARGET_COL, "fold")


def encode_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the application features numerically, using the same category codes for training and test rows."""
    split_dfs = read_tables(
        spark, data_dir, ["application_train", "application_test"]
    ).values()
    applications_df = nullify_date_sentinels(union_splits(*split_dfs))
    return encode_features(
        applications_df,
        CategoryCodes.fit(applications_df, feature_names(applications_df)),
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    num_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the training applicants to randomized stratified folds."""
    return assign_folds(
        read_table(spark, data_dir, "application_train"), num_folds, seed
    ).select(*_FOLD_COLUMNS)


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all unlabelled applicants with the production model, write the scores as Parquet and return them."""
    scores_df = Model.in_service(spark, data_dir).score(
        read_table(spark, data_dir, "application_test"), APPLICANT_ID_COL
    )
    return Outputs.fresh(spark, "scores").parquet("predictions.parquet", scores_df)
