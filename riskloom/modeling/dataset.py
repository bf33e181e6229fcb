"""Prepare a feature matrix for boosting: validation, encoding, binning and fold assignment."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.conventions import (
    APPLICANT_ID_COL,
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    TARGET_COL,
)
from riskloom.features.application import separate_splits, union_splits
from riskloom.features.matrix import MATRIX_FILENAME, write_feature_matrix
from riskloom.modeling.binning import (
    DEFAULT_BINS,
    compute_bin_edges,
    bin_features,
    rebin_features,
    downsample_edges,
)
from riskloom.modeling.encoding import (
    INPUTS_COLUMN,
    CategoryCodes,
    feature_names,
    assemble_input_arrays,
)
from riskloom.modeling.folds import assign_folds
from riskloom.operators.actions import collect_summary, run_concurrently
from riskloom.quality.matrix_contract import enforce_contract
from riskloom.sources import files
from riskloom.sources.catalog import read_tables
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class Dataset:
    """Binned training and test data.

    ``rows`` contains the id, ``target``, ``fold``, ``deal_position`` and ``bins``; test rows have only id and bins.
    Category codes and bin edges are shared by all rows and folds. Both are computed without using labels.
    """

    rows: DataFrame
    features: tuple[str, ...]
    codes: CategoryCodes
    edges: np.ndarray
    class_sizes: tuple[int, int]
    test_size: int
    folds: int
    seed: int

    def labelled_only(self) -> "Dataset":
        return replace(
            self, rows=self.rows.filter(f"{TARGET_COL} IS NOT NULL"), test_size=0
        )

    def with_borders(self, max_edges: int) -> "Dataset":
        """Return a copy with adjacent bins merged so that each feature has at most ``max_edges`` split points."""
        edges = downsample_edges(self.edges, max_edges)
        return replace(
            self,
            rows=self.rows.withColumn(
                "bins", rebin_features("bins", self.edges, edges)
            ),
            edges=edges,
        )


@dataclass(frozen=True)
class Matrices:
    """Train and test matrices with fold and bin settings. Jobs that share an instance reuse its cached dataset."""

    train: DataFrame
    test: DataFrame
    folds: int = DEFAULT_FOLDS
    seed: int = DEFAULT_SEED
    bins: int = DEFAULT_BINS

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, **options: int) -> "Matrices":
        """Read the feature stage's matrix, falling back to the ``train_features`` and ``test_features`` tables."""
        if files.exists(spark, f"{data_dir}/{MATRIX_FILENAME}"):
            return cls(
                *separate_splits(spark.read.parquet(f"{data_dir}/{MATRIX_FILENAME}")),
                **options,
            )
        split_dfs = read_tables(
            spark, data_dir, ["train_features", "test_features"]
        ).values()
        return cls(
            *(df.toDF(*(name.lower() for name in df.columns)) for df in split_dfs),
            **options,
        )

    @classmethod
    def from_raw_tables(cls, spark: SparkSession, data_dir: str) -> "Matrices":
        """Build the feature matrix from raw Parquet tables and write it to the shared scratch space."""
        return cls(
            *separate_splits(
                write_feature_matrix(
                    read_tables(spark, data_dir), Outputs.fresh(spark, "matrix")
                )
            )
        )

    @cached_property
    def dataset(self) -> Dataset:
        return prepare_dataset(self.train, self.test, self.folds, self.seed, self.bins)


def prepare_dataset(
    train_df: DataFrame,
    test_df: DataFrame,
    num_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    num_bins: int = DEFAULT_BINS,
) -> Dataset:
    """Build a binned dataset, raising an error if the inputs violate the matrix contract.

    The inputs are scanned several times, so they should already be materialized.
    """
    matrix_df = union_splits(train_df, test_df)
    _, class_counts, test_size, folds_df, codes = run_concurrently(
        train_df.sparkSession,
        lambda: enforce_contract(train_df, test_df),
        lambda: dict(collect_summary(train_df.groupBy(TARGET_COL).count(), "classes")),
        test_df.count,
        lambda: assign_folds(train_df, num_folds, seed),
        lambda: CategoryCodes.fit(matrix_df, feature_names(matrix_df)),
    )
    if set(class_counts) != {0, 1}:
        raise ValueError(
            f"The {TARGET_COL} must be 0 or 1, but holds {sorted(class_counts)}"
        )

    features = [
        *codes.columns,
        *(name for name in feature_names(matrix_df) if name not in codes.columns),
    ]
    if not features:
        raise ValueError("The matrices have no feature column")
    inputs_df = assemble_input_arrays(
        matrix_df, features, codes, APPLICANT_ID_COL, TARGET_COL
    )
    edges = compute_bin_edges(inputs_df, INPUTS_COLUMN, len(features), num_bins)
    # Test rows have a null target, so the join assigns them no fold even if a training applicant has the same id.
    binned_df = inputs_df.select(
        APPLICANT_ID_COL, TARGET_COL, bin_features(INPUTS_COLUMN, edges).alias("bins")
    )
    binned_df = materialize(
        binned_df.join(folds_df, [APPLICANT_ID_COL, TARGET_COL], "left")
    )
    return Dataset(
        binned_df,
        tuple(features),
        codes,
        edges,
        (class_counts[0], class_counts[1]),
        test_size,
        num_folds,
        seed,
    )
