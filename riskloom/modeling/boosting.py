"""Train multiple gradient-boosted tree models at once, using histograms aggregated over all training rows.

Spark ML's ``GBTClassifier`` trains one model at a time, does not support leaf-wise growth and rejects missing
values. Here all models in a cross-validation or hyperparameter search share each pass over the data; see
:mod:`boosting_plans`. Each task processes at most one block of rows, and the block size does not affect the models.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.calibration.sigmoid import expit
from riskloom.conventions import APPLICANT_ID_COL, TARGET_COL
from riskloom.modeling.binning import to_bin_matrix
from riskloom.modeling.boosting_plans import across_blocks, across_models
from riskloom.modeling.dataset import Dataset
from riskloom.modeling.forest import Forest
from riskloom.modeling.growth import Recipe
from riskloom.modeling.row_blocks import pack_blocks
from riskloom.modeling.settings import TreeSettings
from riskloom.operators.frames import union_all
from riskloom.sources.scratch import materialize

BLOCK_ROWS_SETTING = "spark.riskloom.boosting.blockRows"
DEFAULT_BLOCK_ROWS = 100_000


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model, trained on the labelled rows that match the SQL predicate ``rows``."""

    settings: TreeSettings
    seed: int
    rows: str = "true"


@dataclass(frozen=True)
class BoostingResult:
    """Training results keyed by fit index. ``scores`` holds each model's out-of-sample probabilities."""

    forests: dict[int, Forest]
    scores: DataFrame
    failures: dict[int, str]


def fit_boosted_models(
    dataset: Dataset, fit_specs: Sequence[FitSpec], keep_forests: bool = True
) -> BoostingResult:
    """Fit all models together, weighting positive rows by the negative/positive ratio of each model's training set.

    A model that fails to train is reported in ``failures`` and does not stop the others. Unlabelled rows are
    excluded from training and are scored only if ``keep_forests`` is true.
    """
    spark = dataset.rows.sparkSession
    labelled_df = dataset.labelled_only().rows
    conditions = list(dict.fromkeys(spec.rows for spec in fit_specs))
    weight_sql = "coalesce(try_divide(nullif(count_if({0} = 0 AND ({1})), 0), count_if({0} = 1 AND ({1}))), 1)"
    weights = dict(
        zip(
            conditions,
            labelled_df.selectExpr(
                *(weight_sql.format(TARGET_COL, condition) for condition in conditions)
            ).first(),
        )
    )
    recipes = [
        Recipe(
            spec.settings, spec.seed, conditions.index(spec.rows), weights[spec.rows]
        )
        for spec in fit_specs
    ]

    min_blocks = math.ceil(
        sum(dataset.class_sizes)
        / int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    )
    cores = spark.sparkContext.defaultParallelism
    model_parallel = min_blocks == 1 and len(fit_specs) > 1
    # Each pass waits for its last task, so round the block count up to fill whole task waves.
    rounded_blocks = min(math.ceil(min_blocks / cores) * cores, 4 * min_blocks)
    train_fn, num_blocks = (
        (across_models, 1) if model_parallel else (across_blocks, rounded_blocks)
    )
    bin_counts = np.isfinite(dataset.edges).sum(axis=1) + 1
    fitted = train_fn(
        pack_blocks(labelled_df, conditions, bin_counts, num_blocks),
        bin_counts,
        recipes,
        keep_forests,
    )

    forests = {
        index: _assemble_forest(dataset, fitted.trees[index])
        for index in sorted(fitted.trees)
    }
    score_dfs = [
        fitted.held_out.selectExpr(
            "fit", f"inline(arrays_zip({APPLICANT_ID_COL}, {TARGET_COL}, fold, score))"
        )
    ]
    if forests and dataset.test_size:
        score_dfs.append(_score_unlabelled(dataset, forests))
    return BoostingResult(forests, union_all(score_dfs), fitted.failures)


def _assemble_forest(dataset: Dataset, flat_trees: list[np.ndarray]) -> Forest:
    split_counts, splits, leaf_values, covers = flat_trees
    forest = Forest.blank(dataset.features, len(split_counts), split_counts.max())
    is_split = np.arange(split_counts.max()) < split_counts[:, None]
    is_leaf = np.arange(split_counts.max() + 1) <= split_counts[:, None]
    parent, feature, last_left_bin, missing_left = splits.T
    forest.parent[is_split], forest.feature[is_split], forest.missing_left[is_split] = (
        parent,
        feature,
        missing_left,
    )
    forest.threshold[is_split] = dataset.edges[feature, last_left_bin]
    forest.leaf_value[is_leaf], forest.cover[is_leaf] = leaf_values, covers
    return forest


def _score_unlabelled(dataset: Dataset, forests: dict[int, Forest]) -> DataFrame:
    edges = dataset.edges

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # Represent each bin by its upper edge, which follows the same decision path as any value in the bin.
            bins = to_bin_matrix(batch["bins"])
            values = np.where(bins == 0, np.nan, edges[np.arange(len(edges)), bins])
            for index, forest in forests.items():
                fit_ids = np.full(len(batch), index, np.int32)
                yield pa.record_batch(
                    {
                        "fit": fit_ids,
                        APPLICANT_ID_COL: batch[APPLICANT_ID_COL],
                        "score": expit(forest.margins(values)),
                    }
                )

    unlabelled_df = dataset.rows.filter(f"{TARGET_COL} IS NULL").selectExpr(
        f"bigint({APPLICANT_ID_COL}) AS {APPLICANT_ID_COL}", "bins"
    )
    return materialize(
        unlabelled_df.mapInArrow(
            score_batches, f"fit int, {APPLICANT_ID_COL} bigint, score double"
        )
    )
