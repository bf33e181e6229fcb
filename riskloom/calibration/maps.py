"""Fit and apply calibrators by method name."""

from collections.abc import Hashable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    exp,
    explode,
    lit,
    pandas_udf,
    when,
)

from riskloom.calibration.isotonic import Isotonic, fit_isotonics
from riskloom.calibration.sigmoid import Sigmoid, fit_sigmoids
from riskloom.evaluation.scores import count_labels_by_score
from riskloom.operators.actions import collect_summary, map_concurrently
from riskloom.sources.scratch import materialize

CalibrationMap = Sigmoid | Isotonic
MAP_TYPES = {"sigmoid": Sigmoid, "isotonic": Isotonic}
CALIBRATION_METHODS = tuple(MAP_TYPES)
MAX_FOLDS = 1_000
_FITTERS = {"sigmoid": fit_sigmoids, "isotonic": fit_isotonics}


def fit_calibration_maps(
    scored_df: DataFrame, group_col: str, methods: Sequence[str] = CALIBRATION_METHODS
) -> dict[str, dict[Hashable, CalibrationMap]]:
    """Fit one calibrator per method and group of scored rows."""
    counts = materialize(count_labels_by_score(scored_df, [group_col]))
    calibrators = map_concurrently(
        scored_df.sparkSession,
        lambda method: _FITTERS[method](counts, group_col),
        methods,
    )
    return dict(zip(methods, calibrators))


def apply_calibration(
    calibrators: Mapping[Hashable, CalibrationMap],
    group_col: str,
    score_col: str = "score",
) -> Column:
    """Return a column that applies each group's calibrator to its scores, or null if the group has no calibrator."""
    if calibrators and all(
        isinstance(calibrator, Sigmoid) for calibrator in calibrators.values()
    ):
        margins = (
            when(
                col(group_col) == key,
                col(score_col) * sigmoid.slope + sigmoid.intercept,
            )
            for key, sigmoid in calibrators.items()
        )
        return 1 / (1 + exp(-coalesce(*margins)))

    @pandas_udf("double")
    def calibrate_scores(keys: pd.Series, scores: pd.Series) -> pd.Series:
        result = pd.Series(index=scores.index, dtype=float)
        for key, positions in scores.groupby(keys).indices.items():
            if key in calibrators:
                result.iloc[positions] = calibrators[key](scores.to_numpy()[positions])
        return result

    return calibrate_scores(group_col, score_col)


def cross_fit(
    scored_df: DataFrame, methods: Sequence[str] = CALIBRATION_METHODS
) -> DataFrame:
    """Add ``<method>_probability`` to one candidate's scored rows, using calibrators fitted on the other folds."""
    folds = [
        row.fold
        for row in collect_summary(
            scored_df.select("fold").distinct(), "folds", MAX_FOLDS
        )
    ]
    other_folds = array_remove(lit(folds).cast("array<int>"), col("fold"))
    calibrators = fit_calibration_maps(
        scored_df.withColumn("held_out", explode(other_folds)), "held_out", methods
    )
    return scored_df.withColumns(
        {
            f"{method}_probability": apply_calibration(calibrators[method], "fold")
            for method in methods
        }
    )
