"""Model persistence and batch scoring."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from riskloom.calibration.maps import MAP_TYPES, CalibrationMap
from riskloom.calibration.sigmoid import expit
from riskloom.conventions import DEFAULT_THRESHOLD
from riskloom.evaluation.comparison import UNCALIBRATED
from riskloom.modeling.encoding import (
    CODE_SCHEMA,
    INPUTS_COLUMN,
    CategoryCodes,
    assemble_input_arrays,
)
from riskloom.modeling.forest import (
    TREE_SCHEMA,
    Forest,
    as_matrix,
    forest_from_table,
    forest_to_table,
)
from riskloom.operators.actions import map_concurrently
from riskloom.operators.frames import require_columns
from riskloom.sources import files
from riskloom.sources.catalog import read_table
from riskloom.sources.outputs import Outputs

DESCRIPTION = "model.json"
_CATEGORIES = "categories.parquet"


@dataclass(frozen=True)
class TreeEnsemble:
    """The executor-side part of a model: one forest, or several whose calibrated scores are averaged."""

    forests: tuple[Forest, ...]
    method: str = UNCALIBRATED
    maps: tuple[CalibrationMap, ...] = ()

    def predict(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first forest's margins (used for explanations) and the probabilities of default."""
        margins = [forest.margins(values) for forest in self.forests]
        scores = [expit(margin) for margin in margins]
        if self.maps:
            scores = [
                calibrate(score)
                for calibrate, score in zip(self.maps, scores, strict=True)
            ]
        return margins[0], np.mean(scores, axis=0)


@dataclass(frozen=True)
class Model:
    """A tree ensemble and the category codes for its string features, if any."""

    ensemble: TreeEnsemble
    codes: CategoryCodes | None = None

    @classmethod
    def from_trees(cls, trees_df: DataFrame) -> "Model":
        """Build a model from a table of trees, inferring its features from the splits."""
        return cls(TreeEnsemble((forest_from_table(trees_df),)))

    @classmethod
    def in_service(cls, spark: SparkSession, data_dir: str) -> "Model":
        """Load the production model from the ``model_trees`` table in ``data_dir``."""
        return cls.from_trees(read_table(spark, data_dir, "model_trees"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a model from a directory written by :meth:`save` or from a standalone Parquet table of trees."""
        if not files.exists(spark, f"{path}/{DESCRIPTION}"):
            if not files.is_committed(spark, path):
                raise FileNotFoundError(f"There is no model at {path}")
            return cls.from_trees(spark.read.schema(TREE_SCHEMA).parquet(path))
        metadata = files.read_json_document(spark, f"{path}/{DESCRIPTION}")

        def load_forest(table_name: str) -> Forest:
            return forest_from_table(
                spark.read.schema(TREE_SCHEMA).parquet(f"{path}/{table_name}"),
                metadata["features"],
            )

        method = metadata["calibration_method"]
        calibration_maps = tuple(
            MAP_TYPES[method](**fields) for fields in metadata["calibration_maps"]
        )
        ensemble = TreeEnsemble(
            tuple(map_concurrently(spark, load_forest, metadata["forests"])),
            method,
            calibration_maps,
        )
        if not metadata["text_features"]:
            return cls(ensemble)
        categories_df = spark.read.schema(CODE_SCHEMA).parquet(f"{path}/{_CATEGORIES}")
        return cls(
            ensemble, CategoryCodes(tuple(metadata["text_features"]), categories_df)
        )

    @property
    def forest(self) -> Forest:
        """The forest used for explanations. For a calibrated model, this is the first in the ensemble."""
        return self.ensemble.forests[0]

    @property
    def features(self) -> tuple[str, ...]:
        return self.forest.features

    @property
    def text_features(self) -> tuple[str, ...]:
        return self.codes.columns if self.codes else ()

    def save(self, outputs: Outputs) -> None:
        """Write the trees and category codes as Parquet, then the metadata file that marks the model as complete."""
        table_names = [
            f"trees_{index}.parquet" for index in range(len(self.ensemble.forests))
        ]
        for table_name, forest in zip(table_names, self.ensemble.forests):
            outputs.parquet(
                table_name, forest_to_table(outputs.spark, forest).coalesce(1)
            )
        if self.text_features:
            outputs.parquet(_CATEGORIES, self.codes.table)
        metadata = {
            "features": self.features,
            "text_features": self.text_features,
            "forests": table_names,
            "calibration_method": self.ensemble.method,
            "calibration_maps": [
                asdict(calibration_map) for calibration_map in self.ensemble.maps
            ],
        }
        outputs.document(DESCRIPTION, metadata)

    def inputs(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and the ``model_inputs`` feature array. Missing values are not imputed."""
        require_columns(df, self.features, "The input of the model")
        return assemble_input_arrays(df, self.features, self.codes, *passthrough_cols)

    def prediction(self, inputs_col: Column | str = INPUTS_COLUMN) -> Column:
        """Return a struct of ``margin`` and ``predicted_probability`` for a feature array, or null for null input."""
        ensemble = self.ensemble
        num_features = len(self.features)

        @arrow_udf("margin double, predicted_probability double")
        def predict(batch: pa.Array) -> pa.Array:
            is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
            predictions = ensemble.predict(as_matrix(batch.drop_null(), num_features))
            prediction_structs = pa.StructArray.from_arrays(
                predictions, ["margin", "predicted_probability"]
            )
            return prediction_structs.take(
                pa.array(is_valid.cumsum() - 1, mask=~is_valid)
            )

        return predict(inputs_col)

    def score(
        self,
        df: DataFrame,
        *passthrough_cols: str,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> DataFrame:
        """Return ``passthrough_cols`` with the margin, probability, predicted label and distance to the threshold."""
        predictions_df = self.inputs(df, *passthrough_cols).withColumn(
            "prediction", self.prediction()
        )
        return with_decision(
            predictions_df.select(*passthrough_cols, "prediction.*"), threshold
        )


def validate_threshold(threshold: float) -> None:
    if not 0 < threshold < 1:
        raise ValueError(
            f"The threshold must lie strictly between 0 and 1, not {threshold}"
        )


def with_decision(
    scores_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``predicted_label`` and ``distance_to_threshold`` columns derived from ``predicted_probability``."""
    validate_threshold(threshold)
    probability = col("predicted_probability")
    return scores_df.withColumns(
        {
            "predicted_label": (probability >= threshold).cast("int"),
            "distance_to_threshold": F.abs(probability - threshold),
        }
    )
