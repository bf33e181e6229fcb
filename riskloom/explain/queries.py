"""Explanation queries over a directory of Parquet tables. Outputs go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.conventions import (
    APPLICANT_ID_COL,
    DEFAULT_CANDIDATE,
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    TARGET_COL,
)
from riskloom.functions.sql_text import text_array
from riskloom.modeling.dataset import Matrices
from riskloom.modeling.encoding import INPUTS_COLUMN
from riskloom.modeling.model import Model
from riskloom.operators.actions import collect_summary, run_concurrently
from riskloom.operators.frames import spread
from riskloom.operators.sampling import seeded_sample
from riskloom.sources.catalog import read_table
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize


def _load_model_and_inputs(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Model, DataFrame]:
    model = Model.in_service(spark, data_dir)
    return model, spread(
        model.inputs(read_table(spark, data_dir, table), APPLICANT_ID_COL)
    )
