"""Data quality reports on a directory of Parquet tables. Outputs are written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.actions import collect_summary
from riskloom.quality.keys import duplicate_keys
from riskloom.sources.catalog import read_tables
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize


def duplicate_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates for every declared key of the raw tables and flag uniqueness violations."""
    return duplicate_keys(read_tables(spark, data_dir))
