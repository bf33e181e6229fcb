"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_BYTES_PER_TASK = 64 * 2**10
AMPLE_BYTES_PER_CORE = 16 * 2**20


def require_columns(
    frame: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    missing_cols = sorted(set(required_cols) - set(frame.columns))
    if missing_cols:
        raise ValueError(f"{description} lacks the columns {missing_cols}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the query plan and avoids Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def with_column_evaluated_once(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines a regular column's expression into every downstream filter that references it. It does
    not do so across a generator, so the value is produced by exploding a single-element array.
    """
    return frame.withColumn(name, explode(array(expr)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, this is based on its file sizes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a small DataFrame, which may be a single row group, to parallelize expensive per-row work.

    The shuffle is skipped if the input is tiny or already large enough to use the whole cluster.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(frame)
    num_partitions = min(cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        frame.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * AMPLE_BYTES_PER_CORE
        else frame
    )
