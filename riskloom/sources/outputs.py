"""Write named tables and summaries to a job's output directory with a shared overwrite policy."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from riskloom.functions.sql_text import quoted
from riskloom.sources import files
from riskloom.sources.scratch import new_scratch_path

# Use RFC 4180 quoting and preserve leading and trailing whitespace, so that any string survives a round trip.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}
_NESTED_TYPES = (ArrayType, MapType, StructType)


def utc_now() -> str:
    """Return the current UTC time in ISO 8601 format, used to timestamp summaries and reports."""
    return datetime.now(UTC).isoformat(timespec="seconds")


@dataclass(frozen=True)
class Outputs:
    """Writes named outputs into ``folder``; existing ones are replaced only if ``overwrite`` is set.

    The ``before_write`` hook is called with each output's path before it is written.
    """

    spark: SparkSession
    folder: str
    overwrite: bool = False
    before_write: Callable[[str], None] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Outputs":
        """Create an instance that writes to a new directory in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, label))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def target(self, name: str) -> str:
        """Call the ``before_write`` hook, if any, and return the path to write the output to."""
        if self.before_write:
            self.before_write(self.path(name))
        return self.path(name)

    def within(self, name: str) -> "Outputs":
        return replace(self, folder=self.path(name))

    def claim(self, names: Iterable[str]) -> None:
        """Fail fast if any of these outputs already exists and ``overwrite`` is not set."""
        if self.overwrite:
            return
        existing_names = sorted(
            set(names) & set(files.list_child_names(self.spark, self.folder))
        )
        if existing_names:
            raise FileExistsError(
                f"{self.folder} already holds {existing_names}; set overwrite to replace them"
            )

    def parquet(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        self.writer(df).partitionBy(*partition_by).parquet(self.target(name))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return (
            stored_df.selectExpr(*map(quoted, df.columns))
            if partition_by
            else stored_df
        )

    def csv(self, name: str, df: DataFrame) -> None:
        """Write CSV with a header, serializing nested columns as JSON strings."""
        json_columns = {
            field.name: to_json(quoted(field.name), KEEP_NULL_FIELDS)
            for field in df.schema
            if isinstance(field.dataType, _NESTED_TYPES)
        }
        self.writer(df.withColumns(json_columns)).options(**CSV_DIALECT).csv(
            self.target(name)
        )

    def report(self, name: str, summary_df: DataFrame, *order_by: str) -> None:
        """Write a summary table, whose size does not grow with the data, as a single sorted CSV file."""
        self.csv(name, summary_df.repartition(1).sortWithinPartitions(*order_by))

    def json_lines(self, name: str, df: DataFrame) -> None:
        self.writer(df).options(**KEEP_NULL_FIELDS).json(self.target(name))

    def document(self, name: str, document: Any) -> None:
        files.write_json_document(
            self.spark, self.target(name), document, self.overwrite
        )

    def text(self, name: str, text: str) -> None:
        files.write_text(self.spark, self.target(name), text, self.overwrite)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.mode("overwrite" if self.overwrite else "errorifexists")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :meth:`Outputs.csv`, parsing nested columns from their JSON strings."""
    nested_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, _NESTED_TYPES)
    }
    flat_schema = StructType(
        [
            StructField(
                field.name,
                StringType() if field.name in nested_types else field.dataType,
            )
            for field in schema
        ]
    )
    # With the default nullValue, a quoted empty string would be read as null, just like an unquoted one.
    df = (
        spark.read.schema(flat_schema)
        .options(**CSV_DIALECT, multiLine=True, nullValue="\0")
        .csv(path)
    )
    return df.withColumns(
        {name: from_json(quoted(name), dtype) for name, dtype in nested_types.items()}
    )
