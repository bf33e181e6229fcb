"""Read JSON Lines explanation files into a DataFrame of numbered lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.conventions import EXPLANATION_METHODS
from riskloom.functions.sql_text import text_literal
from riskloom.operators.frames import union_all
from riskloom.operators.running import row_numbers
from riskloom.sources import files

LINE_SCHEMA = "line_id bigint, source_method string, line_text string"
EXPLANATION_SUMMARY = "explanation_summary.json"


def payload_file(method: str) -> str:
    return f"{method}_explanations.jsonl"


def read_explanations(spark: SparkSession, path: str) -> DataFrame:
    """Read explanation lines from a Parquet table, a JSON Lines file, or a directory with one file per method.

    A single file's method is inferred from its name, falling back to the preferred method. If a directory contains an
    explanation run summary, only that run's methods are read, so stale files from earlier runs are ignored.
    """
    name = path.rstrip("/").rpartition("/")[2].lower()
    if name.endswith(".parquet"):
        return spark.read.parquet(path)
    if name.endswith(".jsonl"):
        method = next(
            (method for method in EXPLANATION_METHODS if method in name),
            EXPLANATION_METHODS[0],
        )
        return read_lines(spark, {method: path})
    summary_path, run_methods = f"{path}/{EXPLANATION_SUMMARY}", EXPLANATION_METHODS
    if files.exists(spark, summary_path):
        run_methods = files.read_json_document(spark, summary_path)["explanations"]
    paths = {
        method: f"{path}/{payload_file(method)}"
        for method in EXPLANATION_METHODS
        if method in run_methods
    }
    existing_paths = {
        method: file_path
        for method, file_path in paths.items()
        if files.exists(spark, file_path)
    }
    if not existing_paths:
        raise FileNotFoundError(f"None of {list(paths.values())} exists")
    return read_lines(spark, existing_paths)


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read lines from one file or directory per method, assigning a 1-based ``line_id`` in file order."""
    lines = union_all(
        spark.read.text(path).selectExpr(
            f"{text_literal(method)} AS source_method",
            "value AS line_text",
            f"{source_index} AS source",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
        )
        for source_index, (method, path) in enumerate(paths.items())
    )
    numbered_df = row_numbers(lines, [], ["source", "file", "split", "place"])
    return numbered_df.selectExpr("row_number AS line_id", "source_method", "line_text")
