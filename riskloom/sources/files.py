"""Hadoop FileSystem helpers for file checks and small text or JSON files (local, HDFS, object stores)."""

import json
import re
from typing import Any

from pyspark.sql import SparkSession

HEAD_BYTES = 2**16


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as required by a catalog."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file or a directory with a ``_SUCCESS`` marker."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the files Spark would read at a path, keyed by a fingerprint of name, size and modification time."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = (
        [(status.getPath(), status) for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return {
        f"{name} {status.getLen()} {status.getModificationTime()}": file_path.toString()
        for file_path, status in entries
        if not (name := file_path.getName()).startswith(("_", "."))
    }


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, src), (_, dst) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, target
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"{path} could not be renamed to {target}")


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the first line separator in a text file, defaulting to LF if none occurs within ``HEAD_BYTES``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        match = re.search(rb"\r\n?|\n", stream.readNBytes(HEAD_BYTES))
    finally:
        stream.close()
    return match[0].decode() if match else "\n"


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json_document(
    spark: SparkSession, path: str, document: Any, overwrite: bool = False
) -> None:
    """Write a document as a single indented JSON file."""
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False) + "\n",
        overwrite,
    )


def read_json_document(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a JSON completion marker, returning None if it is missing or was only partially written."""
    try:
        return read_json_document(spark, path)
    except (FileNotFoundError, ValueError):
        return None
