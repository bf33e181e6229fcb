"""Shared scratch space under ``spark.checkpoint.dir`` that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to reliable storage, so that downstream steps can reuse it without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives the optimizer an accurate size.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


class Workspace:
    """A temporary directory for a job's intermediate tables, deleted when the ``with`` block exits.

    Results that must outlive the block should be written with the module-level :func:`store` before it exits.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._own_folder = new_scratch_path(spark, label)

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        return _write_and_read(
            df, f"{self._own_folder}/{uuid.uuid4().hex}", *partition_by
        )

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._own_folder)
        fs.delete(hadoop_path, True)


def _write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._own_files: str | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint the new state and delete the previous checkpoint, whose DataFrame becomes unreadable."""
        checkpointed_df = materialize(state_df)
        previous_path = self._own_files
        self._own_files = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        if previous_path is not None:
            fs, hadoop_path = files.resolve_hadoop_path(
                state_df.sparkSession, previous_path
            )
            fs.delete(hadoop_path, True)
        return checkpointed_df
