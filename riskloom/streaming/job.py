"""Base class for streaming jobs with a Parquet file source, a checkpoint and a stored result table."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

MONITOR_INTERVAL_SECONDS = 5


@dataclass
class StreamJob(ABC):
    """Streams new files from ``arrivals`` and writes its tables and checkpoint under ``folder``.

    Restarting a job with the same ``folder`` resumes from the checkpoint with exactly-once semantics.
    """

    spark: SparkSession
    arrivals: str
    folder: str

    schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Stateful operations belong here."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored table as of the last completed micro-batch."""

    def observe(self, query: StreamingQuery) -> None:
        """Record metrics from the query's recent progress. Does nothing unless overridden."""

    def start(
        self, max_files_per_trigger: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start and return the streaming query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (
            self.transform(reader.parquet(self.arrivals))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, max_files_per_trigger: int | None = None) -> None:
        """Process all currently available input, then stop."""
        self.attend(self.start(max_files_per_trigger, availableNow=True))

    def attend(self, query: StreamingQuery) -> None:
        """Block until the query terminates, calling :meth:`observe` periodically and once more on exit."""
        try:
            while not query.awaitTermination(MONITOR_INTERVAL_SECONDS):
                self.observe(query)
        finally:
            self.observe(query)
