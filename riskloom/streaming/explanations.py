"""Streaming job that incrementally indexes incoming explanation lines."""

from pyspark.sql import DataFrame

from riskloom.serving.retrieval import first_payloads, merge_first_payloads
from riskloom.sources.json_lines import LINE_SCHEMA
from riskloom.streaming.job import StreamJob
from riskloom.streaming.sinks import AppendedTable


class ExplanationIndexStream(StreamJob):
    """Maintains an index of the first payload per applicant and method.

    Min and count are order-independent, so each micro-batch writes partial aggregates and the table merges them.
    The streaming query itself is stateless.
    """

    schema = LINE_SCHEMA

    @property
    def index(self) -> AppendedTable:
        return AppendedTable(
            self.spark, f"{self.folder}/index", combine=merge_first_payloads
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.index.append(first_payloads(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.index.read()
