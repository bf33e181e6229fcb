"""Streaming job that incrementally updates repayment features from incoming installment payments."""

from pyspark.sql import DataFrame

from riskloom.conventions import APPLICANT_ID_COL
from riskloom.features.blocks import INSTALLMENTS
from riskloom.features.history import build_base_summary
from riskloom.operators.frames import create_local_dataframe
from riskloom.sources.catalog import raw_table
from riskloom.streaming.job import StreamJob
from riskloom.streaming.sinks import UpsertedTable
from riskloom.streaming.statistics import IncrementalStatistics


class InstallmentFeatureStream(StreamJob):
    """Merges each micro-batch into the stored per-applicant statistics and upserts the affected applicants' features.

    Raw payments are never retained or reread, yet the medians stay exact; see :mod:`riskloom.streaming.statistics`.
    """

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in raw_table(INSTALLMENTS.table).columns.items()
    )

    @property
    def statistics(self) -> IncrementalStatistics:
        summary = build_base_summary(
            INSTALLMENTS, create_local_dataframe(self.spark, [], self.schema)
        )
        return IncrementalStatistics(
            self.spark, f"{self.folder}/statistics", APPLICANT_ID_COL, summary
        )

    @property
    def features(self) -> UpsertedTable:
        return UpsertedTable(self.spark, f"{self.folder}/features", [APPLICANT_ID_COL])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.features.upsert(self.statistics.add(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.features.read()
