"""Streaming jobs that respond to and monitor service requests.

Duplicates can arrive days late, and a late original still needs a response. These jobs therefore set no watermark and
keep one ID per request in the state store. For bounded state, see :mod:`riskloom.streaming.service`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.conventions import DEFAULT_THRESHOLD
from riskloom.functions.numeric import probability_bin
from riskloom.modeling.model import Model
from riskloom.operators.actions import run_concurrently
from riskloom.operators.frames import union_all
from riskloom.operators.lookup import Lookup
from riskloom.serving.requests import (
    EXPLAIN,
    REQUEST_SCHEMA,
    SCORE,
    deduplicate_requests,
)
from riskloom.serving.retrieval import ANSWER_COLUMNS, explanation_responses
from riskloom.serving.scoring import (
    RESPONSE_COLUMNS,
    select_accepted,
    select_rejected,
    score_responses,
)
from riskloom.streaming.job import StreamJob
from riskloom.streaming.sinks import AppendedTable, UpsertedTable


@dataclass
class ScoreRequestStream(StreamJob):
    """Deduplicates and scores ``/score`` requests, appending the results to the scored and rejected tables."""

    model: Model
    threshold: float = DEFAULT_THRESHOLD

    schema = REQUEST_SCHEMA

    @property
    def scored(self) -> AppendedTable:
        return AppendedTable(self.spark, f"{self.folder}/scored")

    @property
    def rejected(self) -> AppendedTable:
        return AppendedTable(self.spark, f"{self.folder}/rejected")

    def transform(self, stream: DataFrame) -> DataFrame:
        return score_responses(
            deduplicate_requests(stream, SCORE), self.model, self.threshold
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.scored.append(select_accepted(batch), batch_id)
            self.rejected.append(select_rejected(batch), batch_id)
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        return union_all(
            run_concurrently(self.spark, self.scored.read, self.rejected.read)
        ).select(*RESPONSE_COLUMNS)


@dataclass
class ExplainRequestStream(StreamJob):
    """Deduplicates ``/explain`` requests and serves them from a static lookup of stored explanations."""

    explanations: Lookup

    schema = REQUEST_SCHEMA

    @property
    def answers(self) -> AppendedTable:
        return AppendedTable(self.spark, f"{self.folder}/answers")

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_requests(stream, EXPLAIN)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.answers.append(
            explanation_responses(batch, self.explanations).select(*ANSWER_COLUMNS),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.answers.read()


@dataclass
class ScoreHistogramStream(StreamJob):
    """Maintains an equal-width histogram of served probabilities per sent date, including all late requests."""

    model: Model
    bins: int = 20

    schema = REQUEST_SCHEMA
    output_mode = "update"

    @property
    def histogram(self) -> UpsertedTable:
        return UpsertedTable(
            self.spark, f"{self.folder}/histogram", ["sent_date", "bin"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        accepted_df = select_accepted(
            score_responses(deduplicate_requests(stream, SCORE), self.model)
        )
        binned_df = accepted_df.select(
            col("sent_at").cast("date").alias("sent_date"),
            probability_bin(col("predicted_probability"), self.bins).alias("bin"),
        )
        counts_sql = ", ".join(
            f"count_if(bin = {bin_index + 1})" for bin_index in range(self.bins)
        )
        return binned_df.groupBy("sent_date").agg(
            expr(f"array({counts_sql}) AS counts")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        bin_counts_df = batch.selectExpr(
            "sent_date", "posexplode(counts) AS (bin, request_count)"
        )
        self.histogram.upsert(bin_counts_df.withColumn("bin", col("bin") + 1), batch_id)

    def result(self) -> DataFrame:
        return self.histogram.read()
