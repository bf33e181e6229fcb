"""Serve all three endpoints from a single stream with bounded state.

A row is *late* if it was sent more than ``horizon_days`` before the latest day in any earlier batch. Late rows are
written unchanged to a separate table. The rest are deduplicated, so each request gets one response. Duplicates share
the original's event time, so once a day is past the horizon all further duplicates of its requests are late, and an
event-time watermark evicts their IDs.

Spark would drop late rows silently. Each batch is therefore a union of the raw and the deduplicated rows, and a small
ledger tracks the cutoff (the earliest day that is not late) across batches.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.actions import run_concurrently
from riskloom.operators.frames import union_all
from riskloom.serving.requests import REQUEST_SCHEMA
from riskloom.serving.service import RequestService
from riskloom.sources import files
from riskloom.streaming.job import StreamJob
from riskloom.streaming.sinks import AppendedTable

DEFAULT_HORIZON_DAYS = 2
TOO_LATE = "too_late"
ROWS_PER_TASK = 4_000
# Days are counted from 1970-01-01, Spark's initial watermark. Rows without a later date are always late.
_INITIAL_LEDGER = {"first_day": 1, "stored_batches": 0}


@dataclass
class RequestServiceStream(StreamJob):
    """Appends to ``answers`` and ``late_rows``. The optional ``arrived_on`` input column defaults to today in UTC."""

    service: RequestService
    horizon_days: int = DEFAULT_HORIZON_DAYS

    schema = f"{REQUEST_SCHEMA}, arrived_on date"

    def __post_init__(self) -> None:
        if self.horizon_days < 0:
            raise ValueError(
                f"The horizon must not be negative, not {self.horizon_days}"
            )

    @property
    def answers(self) -> AppendedTable:
        return AppendedTable(self.spark, f"{self.folder}/answers")

    @property
    def late_rows(self) -> AppendedTable:
        return AppendedTable(self.spark, f"{self.folder}/late")

    def transform(self, stream: DataFrame) -> DataFrame:
        raw_df = stream.selectExpr(
            "*", "coalesce(unix_date(date(sent_at)), 0) AS sent_day"
        )
        event_time_df = raw_df.filter("sent_day > 0").selectExpr(
            "*", "timestamp_seconds(sent_day * 86400L) AS midnight"
        )
        # Spark evicts state at or before the watermark, so the watermark must be the most recent late day.
        watermarked_df = event_time_df.withWatermark(
            "midnight", f"{self.horizon_days + 1} days"
        )
        deduped_df = watermarked_df.dropDuplicates(["request_id", "midnight"]).drop(
            "midnight"
        )
        return union_all(
            [
                raw_df.selectExpr("*", "false AS is_first"),
                deduped_df.selectExpr("*", "true AS is_first"),
            ]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        ledger = (
            files.read_json_document(self.spark, self._ledger(batch_id - 1))
            if batch_id
            else _INITIAL_LEDGER
        )
        cutoff_day, sink_batch_id = ledger["first_day"], ledger["stored_batches"]
        batch.persist()
        try:
            latest_day, row_count = batch.agg(F.max("sent_day"), count("*")).first()
            # Spark also runs empty batches just to evict state. These need no directories in the sinks.
            if latest_day is not None or sink_batch_id == 0:
                # Even a small batch has as many partitions as the state store, and every endpoint scans all of them.
                df = batch.coalesce(max(math.ceil(row_count / ROWS_PER_TASK), 1))
                late_df = df.filter(f"NOT is_first AND sent_day < {cutoff_day}").drop(
                    "sent_day", "is_first"
                )
                on_time_df = df.filter(
                    f"is_first AND sent_day >= {cutoff_day}"
                ).selectExpr(
                    "* EXCEPT (arrived_on, sent_day, is_first)",
                    "coalesce(arrived_on, date_from_unix_date(int(unix_seconds(now()) DIV 86400))) AS answered_on",
                )
                run_concurrently(
                    self.spark,
                    partial(self.late_rows.append, late_df, sink_batch_id),
                    lambda: self.answers.append(
                        self.service.answer(on_time_df), sink_batch_id
                    ),
                )
                cutoff_day, sink_batch_id = (
                    max(cutoff_day, (latest_day or 0) - self.horizon_days),
                    sink_batch_id + 1,
                )
        finally:
            batch.unpersist()
        entry = {"first_day": cutoff_day, "stored_batches": sink_batch_id}
        files.write_json_document(
            self.spark, self._ledger(batch_id), entry, overwrite=True
        )

    def observe(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            path = f"{self.folder}/memory/{progress.batchId}.json"
            if (
                "addBatch" in progress.durationMs
                and files.read_marker(self.spark, path) is None
            ):
                state_row_count = sum(
                    operator.numRowsTotal for operator in progress.stateOperators
                )
                metrics = {
                    "batch_id": progress.batchId,
                    "remembered_ids": state_row_count,
                }
                files.write_json_document(self.spark, path, metrics, overwrite=True)

    def memory(self) -> DataFrame:
        """Return the row count that the state store reported (``remembered_ids``) after each ``batch_id``."""
        schema = "batch_id bigint, remembered_ids bigint"
        return self.spark.read.json(
            f"{self.folder}/memory", schema, multiLine=True
        ).dropna()

    def result(self) -> DataFrame:
        """Return one row per request with its ``late_count``. The outcome is ``too_late`` if all its rows were late."""
        late_counts_df = (
            self.late_rows.read()
            .groupBy("request_id")
            .agg(
                F.min("endpoint").alias("late_endpoint"), count("*").alias("late_count")
            )
        )
        return (
            self.answers.read()
            .join(late_counts_df, "request_id", "full")
            .selectExpr(
                "request_id",
                "coalesce(endpoint, late_endpoint) AS endpoint",
                f"coalesce(outcome, '{TOO_LATE}') AS outcome",
                "answered_on",
                "coalesce(late_count, 0) AS late_count",
                *(
                    "predicted_probability",
                    "line_id",
                    "int(report_count) AS report_count",
                ),
            )
        )

    def _ledger(self, batch_id: int) -> str:
        return f"{self.folder}/ledger/{batch_id}.json"
