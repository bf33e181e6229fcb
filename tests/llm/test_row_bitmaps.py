"""Tests that row bitmaps select rows at scan time, in any number of file batches, and only selected rows are shuffled."""

import random
from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.functions import col

from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.joins import join_wide
from riskloom.llm.row_bitmaps import RowBitmaps, ensure_file_backed, row_address
from riskloom.operators.lookup import Lookup
from tests.llm.corpus import table

ROWS, FILES, TEXT_BYTES = 1_000, 4, 8_000


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Return synthetic documents with incompressible text. The last ten duplicate the first ten."""
    rows = [
        (doc_id, random.Random(doc_id % (ROWS - 10)).randbytes(TEXT_BYTES // 2).hex())
        for doc_id in range(ROWS)
    ]
    path = str(tmp_path_factory.mktemp("corpus") / "odd name%20")
    table(spark, rows, partitions=FILES).write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def traffic(spark):
    """Yield input and shuffle metrics for the Spark jobs run in the block. The metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = set()
    for job_id in tracker.getJobIdsForGroup(job_group):
        # In a long session Spark soon evicts skipped stages, which ran no tasks. Only those may be missing.
        planned_ids = list(tracker.getJobInfo(job_id).stageIds)
        retained_ids = [stage for stage in planned_ids if tracker.getStageInfo(stage)]
        assert (
            len(planned_ids) - len(retained_ids)
            <= sc._jsc.sc().statusStore().job(job_id).numSkippedStages()
        )
        stage_ids.update(retained_ids)
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.read_rows = sum(stage.inputRecords() for stage in stages)


def test_file_batches_split_rows_exactly_and_read_each_file_once(
    spark, docs, as_if_large
):
    assert ensure_file_backed(docs) is docs
    bitmaps = RowBitmaps.of(
        docs, docs.filter("doc_id % 7 = 0").select(row_address(docs))
    )
    with traffic(spark) as metrics:
        marked_df = bitmaps.marked()
    assert len(bitmaps.waves) == FILES and ROWS <= metrics.read_rows < 1.2 * ROWS
    assert sorted(row.doc_id for row in marked_df.collect()) == list(range(0, ROWS, 7))
    assert sorted(row.doc_id for row in bitmaps.unmarked().collect()) == [
        n for n in range(ROWS) if n % 7
    ]


def test_derived_dataframe_is_materialized_with_original_column_names(docs):
    derived_df = docs.dropDuplicates(["text"]).selectExpr(
        "doc_id", "1 AS _metadata", "2 AS twice", "3 AS twice"
    )
    stored_df = ensure_file_backed(derived_df)
    marked_df = RowBitmaps.of(
        stored_df, stored_df.filter("doc_id = 500").select(row_address(stored_df))
    ).marked()
    assert (
        stored_df is not derived_df
        and marked_df.columns == derived_df.columns
        and marked_df.collect() == [(500, 1, 2, 3)]
    )


def test_exact_deduplication_shuffles_only_candidate_texts(spark, docs, either_path):
    with traffic(spark) as metrics:
        deduplicated_rows = drop_exact_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == list(range(ROWS - 10))
    assert 0 < metrics.shuffled_bytes < 0.1 * ROWS * TEXT_BYTES


@pytest.mark.parametrize(
    "how, expected", [("inner", range(20)), ("left_anti", range(20, ROWS))]
)
def test_wide_join_without_broadcast_shuffles_only_matching_rows(
    spark, docs, as_if_large, how, expected
):
    lookup = Lookup.of(spark.range(20), ["id"])
    with traffic(spark) as metrics:
        joined_rows = join_wide(docs, col("doc_id"), lookup, how).collect()
    assert sorted(row.doc_id for row in joined_rows) == list(expected)
    assert 0 < metrics.shuffled_bytes < 0.1 * ROWS * TEXT_BYTES
