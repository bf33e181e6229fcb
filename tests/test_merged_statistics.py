"""Test that incremental statistics match a full recomputation, even when medians drift."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from riskloom.operators.group_statistics import (
    GROUP_LIMIT_SETTING,
    STATISTICS,
    AggregationSpec,
)
from riskloom.operators.lookup import BROADCAST_SETTING
from riskloom.streaming.statistics import IncrementalStatistics
from tests.conftest import settings
from tests.helpers import get_scan_metrics

SUMMARY = AggregationSpec(
    {"x": "x", "y": "y", "big": "x > 1"}, flags=["big"], counts={"records": "true"}
)


def make_batches():
    """Yield batches where key 1 trends upwards, 2 is constant, 3 has few rows, 4 spikes in volume and -1 means null."""
    rng = np.random.default_rng(3)
    for batch_id, burst_size in enumerate([2, 90, 1, 0]):
        x_by_key = {
            1: np.arange(9.0) + 9 * batch_id,
            2: np.full(8, 0.1),
            3: [batch_id * 1e9],
            -1: rng.normal(size=20).round(1),
        }
        batch_pdf = pd.concat(
            pd.DataFrame({"key": key, "x": values})
            for key, values in (x_by_key | {4: -rng.random(burst_size)}).items()
        )
        yield batch_pdf.assign(
            y=batch_pdf.x.where(rng.random(len(batch_pdf)) < 0.2 * batch_id) * -3
        ).reset_index(drop=True)


def test_statistics_match_full_recomputation_after_each_batch(spark, tmp_path):
    stats = IncrementalStatistics(
        spark, str(tmp_path / "merged"), "key", SUMMARY, reach=2
    )
    processed_batches = []
    for batch_id, batch_pdf in enumerate(make_batches()):
        # Overwrite the previous batch so earlier input rows cannot be reread.
        batch_pdf.to_parquet(tmp_path / "batch.parquet")
        batch_df = spark.read.parquet(str(tmp_path / "batch.parquet")).selectExpr(
            "nullif(key, -1) AS key", "x", "y"
        )
        with settings(spark, {GROUP_LIMIT_SETTING: 50}):
            updated_rows = stats.add(batch_df, batch_id).collect()
        assert {row.key or -1 for row in updated_rows} == set(batch_pdf.key)
        processed_batches.append(batch_pdf)
        groups = (
            pd.concat(processed_batches)
            .assign(big=lambda pdf: 1.0 * (pdf.x > 1))
            .groupby("key")
        )
        actual = stats.read().fillna(-1, "key").toPandas().set_index("key").sort_index()
        expected = np.column_stack([groups.size(), groups.agg(list(STATISTICS))])
        assert actual.to_numpy(float) == pytest.approx(
            expected, rel=1e-12, abs=1e-12, nan_ok=True
        )

    assert set(stats.add(batch_df, batch_id).collect()) == set(updated_rows)
    assert (
        max(
            len(column_state.middle)
            for state in stats.states.read().collect()
            for column_state in state.amounts
        )
        == 4
    )
    assert {row.key for row in stats.value_counts.read().collect()} == {None, 1, 2, 4}
    with pytest.raises(ValueError, match="cannot follow"):
        stats.add(batch_df, batch_id + 2)


def test_updating_all_keys_skips_rebuild_for_small_median_drift(
    spark, tmp_path, monkeypatch
):
    stats = IncrementalStatistics(
        spark, str(tmp_path), "key", AggregationSpec({"x": "x"}), reach=4
    )
    stats.add(
        spark.range(101 * 200).selectExpr("id % 200 AS key", "id DIV 200 AS x"), 0
    )
    monkeypatch.setattr(IncrementalStatistics, "_rebuilt", None)
    updated_df = stats.add(
        spark.range(400).selectExpr("id % 200 AS key", "1000 AS x"), 1
    )
    assert updated_df.groupBy("x_median", "x_max").count().collect() == [
        (51.0, 1000.0, 200)
    ]


@pytest.mark.parametrize("applicants", [1, 3_000, 12_000])
def test_state_scan_is_pruned_by_batch_keys(spark, tmp_path, as_if_large, applicants):
    stats = IncrementalStatistics(spark, str(tmp_path), "key", SUMMARY)
    stats.states.upsert(
        spark.range(300_000).selectExpr("nullif(id, 0) AS key", "id AS size"), 0
    )
    states_df = stats.states_of(
        spark.range(applicants + 1).selectExpr("nullif(id, 0) AS key")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(states_df.collect()) == applicants + 1
    assert 0 < get_scan_metrics(states_df)[0]["numOutputRows"] < 100_000


def test_batch_above_broadcast_threshold_writes_state_once(
    spark, tmp_path, monkeypatch
):
    stats = IncrementalStatistics(spark, str(tmp_path), "key", SUMMARY)
    stats.add(
        spark.range(24_000).selectExpr("id % 12000 AS key", "id AS x", "0 AS y"), 0
    )
    written_columns = []
    original_checkpoint = type(spark.range(0)).checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        written_columns.extend(df.columns)
        return original_checkpoint(df)

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        written_columns.extend(
            writer._df.columns if spark.read.parquet(path).count() else []
        )

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings(spark, {BROADCAST_SETTING: 1_000}):
        updated_df = stats.add(
            spark.range(11_000).selectExpr(
                "id + id DIV 10500 AS key", "-1 AS x", "0 AS y"
            ),
            1,
        )
    assert written_columns.count("amounts") == 1
    assert (
        updated_df.count()
        == updated_df.where("records = 3 AND x_median = key AND key != 10500").count()
        == 11_000
    )


def test_replay_completes_partially_written_batch(spark, tmp_path, monkeypatch):
    stats = IncrementalStatistics(
        spark,
        str(tmp_path),
        "key",
        AggregationSpec({"x": "x"}, counts={"records": "true"}),
        reach=1,
    )
    stats.add(spark.range(5).selectExpr("1L AS key", "id AS x"), 0)
    batch_df = spark.range(5, 21).selectExpr("1L AS key", "id AS x")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(IncrementalStatistics, "_rebuilt", None)
        stats.add(batch_df, 1)
    assert stats.read().select("records", "x_median").collect() == [(5, 2.0)]
    assert stats.add(batch_df, 1).select("records", "x_median").collect() == [
        (21, 10.0)
    ]
    assert stats.read().select("records", "x_median").collect() == [(21, 10.0)]
