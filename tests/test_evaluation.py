"""Test evaluation metrics and curves on hand-computed examples and degenerate predictions."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom.evaluation import queries
from riskloom.evaluation.comparison import (
    select_best_per_source,
    compare_candidates,
    build_leaderboard,
)
from riskloom.evaluation.estimates import estimate_ranking_metrics
from riskloom.evaluation.metrics import compute_metrics
from riskloom.operators.frames import create_local_dataframe
from riskloom.sources.catalog import read_table
from riskloom.statements import load_statement
from tests.helpers import pairwise_auc, query_records

SCORED_SCHEMA = "candidate_name string, target int, score double"


@pytest.fixture(scope="module")
def degenerate_dir(tmp_path_factory):
    """Return a directory of empty, single-row, single-class, constant and out-of-range candidate predictions."""
    directory = tmp_path_factory.mktemp("degenerate")
    nan = np.nan
    columns = {
        "sk_id_curr": range(6),
        "target": np.int32([0, 1, 0, 1, 0, 2]),
        "fold": np.int32([1, 1, 1, 2, 3, 3]),
        "oof_pred_empty_tuned_none": [nan] * 6,
        "oof_pred_single_tuned_none": [nan, 0.5, nan, nan, nan, nan],
        "oof_pred_negative_baseline_none": [0.1, nan, 0.15, nan, 0.9, nan],
        "oof_pred_flat_tuned_sigmoid": [0.3] * 6,
        "oof_pred_twin_tuned_sigmoid": [0.3] * 6,
        "oof_pred_wild_tuned_isotonic": [0.0, 1.0, -0.1, 0.0, 1.5, 1.0],
    }
    pd.DataFrame(columns).to_parquet(directory / "stored_predictions.parquet")
    return str(directory)


def test_metrics_match_hand_computed_values(spark):
    rows = [("a", 0, 0.1), ("a", 0, 0.6), ("a", 1, 0.6), ("a", 1, 0.9)]
    row = compute_metrics(create_local_dataframe(spark, rows, SCORED_SCHEMA)).first()
    assert (row.tn, row.fp, row.fn, row.tp, row.f1, row.roc_auc) == (
        1,
        1,
        0,
        2,
        0.8,
        3.5 / 4,
    )
    assert (row.pr_auc, row.brier_score) == pytest.approx((1 / 2 + 1 / 3, 0.54 / 4))


def test_approximate_ranking_metrics_are_within_error_bounds(spark, data_dir):
    exact_metrics = {
        row["candidate_name"]: row
        for row in query_records(
            data_dir, load_statement("riskloom.evaluation", "leaderboard")
        )
    }
    for row in queries.ranking_metrics_approx(spark, data_dir).collect():
        expected = exact_metrics.pop(row.candidate_name)
        assert (row.row_count, row.positive_count) == (
            expected["row_count"],
            expected["tp"] + expected["fn"],
        )
        assert (
            abs(row.roc_auc - expected["roc_auc"]) <= 0.002
            and abs(row.pr_auc - expected["pr_auc"]) <= 0.01
        )
    assert not exact_metrics


def test_auc_is_exact_when_scores_are_too_close_to_bin(spark):
    labels = [i % 3 == 0 or i > 150 for i in range(200)]
    scores = [0.3 + i * 1e-9 for i in range(200)]
    scored_df = create_local_dataframe(
        spark,
        [("crowded", int(label), score) for label, score in zip(labels, scores)],
        SCORED_SCHEMA,
    )
    estimates = {
        row[0]: row[1:]
        for row in estimate_ranking_metrics(scored_df, ["crowded", "empty"]).collect()
    }
    assert estimates["crowded"][2] == pytest.approx(pairwise_auc(labels, scores))
    assert estimates["empty"] == (0, 0, None, 0.0)


def test_gains_are_exact_at_approximate_cutoffs(spark, data_dir):
    predictions = pd.read_parquet(f"{data_dir}/stored_predictions.parquet")
    rows = queries.gain_lift_approx(spark, data_dir).collect()
    assert len(rows) == 80
    for row in rows:
        scores = predictions[f"oof_pred_{row.candidate_name}"].dropna()
        labels = predictions.target[scores.index]
        tolerance = 0.005 + 1 / len(scores)
        meets_cutoff = scores >= row.cutoff
        assert (
            (scores > row.cutoff).mean() - tolerance
            <= row.decile / 10
            <= meets_cutoff.mean() + tolerance
        )
        assert row.cutoff in set(scores) and (row.decile < 10 or meets_cutoff.all())
        assert (row.row_count, row.cumulative_population, row.cumulative_events) == (
            len(scores),
            meets_cutoff.sum(),
            labels[meets_cutoff].sum(),
        )
        assert row.cumulative_lift == pytest.approx(
            labels[meets_cutoff].mean() / labels.mean()
        )


def test_ties_are_broken_by_average_precision_and_baseline_is_never_final(spark):
    rows = [
        ("a_tuned_none", 0.8, 0.3, 0.9),
        ("b_c_tuned_sigmoid", 0.8, 0.4, 0.1),
        ("a_baseline_none", 0.9, 0.9, 0.9),
    ]
    leaderboard_df = build_leaderboard(
        create_local_dataframe(
            spark,
            rows,
            "candidate_name string, roc_auc double, pr_auc double, f1 double",
        )
    )
    selected = {
        row.candidate_name: (row.model_family, row.is_final)
        for row in select_best_per_source(leaderboard_df).collect()
    }
    assert selected == {
        "a_baseline_none": ("a", False),
        "b_c_tuned_sigmoid": ("b_c", True),
    }
    with pytest.raises(ValueError, match="no candidate"):
        select_best_per_source(leaderboard_df.where("false"))


def test_compare_candidates_filters_by_model_family(spark, small_dir):
    predictions_df = read_table(spark, small_dir, "stored_predictions")
    leaderboard = compare_candidates(predictions_df, ["depthwise"]).collect()
    assert sorted((row.model_family, row.position) for row in leaderboard) == [
        ("depthwise", rank) for rank in (1, 2, 3, 4)
    ]
    with pytest.raises(ValueError, match="linear"):
        compare_candidates(predictions_df, ["linear"])
