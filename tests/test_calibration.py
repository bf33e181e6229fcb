"""Test calibration against optimality conditions and a sequential reference implementation."""

import numpy as np
import pandas as pd
import pytest

from riskloom.calibration import queries
from riskloom.calibration.maps import cross_fit, fit_calibration_maps
from riskloom.operators.frames import create_local_dataframe
from tests.conftest import settings


def reference_isotonic_fit(scores, labels):
    """Return the distinct scores and their fitted values using the pool adjacent violators algorithm (PAVA)."""
    label_stats = (
        pd.Series(np.asarray(labels)).groupby(np.asarray(scores)).agg(["sum", "count"])
    )
    stack = []
    for positives, row_count in label_stats.to_numpy():
        stack.append(np.array([positives, row_count, 1]))
        while (
            len(stack) > 1
            and stack[-2][0] * stack[-1][1] >= stack[-1][0] * stack[-2][1]
        ):
            stack.append(stack.pop() + stack.pop())
    return label_stats.index.to_numpy(), np.concatenate(
        [
            np.full(block_size, positives / row_count)
            for positives, row_count, block_size in stack
        ]
    )


def assert_minimizes_cross_entropy(scores, labels, fitted):
    """Assert that the gradient is near zero, which implies a global minimum because the loss is convex."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    residuals = fitted - np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    assert abs(residuals.mean()) < 1e-9
    assert (
        abs(np.mean(residuals * (scores - scores.mean())))
        <= 1e-9 * np.ptp(scores) + 1e-20
    )


def test_calibration_maps_fit_typical_and_degenerate_groups(spark, either_path):
    rng = np.random.default_rng(3)
    scores = rng.random(600).round(3)
    groups = {
        "noisy": (scores, rng.random(600) < scores**2),
        "separable": (scores, scores > 0.5),
        "reversed": (scores, rng.random(600) > scores),
        "narrow": (0.4 + scores * 1e-6, rng.random(600) < scores),
        "one score": (np.full(30, 0.1), np.arange(30) < 7),
        "one class": (scores[:20], np.zeros(20)),
        "one row": (np.ones(1), np.ones(1)),
    }
    rows = [
        (name, float(score), int(label))
        for name, group in groups.items()
        for score, label in zip(*group)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        maps = fit_calibration_maps(
            create_local_dataframe(
                spark, rows, "name string, score double, target int"
            ),
            "name",
        )
    for name, (group_scores, labels) in groups.items():
        assert_minimizes_cross_entropy(
            group_scores, labels, maps["sigmoid"][name](group_scores)
        )
        distinct_scores, expected = reference_isotonic_fit(
            group_scores, labels.astype(int)
        )
        assert maps["isotonic"][name](distinct_scores) == pytest.approx(
            expected, abs=1e-12
        )
    assert maps["sigmoid"]["one score"].slope == 0


def test_calibration_queries_fit_stored_predictions(spark, data_dir):
    predictions = pd.read_parquet(f"{data_dir}/stored_predictions.parquet")
    sigmoid_rows = queries.sigmoid_calibration(spark, data_dir).collect()
    isotonic_pdf = (
        queries.isotonic_calibration(spark, data_dir).toPandas().sort_values("score")
    )
    assert len(sigmoid_rows) == isotonic_pdf.candidate_name.nunique() == 4
    for row in sigmoid_rows:
        scores = predictions[f"oof_pred_{row.candidate_name}"].dropna()
        labels = predictions.target[scores.index]
        fitted = 1 / (1 + np.exp(-(row.slope * scores + row.intercept)))
        assert_minimizes_cross_entropy(scores, labels, fitted)
        assert (row.brier_before, row.brier_after) == pytest.approx(
            [((p - labels) ** 2).mean() for p in (scores, fitted)]
        )
        candidate_pdf = isotonic_pdf[isotonic_pdf.candidate_name == row.candidate_name]
        assert candidate_pdf.calibrated_probability.to_numpy() == pytest.approx(
            reference_isotonic_fit(scores, labels)[1], abs=1e-12
        )
        assert (candidate_pdf.row_count.sum(), candidate_pdf.positive_count.sum()) == (
            row.row_count,
            labels.sum(),
        )


def test_cross_fit_excludes_held_out_fold(spark, data_dir):
    result = queries.cross_fitted_calibration(spark, data_dir).toPandas()
    for fold, held_out in result.groupby("fold"):
        train = result[result.fold != fold]
        expected = np.interp(
            held_out.score, *reference_isotonic_fit(train.score, train.target)
        )
        assert held_out.isotonic_probability.to_numpy() == pytest.approx(
            expected, abs=1e-12
        )
        coefficients = np.polyfit(
            held_out.score,
            np.log(held_out.sigmoid_probability / (1 - held_out.sigmoid_probability)),
            1,
        )
        assert_minimizes_cross_entropy(
            train.score,
            train.target,
            1 / (1 + np.exp(-np.polyval(coefficients, train.score))),
        )


def test_cross_fit_returns_nulls_for_single_fold(spark):
    df = create_local_dataframe(
        spark, [(1, 0.2, 0), (1, 0.7, 1)], "fold int, score double, target int"
    )
    assert [row[3:] for row in cross_fit(df).collect()] == [(None, None)] * 2
    assert cross_fit(df.where("false")).isEmpty()
