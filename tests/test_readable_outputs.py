"""Test downsampled curves against full curves, and check the rendered charts and Markdown pages."""

import re
from itertools import groupby
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pytest

from riskloom.cli import main
from riskloom.evaluation import charts
from riskloom.operators.frames import create_local_dataframe
from riskloom.reports.documents import (
    read_finished_reports,
    render_documents,
    write_documents,
)
from tests.helpers import pairwise_auc

PREDICTION_SCHEMA = "sk_id_curr long, target int, fold int, oof_pred_a_tuned_none double, `oof_pred_<b>_tuned_none` double"


def predictions(spark, labels, scores):
    """Build predictions for two candidate models; the second has only null scores."""
    rows = [
        (row_id, int(label), 1, float(score), None)
        for row_id, (label, score) in enumerate(zip(labels, scores))
    ]
    return create_local_dataframe(spark, rows, PREDICTION_SCHEMA)


def make_tied_sample(num_rows):
    """Generate labels and scores with a third of the rows tied on one score."""
    rng = np.random.default_rng(5)
    scores = np.where(np.arange(num_rows) % 3, rng.random(num_rows).round(3), 0.25)
    return (rng.random(num_rows) < scores).astype(int), scores


def test_review_links_charts_whose_areas_match_exact_metrics(spark, tmp_path):
    (labels, scores), review_dir = make_tied_sample(600), tmp_path / "review"
    predictions(spark, labels, scores).write.parquet(str(tmp_path / "predictions"))
    command = [
        "review-models",
        "--predictions",
        str(tmp_path / "predictions"),
        "--output",
        str(review_dir),
    ]
    assert main(command) == 0 and main(command) == 1
    page = (review_dir / "review.md").read_text()
    svgs = {
        Path(path).stem: ElementTree.parse(review_dir / path)
        for path in re.findall(r"]\((.*?)\)", page)
    }
    assert len(svgs) == 5 and r"Without any usable score: \<b\>\_tuned\_none." in page

    def compute_curve_area(chart_name):
        points = svgs[chart_name].find("{*}polyline").get("points").split()
        x, y = np.array([point.split(",") for point in points], float).T
        heights = 1 - (y - charts.TOP) / charts.HEIGHT
        return np.diff(x) / charts.WIDTH @ (heights[1:] + heights[:-1]) / 2

    average_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    assert compute_curve_area("1_roc") == pytest.approx(
        pairwise_auc(labels, scores), abs=1e-3
    )
    assert compute_curve_area("1_precision_recall") == pytest.approx(
        average_precision, abs=1e-3
    )
    assert (
        sum(
            int(tooltip.text.split()[-1])
            for tooltip in svgs["1_scores"].findall("{*}rect/{*}title")
        )
        == 600
    )


def test_null_report_renders_document_and_empty_input_writes_overview(
    spark, outputs, tmp_path
):
    (tmp_path / "reports.jsonl").write_text('{"line_id": 1}\n')
    reports = read_finished_reports(spark, str(tmp_path))
    assert (
        "## Narrative\n\nn/a\n\n## Evidence\n\nNone."
        in render_documents(reports).first().document
    )
    assert write_documents(reports.filter("false"), outputs).isEmpty()
    assert Path(outputs.path("overview.md")).read_text().endswith(": 0\n\nNone.\n")
