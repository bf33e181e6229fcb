"""Test pipeline stages end to end on the smallest dataset, through the library API and the CLI."""

import json
from pathlib import Path

import pytest

from riskloom.cli import COMMANDS, main
from riskloom.sources.catalog import read_tables
from riskloom.sources.outputs import Outputs


@pytest.fixture(scope="module")
def delivery(spark, small_dir, tmp_path_factory):
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("delivery")))
    for name, table in read_tables(spark, small_dir).items():
        outputs.csv(f"{name}.csv", table)
    return outputs.folder


def command(capsys, *args):
    status = main([str(arg) for arg in args])
    captured = capsys.readouterr()
    return status, json.loads(captured.out) if captured.out else captured.err


def test_cli_exits_nonzero_on_invalid_data(delivery, tmp_path, capsys):
    status, result = command(
        capsys, "validate-raw-data", "--delivery", delivery, "--output", tmp_path
    )
    assert status == 1 and {finding["finding"] for finding in result["findings"]} == {
        "duplicate_keys"
    }


def test_cli_generates_explanations_then_reports(spark, small_dir, tmp_path, capsys):
    inputs = {
        "predictions": "stored_predictions",
        "applicants": "application_train",
        "model": "model_trees",
    }
    input_args = [
        f"--{option}={small_dir}/{table}.parquet" for option, table in inputs.items()
    ]
    options = ["--methods=lime", "--cohort-size=1", "--true-negative-cases=4"]
    status, cases = command(
        capsys, "generate-explanations", *input_args, "--output", tmp_path, *options
    )
    assert status == 0 and "shap_increasing" not in cases[0]
    assert {case["cohort_name"] for case in cases if case["selection_rank"] > 1} == {
        "true_negative"
    }
    report_args = [
        "generate-risk-reports",
        "--explanations",
        tmp_path,
        "--output",
        tmp_path / "reports",
        "--source=auto",
    ]
    assert command(capsys, *report_args)[1]["total_reports"] == 3 * len(cases)
    assert (
        command(
            capsys, *report_args, "--overwrite", "--limit=2", "--report-types=plain"
        )[1]["total_reports"]
        == 2
    )
    status, message = command(capsys, *report_args, "--overwrite", "--no-fallback")
    assert status == 1 and "Fallback is switched off" in message


def test_cli_writes_backfills_and_serves_reports(small_dir, tmp_path, capsys):
    def format_table_arg(option, table_name):
        return f"--{option}={small_dir}/{table_name}.parquet"

    report_args = [
        format_table_arg("applicants", "application_test"),
        format_table_arg("model", "model_trees"),
        "--report-types=plain",
    ]
    assert (
        command(capsys, "report-new-applicants", *report_args, "--output", tmp_path)[1][
            "total_reports"
        ]
        == 35
    )
    serve_args = [
        format_table_arg("requests", "api_requests"),
        "--reports",
        tmp_path,
        "--output",
        tmp_path / "service",
    ]
    status, result = command(
        capsys,
        "backfill-missing-reports",
        *serve_args,
        format_table_arg("explanations", "explanation_lines"),
    )
    assert status == 0 and result["added_reports"] > 0
    status, outcomes = command(capsys, "serve-stored-reports", *serve_args)
    assert status == 0 and "found" in {outcome["outcome"] for outcome in outcomes}


def test_cli_serves_explanations_from_published_index(small_dir, tmp_path, capsys):
    build_args = [
        "build-explanation-index",
        f"--explanations={small_dir}/explanation_lines.parquet",
        "--publish",
    ]
    assert command(
        capsys, *build_args, "--output", tmp_path / "index", "--shards=2"
    ) == (0, {"shards": 2})
    status, message = command(capsys, *build_args, "--output", tmp_path / "index")
    assert status == 1 and "already holds a published set" in message
    folder = command(capsys, "show-published", "--input", tmp_path / "index")[1][
        "folder"
    ]
    serve_args = [
        f"--requests={small_dir}/api_requests.parquet",
        "--index",
        folder,
        "--output",
        tmp_path / "answers",
    ]
    assert "found" in {
        outcome["outcome"]
        for outcome in command(capsys, "serve-stored-explanations", *serve_args)[1]
    }


def test_cli_trains_applies_and_explains_forest(spark, small_dir, tmp_path, capsys):
    for split, label_columns in {"train": ["target"], "test": []}.items():
        applications_df = spark.read.parquet(f"{small_dir}/application_{split}.parquet")
        features_df = applications_df.select(
            "sk_id_curr", *label_columns, "code_gender", "ext_source_1"
        )
        features_df.write.parquet(f"{tmp_path}/{split}_features.parquet")
    status, label_counts = command(
        capsys,
        "train-forest",
        "--matrices",
        tmp_path,
        "--output",
        tmp_path / "fit",
        "--trees=3",
    )
    model_args = [
        "--model",
        tmp_path / "fit/forest_model",
        "--output",
        tmp_path / "use",
    ]
    assert status == 0 and sum(row["count"] for row in label_counts) == 35
    assert command(
        capsys, "score", *model_args, "--applicants", tmp_path / "test_features.parquet"
    ) == (0, label_counts)
    applicants_arg = f"--applicants={tmp_path}/train_features.parquet"
    input_args = [
        f"--predictions={small_dir}/stored_predictions.parquet",
        applicants_arg,
    ]
    status, cases = command(
        capsys, "generate-explanations", *model_args, *input_args, "--methods=shap"
    )
    assert status == 0 and all(0 < case["base_value"] < 1 for case in cases)


def test_cli_stream_processes_available_files(spark, small_dir, tmp_path, capsys):
    (tmp_path / "arrivals").mkdir()
    (tmp_path / "arrivals/lines.parquet").write_bytes(
        Path(small_dir, "explanation_lines.parquet").read_bytes()
    )
    status, result = command(
        capsys,
        "stream-explanation-index",
        "--input",
        tmp_path / "arrivals",
        "--output",
        tmp_path / "index",
    )
    assert status == 0 and result["stored_rows"] > 0


def test_cli_serves_requests_and_evaluates_predictions(small_dir, tmp_path, capsys):
    inputs = {
        "requests": "api_requests",
        "model": "model_trees",
        "explanations": "explanation_lines",
    }
    input_args = [
        f"--{option}={small_dir}/{table}.parquet" for option, table in inputs.items()
    ]
    status, outcomes = command(
        capsys, "answer-requests", *input_args, "--output", tmp_path
    )
    assert status == 0 and {outcome["endpoint"] for outcome in outcomes} == {
        "/score",
        "/explain",
        "/risk-report",
    }
    predictions_arg = f"--predictions={small_dir}/stored_predictions.parquet"
    assert (
        command(
            capsys,
            "evaluate",
            predictions_arg,
            "--output",
            tmp_path,
            "--threshold-grid",
            0.2,
            0.6,
            0.2,
        )[0]
        == 0
    )
    assert (
        len(
            next(tmp_path.glob("threshold_analysis.csv/*.csv")).read_text().splitlines()
        )
        == 4
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_cli_prints_help_for_every_command(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and f"riskloom {name}" in capsys.readouterr().out
