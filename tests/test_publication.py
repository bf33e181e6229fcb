"""Test atomic publishing: readers see a complete output set wherever a run fails. All input lines are synthetic."""

import json
from pathlib import Path

import pytest

from riskloom.operators.frames import create_local_dataframe
from riskloom.plans.report_sets import audit_report_set, write_report_set
from riskloom.sources.json_lines import LINE_SCHEMA
from riskloom.sources.publication import PublishDestination

FILE_NAMES = ("a.json", "part/b.json", "part/c.json")


@pytest.fixture
def destination(spark, tmp_path):
    return PublishDestination(spark, str(tmp_path / "published"))


def publish(destination, content, file_names=FILE_NAMES, dies_after=None):
    with destination.publishing(overwrite=True) as outputs:
        for name in file_names[:dies_after]:
            folder, _, basename = name.rpartition("/")
            (outputs.within(folder) if folder else outputs).document(basename, content)
        if dies_after is not None:
            raise RuntimeError("simulated crash")


def read_json_files(folder):
    return {
        str(path.relative_to(folder)): json.loads(path.read_text())
        for path in Path(folder).rglob("*.json")
    }


@pytest.mark.parametrize("dies_after", range(len(FILE_NAMES) + 1))
def test_failed_run_preserves_current_set_and_rerun_replaces_partial_output(
    destination, dies_after
):
    publish(destination, "old")
    old_set = destination.current()
    with pytest.raises(RuntimeError, match="simulated crash"):
        publish(destination, "dead", dies_after=dies_after)
    assert destination.current() == old_set and old_set.outputs == FILE_NAMES

    publish(destination, "new")
    assert read_json_files(destination.current().folder) == dict.fromkeys(
        FILE_NAMES, "new"
    )
    assert read_json_files(old_set.folder) == dict.fromkeys(FILE_NAMES, "old")
    assert (
        sorted(read_json_files(f"{destination.folder}/sets").values())
        == ["new"] * 3 + ["old"] * 3
    )
    assert not list(Path(destination.folder).rglob("*.pending"))


def test_replacing_published_set_requires_overwrite(destination):
    with pytest.raises(RuntimeError):
        publish(destination, "dead", dies_after=2)
    with pytest.raises(FileNotFoundError):
        destination.current()
    with destination.publishing() as outputs:
        outputs.document("a.json", "first")
    with pytest.raises(FileExistsError), destination.publishing():
        pass
    assert read_json_files(destination.current().folder) == {"a.json": "first"}


def test_orphaned_files_are_excluded_from_published_set(destination):
    publish(destination, "old")
    with pytest.raises(RuntimeError):
        publish(destination, "dead", dies_after=3)
    publish(destination, "new", FILE_NAMES[:2])
    assert read_json_files(destination.current().folder) == dict.fromkeys(
        FILE_NAMES[:2], "new"
    )
    with pytest.raises(RuntimeError):
        publish(destination, "under way", dies_after=1)
    assert [read_json_files(folder) for folder in destination.expirable()] == [
        {"part/c.json": "dead"}
    ]
    assert [Path(folder).name for folder in destination.expirable(keep=1)] == ["1", "2"]


def test_superseded_run_cannot_write_or_commit(destination):
    with pytest.raises(
        RuntimeError, match="taken over"
    ), destination.publishing() as slow_writer:
        slow_writer.document("a.json", "slow")
        publish(destination, "quick")
        with pytest.raises(RuntimeError, match="taken over"):
            slow_writer.document("a.json", "slow")
    assert read_json_files(destination.current().folder) == dict.fromkeys(
        FILE_NAMES, "quick"
    )


def test_report_set_outputs_are_consistent_even_when_empty(spark, destination):
    case = {
        "predicted_probability": 0.25,
        "threshold": 0.5,
        "cohort_name": 'two\nlines, "é" \U0001f600',
    }
    texts = [
        json.dumps(case | {"applicant_id": applicant_id}) for applicant_id in (7, 7, 8)
    ]
    lines = create_local_dataframe(
        spark,
        [(line_id, "shap", text) for line_id, text in enumerate([*texts, "{"])],
        LINE_SCHEMA,
    )
    for source, counts in {"shap": (9, 2), "lime": (0, 0)}.items():
        with destination.publishing(overwrite=True) as outputs:
            write_report_set(lines, source, outputs)
        part_files = Path(destination.current().folder, "reports.jsonl").glob("*.json")
        text_length = sum(
            len(json.loads(line)["generated_text"])
            for path in part_files
            for line in path.open()
        )
        assert sorted(audit_report_set(spark, destination.folder).collect()) == [
            (name, source, *counts, text_length) for name in ("csv", "jsonl", "totals")
        ]
