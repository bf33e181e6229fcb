"""Publish a job's outputs atomically.

    <destination>/sets/<version>/...        the outputs of one run, immutable once published
    <destination>/commits/<version>.json    the commit record that publishes them

Readers use the latest commit record, which is created by an atomic rename after everything else is written. A failed
run is therefore invisible to readers and needs no recovery. The next run reuses its version number and writes to the
same paths, so rerunning the same job overwrites everything the failed run left behind.

This module never deletes data. Superseded sets remain available to active readers;
:meth:`PublishDestination.expirable` lists what a retention job may remove. Each destination supports a single writer
at a time. If a second run starts, the first fails at its next write or at commit.
"""

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from riskloom.sources import files
from riskloom.sources.outputs import Outputs, utc_now

_SETS, _COMMITS = "sets", "commits"


@dataclass(frozen=True)
class OutputSet:
    """A published version. ``folder`` is a regular job output directory containing exactly the listed ``outputs``."""

    version: int
    folder: str
    outputs: tuple[str, ...]
    published_at: str


@dataclass(frozen=True)
class PublishDestination:
    spark: SparkSession
    folder: str

    def current(self) -> OutputSet:
        """Return the latest published set, a snapshot that is unaffected by later commits."""
        if not (version := self._latest_version()):
            raise FileNotFoundError(f"Nothing has been published to {self.folder}")
        commit = files.read_json_document(self.spark, self._record(version))
        return OutputSet(
            version,
            self._set(commit["set"]),
            tuple(commit["outputs"]),
            commit["published_at"],
        )

    @contextmanager
    def publishing(self, overwrite: bool = False) -> Iterator[Outputs]:
        """Yield an ``Outputs`` whose writes are committed atomically if the ``with`` block exits without an error.

        Unless ``overwrite`` is set, fail immediately if the destination already has a published set.
        """
        version = self._latest_version() + 1
        run_id = uuid.uuid4().hex
        written_outputs = set()
        if version > 1 and not overwrite:
            raise FileExistsError(
                f"{self.folder} already holds a published set; set overwrite to replace it"
            )
        set_name, pending_path = str(version), f"{self._record(version)}.pending"
        files.write_json_document(
            self.spark, pending_path, {"run": run_id}, overwrite=True
        )

        def check_ownership() -> None:
            if (files.read_marker(self.spark, pending_path) or {}).get(
                "run"
            ) != run_id or self._latest_version() >= version:
                raise RuntimeError(
                    f"Another run has taken over version {version} of {self.folder}"
                )

        def before_write(path: str) -> None:
            check_ownership()
            written_outputs.add(path.removeprefix(f"{self._set(set_name)}/"))

        yield Outputs(
            self.spark, self._set(set_name), overwrite=True, before_write=before_write
        )

        check_ownership()
        if self._holds_others(self._set(set_name), written_outputs):
            # A failed run of another job left orphaned outputs. Exclude them by moving ours to a new directory.
            shared_dir, set_name = self._set(set_name), f"{set_name}-{run_id}"
            for output in written_outputs:
                files.rename(
                    self.spark,
                    f"{shared_dir}/{output}",
                    f"{self._set(set_name)}/{output}",
                )
        commit = {
            "run": run_id,
            "set": set_name,
            "outputs": sorted(written_outputs),
            "published_at": utc_now(),
        }
        files.write_json_document(self.spark, pending_path, commit, overwrite=True)
        files.rename(self.spark, pending_path, self._record(version))

    def expirable(self, keep: int = 2) -> list[str]:
        """List the directories that may be deleted, excluding the ``keep`` latest sets and any in-progress run."""
        if keep < 1:
            raise ValueError("At least the current set must be kept")
        latest = self._latest_version()
        versions = range(max(latest - keep, 0) + 1, latest + 1)
        retained_sets = {
            files.read_json_document(self.spark, self._record(version))["set"]
            for version in versions
        }
        names = files.list_child_names(self.spark, f"{self.folder}/{_SETS}")
        matches = filter(None, map(re.compile(r"(\d+)(-\w+)?").fullmatch, names))
        return [
            self._set(match[0])
            for match in matches
            if int(match[1]) <= latest and match[0] not in retained_sets
        ]

    def _latest_version(self) -> int:
        names = files.list_child_names(self.spark, f"{self.folder}/{_COMMITS}")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if re.fullmatch(r"\d+\.json", name)
            ),
            default=0,
        )

    def _holds_others(self, directory: str, outputs: Collection[str]) -> bool:
        for name in set(files.list_child_names(self.spark, directory)) - set(outputs):
            nested_outputs = [
                output.removeprefix(f"{name}/")
                for output in outputs
                if output.startswith(f"{name}/")
            ]
            if not nested_outputs or self._holds_others(
                f"{directory}/{name}", nested_outputs
            ):
                return True
        return False

    def _set(self, name: str) -> str:
        return f"{self.folder}/{_SETS}/{name}"

    def _record(self, version: int) -> str:
        return f"{self.folder}/{_COMMITS}/{version}.json"
