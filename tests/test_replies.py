"""Test that a restart sends only unanswered prompts. All input lines and language model responses are synthetic."""

import json
import sys
import urllib.error
from collections import Counter
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark import cloudpickle
from riskloom.reports.language_model import LanguageModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_applicant_id(prompt):
    return prompt.split("- applicant_id: ")[1].split()[0]


@dataclass(frozen=True)
class RecordingClient:
    """Fake client that logs every call to a file and simulates failures for the applicants in ``faults``."""

    diary: Path
    faults: dict
    name: str = "witness"

    def generate(self, prompt, prompt_key, timeout_seconds):
        with self.diary.open("a") as call_log:
            call_log.write(f"{parse_applicant_id(prompt)}\n")
        if isinstance(
            result := self.faults.get(
                parse_applicant_id(prompt), f"Within {timeout_seconds} s"
            ),
            Exception,
        ):
            raise result
        return result

    def calls(self):
        """Return call counts by applicant ID and clear the call log."""
        counts = Counter(self.diary.read_text().split())
        self.diary.write_text("")
        return counts


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (urllib.error.URLError(TimeoutError()), TimeoutError),
        (urllib.error.HTTPError("", 503, "busy", None, None), ConnectionError),
        (urllib.error.HTTPError("", 400, "bad", None, None), RuntimeError),
    ],
)
def test_http_client_attempts_once_and_distinguishes_retryable_errors(
    failure, expected
):
    timeouts = []

    def fail_request(url, body, timeout):
        timeouts.append(timeout)
        raise failure

    with pytest.raises(expected):
        LanguageModel("http://language-model.invalid", exchange=fail_request).generate(
            "prompt", "key", 3.0
        )
    assert timeouts == [3.0]
