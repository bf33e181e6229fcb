"""Generate narratives with a self-hosted language model through the Ollama HTTP API."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, replace
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pandas_udf, when

from riskloom.reports.narratives import NO_LANGUAGE_MODEL
from riskloom.reports.prompts import with_prompts
from riskloom.sources.scratch import materialize

URL_SETTING = "spark.riskloom.languageModel.url"
NAME_SETTING = "spark.riskloom.languageModel.name"
CONCURRENCY_SETTING = "spark.riskloom.languageModel.concurrency"
DEFAULT_MODEL = "qwen2.5:7b"


class LanguageModelError(RuntimeError):
    """The model was unreachable or returned no valid response."""


def http_exchange(url: str, body: bytes | None, timeout: float) -> bytes:
    request = urllib.request.Request(url, body, {"Content-Type": "application/json"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class LanguageModel:
    """Ollama client with one in-flight request per task. ``concurrency`` sets the task count to limit endpoint load."""

    url: str
    name: str = DEFAULT_MODEL
    timeout_seconds: float = 30.0
    retries: int = 2
    pause_seconds: float = 0.5
    concurrency: int | None = None
    exchange: Callable[[str, bytes | None, float], bytes] = http_exchange

    def __post_init__(self) -> None:
        if not self.url.startswith(("http://", "https://")) or not self.name.strip():
            raise ValueError("A language model needs an HTTP address and a name")
        if self.timeout_seconds <= 0 or self.retries < 0:
            raise ValueError(
                "The timeout must be positive, and retries must not be negative"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "LanguageModel | None":
        """Build a client from the Spark session config, or return None if no URL is set."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        concurrency = int(spark.conf.get(CONCURRENCY_SETTING, "0")) or None
        return cls(
            url, spark.conf.get(NAME_SETTING, DEFAULT_MODEL), concurrency=concurrency
        )

    def unavailability(self) -> str | None:
        """Return the reason the model is unavailable, or None if the endpoint serves it."""
        try:
            available_models = self._call("tags").get("models") or []
        except LanguageModelError as exc:
            return f"{NO_LANGUAGE_MODEL}: {exc}"
        if not any(
            isinstance(model, dict) and model.get("name") == self.name
            for model in available_models
        ):
            return f"{NO_LANGUAGE_MODEL}: the endpoint does not offer {self.name}"
        return None

    def complete(self, prompt: str) -> str:
        response = self._call(
            "generate", {"model": self.name, "prompt": prompt, "stream": False}
        )
        if response.get("error") or not isinstance(response.get("response"), str):
            raise LanguageModelError(
                response.get("error") or "the answer holds no text"
            )
        return response["response"]

    def generate(self, prompt: str, prompt_key: str, timeout_seconds: float) -> str:
        """Request a completion in a single attempt, for use by a reply store that handles its own retries."""
        try:
            return replace(self, retries=0, timeout_seconds=timeout_seconds).complete(
                prompt
            )
        except LanguageModelError as exc:
            if not _is_retryable(cause := exc.__cause__):
                raise
            timed_out = isinstance(getattr(cause, "reason", cause), TimeoutError)
            raise (TimeoutError if timed_out else ConnectionError)(str(exc)) from cause

    def ask(self, reports: DataFrame) -> DataFrame:
        """Add each report's ``reply`` or ``reply_error``. Failed explanations are not sent to the model.

        If the initial availability check passes, all other prompts are sent and errors are recorded per row. Model
        calls are costly and nondeterministic, so replies are materialized before any downstream use.
        """
        if reason := self.unavailability():
            return reports.withColumn("reply_error", lit(reason))

        def try_complete(prompt: str | None) -> tuple[str | None, str | None]:
            try:
                return None if prompt is None else self.complete(prompt), None
            except LanguageModelError as exc:
                return None, f"Language model generation failed: {exc}"

        @pandas_udf("reply string, reply_error string")
        def complete_batch(prompts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                [try_complete(prompt) for prompt in prompts],
                columns=["reply", "reply_error"],
            )

        prompts_df = with_prompts(
            reports.repartition(self.concurrency) if self.concurrency else reports
        )
        completion = complete_batch.asNondeterministic()(
            when(col("explanation_generated"), col("prompt"))
        )
        return materialize(
            prompts_df.withColumn("answer", completion).select(
                *reports.columns, "answer.*"
            )
        )

    def _call(self, route: str, payload: dict | None = None) -> dict:
        """Call the API, retrying network errors, timeouts, server errors and throttling with exponential backoff."""
        body = None if payload is None else json.dumps(payload).encode()
        for attempt in range(self.retries + 1):
            time.sleep(self.pause_seconds * (2**attempt - 1))
            try:
                return dict(
                    json.loads(
                        self.exchange(
                            f"{self.url.rstrip('/')}/api/{route}",
                            body,
                            self.timeout_seconds,
                        )
                    )
                )
            except (TypeError, ValueError) as exc:
                raise LanguageModelError("the answer is not a JSON object") from exc
            except (OSError, HTTPException) as exc:
                if not _is_retryable(exc) or attempt == self.retries:
                    raise LanguageModelError(f"{type(exc).__name__}: {exc}") from exc


def _is_retryable(exc: BaseException | None) -> bool:
    if isinstance(exc, urllib.error.HTTPError):
        return exc.code >= 500 or exc.code == 429
    return isinstance(exc, OSError | HTTPException)
