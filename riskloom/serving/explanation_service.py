"""Serve stored explanations from an index, keeping small request batches cheap regardless of stored data volume."""

from pyspark.sql import DataFrame

from riskloom.operators.lookup import Lookup
from riskloom.serving.requests import (
    EXPLAIN,
    deduplicate_requests,
    requested_applicants,
)
from riskloom.serving.retrieval import (
    ANSWER_COLUMNS,
    explanation_responses,
    first_payloads,
    payload_lookup,
)
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.outputs import Outputs

EXPLANATION_RESPONSES_FILE = "explanation_answers.parquet"


def index_explanations(
    lines: DataFrame, outputs: Outputs, shards: int | None = None
) -> KeyedTable:
    """Store each applicant's first payload per method, keyed by applicant."""
    return KeyedTable.write(first_payloads(lines), "applicant_id", outputs, shards)


def serve_explanations(
    request_log: DataFrame, index: KeyedTable, outputs: Outputs
) -> DataFrame:
    """Write and return a response for each ``/explain`` request, reading only the requested applicants."""
    outputs.claim([EXPLANATION_RESPONSES_FILE])
    requests = deduplicate_requests(request_log, EXPLAIN)
    lookup = payload_lookup(
        index.fetch(Lookup.of_few(requested_applicants(requests, EXPLAIN), [index.key]))
    )
    return outputs.parquet(
        EXPLANATION_RESPONSES_FILE,
        explanation_responses(requests, lookup).select(*ANSWER_COLUMNS),
    )
