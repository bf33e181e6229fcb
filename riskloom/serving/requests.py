"""Request log schema, deduplication and per-endpoint request body validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, array_size, col, expr, map_keys, when

from riskloom.functions import json_values as json
from riskloom.functions.sql_text import text_array
from riskloom.operators.frames import with_column_evaluated_once

REQUEST_SCHEMA = (
    "request_id bigint, sent_at timestamp_ntz, endpoint string, body string"
)
SCORE = "/score"
EXPLAIN = "/explain"
RISK_REPORT = "/risk-report"
ALLOWED_FIELDS = {
    SCORE: (
        "applicant_id",
        "engineered_features",
        "threshold",
        "include_prediction_label",
    ),
    EXPLAIN: (
        "applicant_id",
        "explanation_method",
        "allow_generate_if_missing",
        "engineered_features",
        "top_k",
    ),
    RISK_REPORT: (
        "applicant_id",
        "report_type",
        "allow_generate_if_missing",
        "explanation_method_source",
        "allow_fallback",
        "top_k",
    ),
}
INVALID_REQUEST = "request_validation_error"


def deduplicate_requests(request_log: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's deduplicated requests. Streaming state retains request IDs indefinitely."""
    requests = request_log.filter(col("endpoint") == endpoint).drop("endpoint")
    # Duplicates match on every column, so batch mode can use distinct(), which hashes rows instead of sorting them.
    return (
        requests.dropDuplicates(["request_id"])
        if request_log.isStreaming
        else requests.distinct()
    )


def parse_bodies(requests: DataFrame, endpoint: str) -> DataFrame:
    """Parse ``body`` into a variant, and add ``applicant_id`` as a string and ``is_well_formed``."""
    raw_body, body = col("body"), col("parsed")
    unknown_fields = array_except(
        map_keys(json.fields_at(body)), expr(text_array(ALLOWED_FIELDS[endpoint]))
    )
    fields = {
        "applicant_id": json.identifier_at(body, raw_body, "$.applicant_id"),
        "is_well_formed": array_size(unknown_fields).eqNullSafe(0),
    }
    parsed = with_column_evaluated_once(
        requests, "parsed", json.parse(requests.sparkSession, raw_body)
    )
    return parsed.withColumns(fields).drop("body").withColumnRenamed("parsed", "body")


def requested_applicants(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the distinct non-null ``applicant_id`` values in an endpoint's requests."""
    return parse_bodies(requests, endpoint).select("applicant_id").distinct().dropna()


def field_equals_boolean(field: str, value: bool) -> Column:
    """Check whether a field of the parsed body is exactly the given JSON boolean."""
    return json.boolean_at(col("body"), f"$.{field}").eqNullSafe(value)


def choice(field: str, options: Sequence[str], default: str) -> Column:
    """Read an enum field from the body, using ``default`` if it is absent.

    Returns null if the body is malformed or the value is neither one of ``options`` nor ``default``.
    """
    raw_value = json.at(col("body"), f"$.{field}")
    value = when(raw_value.isNull(), default).otherwise(json.text_at(raw_value))
    return when(col("is_well_formed") & value.isin(default, *options), value)
