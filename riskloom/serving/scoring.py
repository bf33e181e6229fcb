"""Validate and score ``/score`` requests. An invalid body produces a row with an error code instead of raising."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    expr,
    inline,
    is_variant_null,
    isnull,
    lit,
    map_keys,
    struct,
    transform,
    when,
)

from riskloom.conventions import DEFAULT_THRESHOLD
from riskloom.functions import json_values as json
from riskloom.functions.sql_text import text_array
from riskloom.functions.text import fill_template
from riskloom.modeling.model import Model, validate_threshold
from riskloom.operators.actions import run_concurrently
from riskloom.operators.frames import with_column_evaluated_once
from riskloom.serving.requests import INVALID_REQUEST, SCORE, parse_bodies
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize

RESPONSE_COLUMNS = (
    "request_id",
    "error_code",
    "applicant_id",
    "predicted_probability",
    "threshold",
    "predicted_label",
    "ignored_features",
)


def score_responses(
    requests: DataFrame, model: Model, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return a response for each distinct request in a batch or stream, including ``sent_at`` and ``warning``.

    Requests contain engineered features, which are scored as is: categorical features must already be encoded, and
    day features must not contain sentinel values.
    """
    validate_threshold(threshold)
    body = col("body")
    supplied = col("supplied")
    expected = expr(text_array(model.features))
    values = transform(expected, lambda name: json.number_or_flag_at(supplied[name]))
    parsed = with_column_evaluated_once(
        _with_supplied_features(requests), "values", values
    )

    request_threshold = json.number_at(body, "$.threshold")
    has_threshold = json.text_at(body, "$.threshold").isNotNull()
    error_code = (
        when(~col("is_well_formed") | supplied.isNull(), INVALID_REQUEST)
        .when(
            has_threshold
            & ~((request_threshold > 0) & (request_threshold < 1)).eqNullSafe(True),
            "invalid_threshold",
        )
        .when(exists("values", isnull), "invalid_engineered_features")
    )
    is_valid = isnull("error_code")
    scored = parsed.withColumn("error_code", error_code).withColumns(
        {
            "probability": model.prediction(when(is_valid, col("values")))[
                "predicted_probability"
            ],
            "cutoff": coalesce(request_threshold, lit(threshold)),
            "ignored": array_sort(array_except(map_keys(supplied), expected)),
            "wants_label": ~json.boolean_at(
                body, "$.include_prediction_label"
            ).eqNullSafe(False),
        }
    )
    warning = fill_template(
        "Ignored features that the model does not use: {names}",
        names=array_join("ignored", ", "),
    )
    response_fields = {
        "applicant_id": col("applicant_id"),
        "predicted_probability": col("probability"),
        "threshold": col("cutoff"),
        "predicted_label": expr("if(wants_label, int(probability >= cutoff), NULL)"),
        "ignored_features": array_size("ignored"),
        "warning": when(array_size("ignored") > 0, warning),
    }
    response_cols = [
        when(is_valid, value).alias(name) for name, value in response_fields.items()
    ]
    return scored.select("request_id", "sent_at", "error_code", *response_cols)


def select_accepted(responses: DataFrame) -> DataFrame:
    return responses.filter("error_code IS NULL").drop("error_code")


def select_rejected(responses: DataFrame) -> DataFrame:
    return responses.filter("error_code IS NOT NULL").select(
        "request_id", "sent_at", "error_code"
    )


def write_responses(responses: DataFrame, outputs: Outputs) -> DataFrame:
    """Write accepted and rejected requests to separate outputs, and return all responses."""
    outputs.claim(["responses.parquet", "rejected.parquet"])
    materialized = materialize(responses)
    run_concurrently(
        outputs.spark,
        lambda: outputs.parquet("responses.parquet", select_accepted(materialized)),
        lambda: outputs.parquet("rejected.parquet", select_rejected(materialized)),
    )
    return materialized


def find_feature_errors(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row for each extra, missing, null or non-numeric feature in each distinct request."""
    supplied = col("supplied")
    expected = expr(text_array(features))

    def validate_feature(name):
        value = supplied[name]
        error_type = (
            when(value.isNull(), "missing")
            .when(is_variant_null(value), "null_value")
            .when(json.number_or_flag_at(value).isNull(), "not_numeric")
        )
        return struct(name.alias("feature_name"), error_type.alias("fault"))

    def flag_extra(name):
        return struct(name.alias("feature_name"), lit("extra").alias("fault"))

    validation_results = concat(
        transform(expected, validate_feature),
        transform(array_except(map_keys(supplied), expected), flag_extra),
    )
    parsed = with_column_evaluated_once(
        _with_supplied_features(requests), "supplied", supplied
    ).filter(supplied.isNotNull())
    issues = parsed.select("request_id", inline(validation_results)).filter(
        "fault IS NOT NULL"
    )
    return issues.withColumn("is_error", expr("fault != 'extra'"))


def _with_supplied_features(requests: DataFrame) -> DataFrame:
    """Add ``supplied``, a map of feature names to values; null unless ``engineered_features`` is a non-empty object."""
    features = json.fields_at(col("body"), "$.engineered_features")
    parsed = parse_bodies(requests, SCORE).withColumn("supplied", features)
    return parsed.withColumn("supplied", expr("if(size(supplied) > 0, supplied, NULL)"))
