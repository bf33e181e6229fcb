"""Test request serving. The request bodies and stored explanation lines are synthetic."""

import json
import math
from datetime import datetime

import pytest

from riskloom.conventions import MISSING_DATE_SENTINEL
from riskloom.features.application import union_splits
from riskloom.modeling.forest import TREE_SCHEMA
from riskloom.modeling.model import Model
from riskloom.operators.frames import create_local_dataframe
from riskloom.serving import retrieval, scoring
from riskloom.serving.backfill import explain_missing, merge_explanations
from riskloom.serving.queries import backfill_missing_explanations
from riskloom.serving.requests import (
    EXPLAIN,
    REQUEST_SCHEMA,
    RISK_REPORT,
    SCORE,
    deduplicate_requests,
)
from riskloom.sources.json_lines import LINE_SCHEMA
from riskloom.statements import load_statement
from tests.helpers import (
    as_nodes,
    assert_same_rows,
    make_leaf,
    collect_records,
    brute_force_shapley,
    split,
    query_records,
    expected_tree_value,
)


@pytest.fixture(scope="module")
def model(spark):
    trees = [
        split("a", 0.5, True, make_leaf(-1.0, 1), make_leaf(1.0, 1)),
        split("b", 0.5, True, make_leaf(0.0, 1), make_leaf(0.5, 1)),
    ]
    return Model.from_trees(
        create_local_dataframe(spark, enumerate(map(as_nodes, trees)), TREE_SCHEMA)
    )


def make_request_log(spark, endpoint, bodies):
    """Build a request log in which every request appears twice."""
    texts = [
        json.dumps(body) if isinstance(body, dict | list) else body for body in bodies
    ]
    return create_local_dataframe(
        spark,
        [(i, datetime(2025, 3, 3), endpoint, text) for i, text in enumerate(texts)] * 2,
        REQUEST_SCHEMA,
    )


def make_requests(spark, endpoint, bodies):
    return deduplicate_requests(make_request_log(spark, endpoint, bodies), endpoint)


def make_stored_lines(spark, *entries):
    texts = [
        json.dumps(
            {
                "applicant_id": applicant_id,
                "predicted_probability": 0.1,
                "threshold": 0.5,
            }
        )
        for _, applicant_id in entries
    ]
    return create_local_dataframe(
        spark,
        [(i, method, texts[i]) for i, (method, _) in enumerate(entries)],
        LINE_SCHEMA,
    )


def test_invalid_requests_return_first_error_and_no_prediction(spark, model):
    valid_features = {"a": 1, "b": 0}
    bodies_by_error = {
        "request_validation_error": [
            None,
            "{",
            [],
            {},
            {"engineered_features": {}},
            {"engineered_features": valid_features, "x": 1},
        ],
        "invalid_threshold": [
            {"engineered_features": {"a": 1}, "threshold": value}
            for value in (0, 1, "low", True, [])
        ],
        "invalid_engineered_features": [
            {"engineered_features": valid_features | {"a": value}}
            for value in (None, "NaN", "true", {})
        ],
    }
    responses = scoring.score_responses(
        make_requests(spark, SCORE, sum(bodies_by_error.values(), [])), model
    )
    rows = responses.select(*scoring.RESPONSE_COLUMNS).orderBy("request_id").collect()
    assert [row[1:] for row in rows] == [
        (code, *[None] * 5) for code, bodies in bodies_by_error.items() for _ in bodies
    ]


def test_accepted_requests_are_scored(spark, model, outputs):
    bodies = [
        {
            "applicant_id": 7,
            "engineered_features": {"a": True, "b": "0.5", "z": None, "A": 1},
            "threshold": "0.9",
        },
        {
            "engineered_features": {"a": 1, "b": 0},
            "threshold": None,
            "include_prediction_label": False,
        },
        None,
    ]
    scoring.write_responses(
        scoring.score_responses(make_requests(spark, SCORE, bodies), model), outputs
    )
    first, second = (
        spark.read.parquet(outputs.path("responses.parquet"))
        .orderBy("request_id")
        .collect()
    )
    assert (
        first.predicted_probability
        == second.predicted_probability
        == pytest.approx(1 / (1 + math.exp(-1)))
    )
    assert (
        first.applicant_id,
        first.threshold,
        first.predicted_label,
        first.ignored_features,
    ) == ("7", 0.9, 0, 2)
    assert (
        second.applicant_id,
        second.threshold,
        second.predicted_label,
        second.warning,
    ) == (None, 0.5, None, None)
    assert first.warning.endswith(": A, z")
    assert spark.read.parquet(outputs.path("rejected.parquet")).first().request_id == 2


def test_feature_errors_are_reported_despite_other_validation_errors(spark):
    bodies = [
        {
            "engineered_features": {"A": 1, "b": None, "c": "Infinity", "d": False},
            "stray": 1,
        },
        {"engineered_features": []},
    ]
    errors = scoring.find_feature_errors(
        make_requests(spark, SCORE, bodies), list("abcd")
    ).collect()
    assert set(errors) == {
        (0, "A", "extra", False),
        (0, "a", "missing", True),
        (0, "b", "null_value", True),
        (0, "c", "not_numeric", True),
    }


def test_explanation_lookup_respects_method_preference(spark, either_path):
    lines = make_stored_lines(
        spark, ("lime", 7), ("shap", "7"), ("shap", 7), ("lime", 8), ("shap", None)
    )
    bodies = [
        {"applicant_id": 7},
        {"applicant_id": "7", "explanation_method": "lime"},
        {"applicant_id": 8, "explanation_method": "auto"},
        {"applicant_id": 8, "explanation_method": "shap"},
        {"applicant_id": "007"},
        {"applicant_id": None},
        {"applicant_id": 7, "explanation_method": None},
    ]
    responses = retrieval.explanation_responses(
        make_requests(spark, EXPLAIN, bodies), retrieval.explanation_lookup(lines)
    )
    assert responses.orderBy("request_id").select("outcome", "line_id").collect() == [
        ("found", 1),
        ("found", 0),
        ("found", 3),
        ("not_found", None),
        ("not_found", None),
        ("missing_applicant_id", None),
        ("request_validation_error", None),
    ]


def test_reports_are_ordered_by_line_and_filtered_by_type(spark, either_path):
    reports = retrieval.report_ids(
        make_stored_lines(spark, ("lime", "007"), ("shap", 8), ("shap", 7))
    )
    expected_ids = [
        row.report_id
        for row in reports.filter("applicant_id = '7'")
        .orderBy("line_id", "ordinal")
        .collect()
    ]
    bodies = [
        {"applicant_id": 7},
        {"applicant_id": "7", "report_type": "underwriter"},
        {"applicant_id": "007"},
    ]
    responses = (
        retrieval.report_responses(make_requests(spark, RISK_REPORT, bodies), reports)
        .orderBy("request_id")
        .collect()
    )
    assert [row[1:] for row in responses] == [
        ("found", 6, expected_ids),
        ("found", 2, expected_ids[1::3]),
        ("not_found", 0, []),
    ]


def test_backfill_adds_each_requested_explanation_once(spark, model):
    train = create_local_dataframe(
        spark,
        [(1, 0, 1.0, 0.0), (2, 0, 0.0, 0.0), (4, 0, 0.0, 0.0)],
        "sk_id_curr bigint, target int, a double, b double",
    )
    test = create_local_dataframe(
        spark,
        [(1, 0.0, 1.0), (3, None, 1.0), (5, 0.0, 0.0)],
        "sk_id_curr bigint, a double, b double",
    )
    opt_in_bodies = [
        {"applicant_id": value, "allow_generate_if_missing": True}
        for value in (1, "1", 2, 3, "04", "x", 99)
    ]
    request_log = make_request_log(
        spark,
        EXPLAIN,
        [
            *opt_in_bodies,
            {"applicant_id": 4},
            opt_in_bodies[0] | {"applicant_id": 5, "explanation_method": "lime"},
        ],
    )
    lines = make_stored_lines(spark, ("shap", 2))
    applications = union_splits(train, test)

    explanations = explain_missing(request_log, lines, applications, model)
    feature_names = explanations.selectExpr(
        "sk_id_curr",
        "request_count",
        "increasing.feature_name",
        "decreasing.feature_name",
    )
    assert sorted(feature_names.collect()) == [
        (1, 2, ["a"], ["b"]),
        (3, 1, ["b"], ["a"]),
    ]
    merged = merge_explanations(lines, explanations, model)
    rows = sorted(merged.collect())
    assert rows[0] == lines.first()
    assert [
        (row.line_id, json.loads(row.line_text)["applicant_id"]) for row in rows
    ] == [(0, 2), (1, 1), (2, 3)]
    assert (
        sorted(
            merge_explanations(
                merged, explain_missing(request_log, merged, applications, model), model
            ).collect()
        )
        == rows
    )


def test_backfill_query_explains_known_applicants_from_not_found_requests(
    spark, data_dir
):
    expected_sql = f"""
        SELECT sk_id_curr, count(*) AS request_count
        FROM ({load_statement("riskloom.serving", "explain_requests")})
        JOIN ({load_statement("riskloom.serving", "parsed_requests")}) USING (request_id)
        JOIN (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test)
            ON sk_id_curr::VARCHAR = (body ->> 'applicant_id')
        WHERE outcome = 'not_found' AND (body -> 'allow_generate_if_missing')::VARCHAR = 'true'
            AND (body ->> 'explanation_method') IS DISTINCT FROM 'lime'
        GROUP BY ALL"""
    explanations = backfill_missing_explanations(spark, data_dir)
    assert_same_rows(
        collect_records(explanations.select("sk_id_curr", "request_count")),
        query_records(data_dir, expected_sql),
    )

    trees = [row["nodes"] for row in query_records(data_dir, "FROM model_trees")]
    first = explanations.first()
    applications_sql = (
        "(FROM application_train UNION ALL BY NAME FROM application_test)"
    )
    (application,) = query_records(
        data_dir, f"FROM {applications_sql} WHERE sk_id_curr = {first.sk_id_curr}"
    )
    row = {
        name: None if value == MISSING_DATE_SENTINEL else value
        for name, value in application.items()
    }
    margin = sum(expected_tree_value(nodes, row) for nodes in trees)
    shap_values = brute_force_shapley(trees, row)
    assert first.predicted_probability == pytest.approx(1 / (1 + math.exp(-margin)))
    assert (first.increasing[0], first.decreasing[0]) == (
        max(shap_values, key=shap_values.get),
        min(shap_values, key=shap_values.get),
    )
