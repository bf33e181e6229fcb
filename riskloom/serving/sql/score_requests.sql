WITH RECURSIVE nodes AS ${modeling/model_nodes},
cells AS ${serving/request_features},
checked AS (
    SELECT
        *,
        CASE
            WHEN request_id NOT IN (SELECT request_id FROM cells) OR NOT list_has_all(
                ['applicant_id', 'engineered_features', 'threshold', 'include_prediction_label'], json_keys(body)
            ) THEN 'request_validation_error'
            WHEN NOT (
                regexp_full_match(body ->> 'threshold', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                AND TRY_CAST(body ->> 'threshold' AS DOUBLE) > 0
                AND TRY_CAST(body ->> 'threshold' AS DOUBLE) < 1
            ) THEN 'invalid_threshold'
            WHEN request_id IN (SELECT request_id FROM cells WHERE fault != 'extra')
                THEN 'invalid_engineered_features'
        END AS error_code
    FROM ${serving/parsed_requests}
    WHERE endpoint = '/score'
),
walk (request_id, tree_id, place) AS (
    SELECT request_id, unnest((SELECT list(tree_id) FROM model_trees)), 0 FROM checked WHERE error_code IS NULL
    UNION ALL
    SELECT request_id, tree_id, if(value <= split_value, left_child, right_child)
    FROM walk JOIN nodes USING (tree_id, place) JOIN cells USING (request_id, feature_name)
),
margins AS (SELECT request_id, sum(leaf_value) AS margin FROM walk JOIN nodes USING (tree_id, place) GROUP BY ALL),
extras AS (SELECT request_id, count(fault)::INT AS ignored_features FROM cells GROUP BY ALL),
answers AS (
    SELECT
        request_id,
        body ->> 'applicant_id' AS applicant_id,
        1 / (1 + exp(-margin)) AS predicted_probability,
        coalesce(TRY_CAST(body ->> 'threshold' AS DOUBLE), 0.5) AS threshold,
        if((body ->> 'include_prediction_label') = 'false', NULL, predicted_probability >= threshold)::INT
            AS predicted_label,
        ignored_features
    FROM checked JOIN margins USING (request_id) JOIN extras USING (request_id)
)
SELECT request_id, error_code, answers.* EXCLUDE (request_id) FROM checked LEFT JOIN answers USING (request_id)
