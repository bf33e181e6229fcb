WITH RECURSIVE nodes AS ${modeling/model_nodes},
cells AS (
    SELECT * FROM (
        UNPIVOT (SELECT sk_id_curr AS id, TRY_CAST(COLUMNS(* EXCLUDE (sk_id_curr)) AS DOUBLE) FROM application_test)
        ON COLUMNS(* EXCLUDE (id)) INTO NAME feature_name VALUE value
    )
    WHERE NOT (value = 365243 AND feature_name IN ('days_employed', 'days_last_phone_change'))
),
walk (id, tree_id, place) AS (
    SELECT sk_id_curr, unnest((SELECT list(tree_id) FROM model_trees)), 0 FROM application_test
    UNION ALL
    SELECT id, tree_id, if(coalesce(value <= split_value, missing_left), left_child, right_child)
    FROM walk JOIN nodes USING (tree_id, place) LEFT JOIN cells USING (id, feature_name)
    WHERE feature_name IS NOT NULL
)
SELECT
    id AS sk_id_curr,
    sum(leaf_value) AS margin,
    1 / (1 + exp(-margin)) AS predicted_probability,
    (predicted_probability >= 0.5)::INT AS predicted_label,
    abs(predicted_probability - 0.5) AS distance_to_threshold
FROM walk JOIN nodes USING (tree_id, place)
GROUP BY id
