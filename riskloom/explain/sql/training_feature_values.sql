WITH cells AS (
    UNPIVOT (SELECT sk_id_curr, TRY_CAST(COLUMNS(* EXCLUDE (sk_id_curr)) AS DOUBLE) FROM application_train)
    ON COLUMNS(* EXCLUDE (sk_id_curr)) INTO NAME feature_name VALUE value
),
wanted AS (
    SELECT sk_id_curr, unnest((SELECT list(feature_name) FROM ${modeling/model_features})) AS feature_name
    FROM application_train
)
SELECT
    sk_id_curr,
    feature_name,
    if(feature_name IN ('days_employed', 'days_last_phone_change'), nullif(value, 365243), value) AS feature_value
FROM wanted LEFT JOIN cells USING (sk_id_curr, feature_name)
