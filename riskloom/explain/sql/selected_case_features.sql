WITH cases AS (
    SELECT *, unnest((SELECT list(feature_name) FROM ${modeling/model_features})) AS feature_name
    FROM ${explain/representative_examples}
)
SELECT
    sk_id_curr,
    feature_name,
    cohort_name,
    sk_id_curr IN (SELECT sk_id_curr FROM application_train) AS in_training,
    feature_value
FROM cases LEFT JOIN ${explain/training_feature_values} USING (sk_id_curr, feature_name)
