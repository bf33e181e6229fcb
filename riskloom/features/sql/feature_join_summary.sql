WITH modules (module_name, prefix, fixed_features, ids) AS (
    SELECT 'bureau', 'bureau_', 86, list(DISTINCT sk_id_curr) FROM bureau
    UNION ALL SELECT 'previous_application', 'prev_', 46, list(DISTINCT sk_id_curr) FROM previous_application
    UNION ALL SELECT 'pos_cash', 'pos_', 36, list(DISTINCT sk_id_curr) FROM pos_cash_balance
    UNION ALL SELECT 'credit_card', 'cc_', 56, list(DISTINCT sk_id_curr) FROM credit_card_balance
    UNION ALL SELECT 'installments', 'inst_', 56, list(DISTINCT sk_id_curr) FROM installments_payments
),
reached AS (SELECT module_name AS module, unnest(ids) AS sk_id_curr FROM modules),
statuses AS (SELECT DISTINCT feature_name FROM ${features/status_count_features})
SELECT
    module_name,
    (fixed_features + (SELECT count(*) FROM statuses WHERE starts_with(feature_name, prefix)))::INT
        AS feature_count,
    round((SELECT count(*) FROM application_train JOIN reached USING (sk_id_curr) WHERE module = module_name)
        / (SELECT nullif(count(*), 0) FROM application_train), 8) AS train_entity_match_rate,
    round((SELECT count(*) FROM application_test JOIN reached USING (sk_id_curr) WHERE module = module_name)
        / (SELECT nullif(count(*), 0) FROM application_test), 8) AS test_entity_match_rate
FROM modules
