WITH statuses (prefix, sk_id_curr, status) AS (
    SELECT 'bureau_credit_active_', sk_id_curr, credit_active FROM bureau
    UNION ALL SELECT 'prev_status_', sk_id_curr, name_contract_status FROM previous_application
    UNION ALL SELECT 'pos_status_', sk_id_curr, name_contract_status FROM pos_cash_balance
),
records AS (
    SELECT *, coalesce(nullif(trim(regexp_replace(lower(status), '[^a-z0-9]+', '_', 'g'), '_'), ''), 'unknown') AS token
    FROM statuses
)
SELECT
    sk_id_curr,
    prefix || known.token || '_count' AS feature_name,
    count(*) FILTER (records.token = known.token) AS record_count
FROM records JOIN (SELECT DISTINCT prefix, token FROM records) AS known USING (prefix)
GROUP BY ALL
