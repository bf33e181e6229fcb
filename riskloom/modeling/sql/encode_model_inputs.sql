WITH applications AS (
    SELECT 'train' AS split_name, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS split_name, * FROM application_test
)
SELECT
    split_name,
    sk_id_curr,
    target,
    (dense_rank() OVER (ORDER BY coalesce(name_contract_type, '__MISSING__')) - 1)::INT AS name_contract_type,
    (dense_rank() OVER (ORDER BY coalesce(code_gender, '__MISSING__')) - 1)::INT AS code_gender,
    (dense_rank() OVER (ORDER BY coalesce(flag_own_car, '__MISSING__')) - 1)::INT AS flag_own_car,
    (dense_rank() OVER (ORDER BY coalesce(flag_own_realty, '__MISSING__')) - 1)::INT AS flag_own_realty,
    (dense_rank() OVER (ORDER BY coalesce(occupation_type, '__MISSING__')) - 1)::INT AS occupation_type,
    (dense_rank() OVER (ORDER BY coalesce(organization_type, '__MISSING__')) - 1)::INT AS organization_type,
    COLUMNS('^(cnt|amt|days|own|region|hour|ext|obs|def)_|^flag_mobil')::FLOAT
FROM (
    SELECT * REPLACE (
        nullif(days_employed, 365243) AS days_employed,
        nullif(days_last_phone_change, 365243) AS days_last_phone_change
    )
    FROM applications
)
