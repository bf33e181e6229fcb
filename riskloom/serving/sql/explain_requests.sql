WITH requests AS (
    SELECT
        request_id,
        body ->> 'applicant_id' AS applicant,
        if(json_exists(body, 'explanation_method'), body ->> 'explanation_method', 'auto') AS method,
        coalesce(method IN ('auto', 'shap', 'lime') AND list_has_all(
            ['applicant_id', 'explanation_method', 'allow_generate_if_missing', 'engineered_features', 'top_k'],
            json_keys(body)
        ), false) AS is_valid
    FROM ${serving/parsed_requests}
    WHERE endpoint = '/explain'
)
SELECT
    request_id,
    CASE
        WHEN NOT is_valid THEN 'request_validation_error'
        WHEN applicant IS NULL THEN 'missing_applicant_id'
        WHEN line_id IS NULL THEN 'not_found'
        ELSE 'found'
    END AS outcome,
    source_method AS resolved_method,
    line_id, cohort_name, payload
FROM requests LEFT JOIN ${serving/first_payloads}
    ON is_valid AND applicant = applicant_id AND method IN ('auto', source_method)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY source_method = 'lime') = 1
