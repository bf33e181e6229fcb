SELECT
    request_id,
    body,
    body ->> 'applicant_id' AS applicant,
    if(json_exists(body, 'report_type'), body ->> 'report_type', 'all') AS wanted,
    coalesce(wanted IN ('all', 'plain', 'underwriter', 'adverse-action') AND list_has_all(
        [
            'applicant_id', 'report_type', 'allow_generate_if_missing', 'explanation_method_source',
            'allow_fallback', 'top_k'
        ],
        json_keys(body)
    ), false) AS is_valid
FROM ${serving/parsed_requests}
WHERE endpoint = '/risk-report'
