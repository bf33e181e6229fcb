SELECT
    request_id,
    if(report_id IS NULL, 0, row_number() OVER (PARTITION BY request_id ORDER BY line_id, ordinal))::INT AS position,
    CASE
        WHEN NOT is_valid THEN 'request_validation_error'
        WHEN applicant IS NULL THEN 'missing_applicant_id'
        WHEN report_id IS NULL THEN 'not_found'
        ELSE 'found'
    END AS outcome,
    if(is_valid, applicant, NULL) AS applicant_id,
    report_id, report_type, method, generated_text, fallback_generated, failure_reason
FROM ${serving/report_requests} LEFT JOIN ${plans/generate_risk_reports} AS reports
    ON is_valid AND applicant = reports.applicant_id AND wanted IN ('all', report_type)
