SELECT
    request_id,
    CASE
        WHEN NOT is_valid THEN 'request_validation_error'
        WHEN applicant IS NULL THEN 'missing_applicant_id'
        WHEN count(report_id) = 0 THEN 'not_found'
        ELSE 'found'
    END AS outcome,
    count(report_id)::INT AS report_count,
    coalesce(list(report_id ORDER BY line_id, ordinal) FILTER (report_id IS NOT NULL), []) AS report_ids
FROM ${serving/report_requests} LEFT JOIN ${plans/generate_risk_reports}
    ON is_valid AND applicant = applicant_id AND wanted IN ('all', report_type)
GROUP BY request_id, is_valid, applicant
