SELECT
    source_method,
    payload ->> 'applicant_id' AS applicant_id,
    line_id,
    payload ->> 'cohort_name' AS cohort_name,
    line_text AS payload,
    count(*) OVER (PARTITION BY source_method, applicant_id) AS payload_count
FROM ${reports/checked_lines}
WHERE applicant_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY source_method, applicant_id)
