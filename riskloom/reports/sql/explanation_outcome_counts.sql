SELECT
    method,
    cohort_name,
    count(*) AS case_count,
    count(*) FILTER (explanation_generated) AS generated_count,
    case_count - generated_count AS failed_count,
    count(DISTINCT applicant_id) AS applicant_count,
    count(*) FILTER (increasing = [] AND decreasing = []) AS no_evidence_count,
    3 * case_count AS report_count
FROM ${reports/load_explanation_cases}
GROUP BY method, cohort_name
