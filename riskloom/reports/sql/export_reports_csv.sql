WITH support AS (
    SELECT line_id, list(struct_pack(direction, feature_name, contribution) ORDER BY position) AS entries
    FROM ${reports/supporting_features}
    GROUP BY line_id
)
SELECT
    line_id, report_type, report_id, applicant_id, failure_reason, generated_text,
    coalesce(entries, []) AS supporting_features
FROM ${plans/generate_risk_reports} LEFT JOIN support USING (line_id)
