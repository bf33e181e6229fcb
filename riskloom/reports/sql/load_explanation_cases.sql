WITH listed AS (
    SELECT
        *,
        [
            [
                {
                    feature_name: regexp_replace(entry ->> 'feature_name', '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                    contribution: CASE
                        WHEN json_type(entry, 'contribution') = 'BOOLEAN'
                            THEN ((entry ->> 'contribution') = 'true')::DOUBLE
                        WHEN regexp_full_match(entry ->> 'contribution', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                            THEN (entry ->> 'contribution')::DOUBLE
                    END
                }
                FOR entry IN entries IF json_type(entry, 'feature_name') = 'VARCHAR'
            ]
            FOR entries IN [
                json_extract(payload, '$.top_risk_increasing_features[*]'),
                json_extract(payload, '$.top_risk_decreasing_features[*]')
            ]
        ] AS sides
    FROM ${reports/checked_lines}
    WHERE error_code IS NULL
)
SELECT
    line_id,
    source_method,
    if((payload ->> 'explanation_method') IN ('shap', 'lime'), payload ->> 'explanation_method', source_method)
        AS method,
    regexp_replace(payload ->> 'applicant_id', '^0*([0-9]+)$', '\1') AS applicant_id,
    payload ->> 'cohort_name' AS cohort_name,
    (payload ->> 'predicted_probability')::DOUBLE AS predicted_probability,
    (payload ->> 'threshold')::DOUBLE AS threshold,
    TRY_CAST(regexp_extract(payload ->> 'predicted_label', '^-?[0-9]+$') AS INT) AS predicted_label,
    TRY_CAST(regexp_extract(payload ->> 'actual_label', '^-?[0-9]+$') AS INT) AS actual_label,
    NOT json_exists(payload, 'explanation_generated')
        OR coalesce(payload ->> 'explanation_generated', 'false') != 'false' AS explanation_generated,
    payload ->> 'failure_reason' AS source_failure_reason,
    [entry FOR entry IN sides[1] IF entry.feature_name != ''] AS increasing,
    [entry FOR entry IN sides[2] IF entry.feature_name != ''] AS decreasing
FROM listed
