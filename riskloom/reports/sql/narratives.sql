WITH worded AS (
    SELECT
        *,
        printf('%.3f', predicted_probability) AS p,
        printf('%.3f', threshold) AS t,
        [
            CASE len(side)
                WHEN 0 THEN 'no strong feature-level evidence was available'
                WHEN 1 THEN side[1].feature_name
                WHEN 2 THEN side[1].feature_name || ', and ' || side[2].feature_name
                ELSE side[1].feature_name || ', ' || side[2].feature_name || ', and ' || side[3].feature_name
            END
            FOR side IN [increasing, decreasing]
        ] AS phrases,
        if(
            explanation_generated,
            'local LLM unavailable',
            'Source explainability payload indicates explanation was not generated: '
                || coalesce(nullif(source_failure_reason, ''), 'unknown reason')
        ) AS failure_reason,
        'cohort=' || coalesce(cohort_name, 'unknown') || ', method=' || method AS origin,
        'Draft narrative output for internal review only. '
            || 'This text is not legal advice and is not a final adverse action notice.' AS disclaimer
    FROM ${reports/load_explanation_cases}
)
SELECT
    *,
    'Applicant ' || applicant_id || ' has predicted default probability ' || p || ' compared with threshold ' || t
        || '. The main risk-increasing factors in the structured explanation were ' || phrases[1]
        || '. Risk-mitigating factors included ' || phrases[2]
        || '. This narrative was generated by deterministic fallback mode because ' || failure_reason
        || '. ' || disclaimer AS plain,
    concat_ws(
        chr(10),
        '- Applicant ID: ' || applicant_id,
        '- Score context: predicted_probability=' || p || ', threshold=' || t,
        '- Primary risk-increasing factors: ' || phrases[1],
        '- Primary risk-decreasing factors: ' || phrases[2],
        '- Cohort/method: ' || origin,
        '- Generation mode: deterministic fallback (reason=' || failure_reason
            || '; source_explanation_generated=' || if(explanation_generated, 'True', 'False')
            || '; source_failure_reason=' || coalesce(nullif(source_failure_reason, ''), 'none') || ')',
        '- Disclaimer: ' || disclaimer
    ) AS underwriter,
    'Draft explanatory statement: based on the current model output, this case was evaluated with '
        || 'predicted_probability=' || p || ' against threshold=' || t
        || '. Principal factors associated with elevated modeled risk were ' || phrases[1]
        || '. Factors associated with lower modeled risk included ' || phrases[2]
        || '. This text was produced using deterministic fallback mode because ' || failure_reason
        || '. Context: predicted_label=' || coalesce(predicted_label::VARCHAR, 'None')
        || ', actual_label=' || coalesce(actual_label::VARCHAR, 'None')
        || ', ' || origin || '. ' || disclaimer AS adverse_action
FROM worded
