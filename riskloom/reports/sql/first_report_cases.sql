SELECT
    (row_number() OVER (ORDER BY line_id))::INT AS position,
    line_id, source_method, applicant_id, method, predicted_probability
FROM ${reports/load_explanation_cases}
WHERE source_method = if('shap' IN (SELECT source_method FROM explanation_lines), 'shap', 'lime')
QUALIFY position <= 50
