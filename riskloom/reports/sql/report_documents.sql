WITH reports AS (
    SELECT
        reports.*,
        '[\\`*_\[\]<>|&~#]' AS markup,
        [{'entry': entry, 'effect': 'raises'} FOR entry IN cases.increasing[:5]]
            || [{'entry': entry, 'effect': 'lowers'} FOR entry IN cases.decreasing[:5]] AS evidence
    FROM ${plans/generate_risk_reports} AS reports JOIN ${reports/load_explanation_cases} AS cases USING (line_id)
),
escaped AS (
    SELECT
        *,
        regexp_replace(regexp_replace(cohort_name, markup, '\\\0', 'g'), '[\r\n]+', ' ', 'g') AS cohort,
        [
            printf(
                '| %s | %s | %s |',
                regexp_replace(regexp_replace(item.entry.feature_name, markup, '\\\0', 'g'), '[\r\n]+', ' ', 'g'),
                item.effect,
                coalesce(printf('%.6f', item.entry.contribution), 'n/a')
            )
            FOR item IN evidence
        ] AS lines
    FROM reports
)
SELECT
    line_id, report_type, report_id, applicant_id, method, 'template' AS written_by,
    concat_ws(
        chr(10),
        printf('# Applicant %s: %s report', regexp_replace(applicant_id, markup, '\\\0', 'g'), report_type),
        '',
        '| Report | Method | Cohort | Default probability | Threshold | Written by |',
        '| --- | --- | --- | --- | --- | --- |',
        printf(
            '| %s | %s | %s | %.3f | %.3f | template |',
            replace(report_id, '_', '\_'), method, coalesce(cohort, 'n/a'), predicted_probability, threshold
        ),
        '', '## Narrative', '',
        regexp_replace(generated_text, markup, '\\\0', 'g'),
        '', '## Evidence', '',
        if(
            len(lines) = 0,
            'None.',
            array_to_string(['| Feature | Risk | Contribution |', '| --- | --- | --- |'] || lines, chr(10))
        ),
        '',
        '> Draft narrative output for internal review only. '
            || 'This text is not legal advice and is not a final adverse action notice.',
        ''
    ) AS document
FROM escaped
