WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS payload
    FROM explanation_lines
    WHERE regexp_matches(line_text, '[^\s\pZ\x0B\x1C-\x1F\x85]')
)
SELECT
    *,
    CASE
        WHEN payload IS NULL THEN 'invalid_json'
        WHEN json_type(payload) != 'OBJECT' THEN 'not_an_object'
        WHEN (payload ->> 'applicant_id') IS NULL THEN 'missing_applicant_id'
        WHEN regexp_full_match(payload ->> 'predicted_probability', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') IS NOT TRUE
            THEN 'bad_probability'
        WHEN regexp_full_match(payload ->> 'threshold', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') IS NOT TRUE
            THEN 'bad_threshold'
    END AS error_code
FROM parsed
