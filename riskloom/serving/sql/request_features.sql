WITH expected AS (SELECT list(feature_name) AS names FROM ${modeling/model_features}),
requests AS (
    SELECT request_id, json_extract(body, 'engineered_features') AS supplied, (SELECT names FROM expected) AS names
    FROM ${serving/parsed_requests}
    WHERE endpoint = '/score' AND len(json_keys(body, 'engineered_features')) > 0
),
named AS (SELECT *, unnest(list_distinct(names || json_keys(supplied))) AS feature_name FROM requests)
SELECT
    request_id,
    feature_name,
    CASE
        WHEN json_type(supplied, feature_name) = 'BOOLEAN' THEN ((supplied ->> feature_name) = 'true')::DOUBLE
        WHEN regexp_full_match(supplied ->> feature_name, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN TRY_CAST(supplied ->> feature_name AS DOUBLE)
    END AS value,
    CASE
        WHEN NOT list_contains(names, feature_name) THEN 'extra'
        WHEN NOT json_exists(supplied, feature_name) THEN 'missing'
        WHEN json_type(supplied, feature_name) = 'NULL' THEN 'null_value'
        WHEN isfinite(value) IS NOT TRUE THEN 'not_numeric'
    END AS fault
FROM named
