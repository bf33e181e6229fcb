SELECT request_id, feature_name, fault, fault != 'extra' AS is_error
FROM ${serving/request_features}
WHERE fault IS NOT NULL
