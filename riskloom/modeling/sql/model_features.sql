SELECT DISTINCT node.feature_name
FROM (SELECT unnest(nodes) AS node FROM model_trees)
WHERE node.feature_name IS NOT NULL
