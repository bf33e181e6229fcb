WITH filled AS (
    SELECT feature_name, coalesce(feature_value, median(feature_value) OVER (PARTITION BY feature_name), 0) AS value
    FROM ${explain/training_feature_values}
),
quartiles AS (
    SELECT feature_name, quantile_cont(value, [0.25, 0.5, 0.75]) AS levels FROM filled GROUP BY ALL
),
placed AS (
    SELECT
        feature_name,
        value,
        list_sort(list_distinct([round(level, 9) FOR level IN levels])) AS edges,
        len([edge FOR edge IN edges IF edge < round(value, 9)])::INT AS bin
    FROM filled JOIN quartiles USING (feature_name)
)
SELECT
    feature_name,
    bin,
    edges[bin] AS lower_edge,
    edges[bin + 1] AS upper_edge,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM application_train) AS row_share,
    avg(value) AS bin_mean,
    stddev_pop(value) AS bin_std
FROM placed
GROUP BY feature_name, bin, edges
