WITH folds AS (SELECT DISTINCT fold::VARCHAR AS held_out_fold FROM stored_predictions UNION ALL SELECT 'none'),
counts AS (
    SELECT
        held_out_fold,
        count(fold) AS total_count,
        count(*) FILTER (target = 1) AS positive_count,
        count(*) FILTER (target = 0) AS negative_count
    FROM folds LEFT JOIN stored_predictions ON fold::VARCHAR != held_out_fold
    GROUP BY ALL
)
SELECT
    *,
    if(total_count = 0, 0, positive_count / total_count) AS positive_rate,
    if(positive_count = 0 OR negative_count = 0, 1, negative_count / positive_count) AS positive_weight
FROM counts
