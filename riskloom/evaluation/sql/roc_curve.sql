WITH points AS ${evaluation/score_points},
corners AS (
    SELECT candidate_name, score AS threshold, fp, tp, all_negatives, all_positives
    FROM points
    WINDOW falling AS (PARTITION BY candidate_name ORDER BY score DESC)
    QUALIFY lag(score) OVER falling IS NULL
        OR lead(score) OVER falling IS NULL
        OR lead(positives) OVER falling != positives
        OR lead(negatives) OVER falling != negatives
    UNION ALL
    SELECT DISTINCT candidate_name, NULL, 0, 0, all_negatives, all_positives FROM points
)
SELECT candidate_name, threshold, fp, tp, fp / nullif(all_negatives, 0) AS fpr, tp / nullif(all_positives, 0) AS tpr
FROM corners
