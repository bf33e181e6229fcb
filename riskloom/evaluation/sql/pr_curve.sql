WITH points AS ${evaluation/score_points}
SELECT
    candidate_name,
    score AS threshold,
    tp / (tp + fp) AS "precision",
    if(all_positives = 0, 1, tp / all_positives) AS recall
FROM points
UNION ALL
SELECT DISTINCT candidate_name, NULL, 1, 0 FROM points
