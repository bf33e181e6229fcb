SELECT
    candidate_name,
    score,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(positives) OVER (PARTITION BY candidate_name ORDER BY score DESC))::BIGINT AS tp,
    (sum(negatives) OVER (PARTITION BY candidate_name ORDER BY score DESC))::BIGINT AS fp,
    sum(positives) OVER (PARTITION BY candidate_name) AS all_positives,
    sum(negatives) OVER (PARTITION BY candidate_name) AS all_negatives
FROM ${evaluation/scored_rows}
GROUP BY candidate_name, score
