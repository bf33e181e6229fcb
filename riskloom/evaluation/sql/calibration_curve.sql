WITH scored AS ${evaluation/scored_rows},
sorted AS (SELECT candidate_name, list(score ORDER BY score) AS scores FROM scored GROUP BY ALL),
deciles AS (
    SELECT candidate_name, [scores[k * (len(scores) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges FROM sorted
)
SELECT
    candidate_name,
    (1 + len([edge FOR edge IN edges IF edge < score]))::INT AS bin,
    count(*) AS row_count,
    avg(score) AS mean_predicted_probability,
    avg(label) AS observed_frequency
FROM scored JOIN deciles USING (candidate_name)
GROUP BY ALL
