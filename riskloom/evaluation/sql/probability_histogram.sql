WITH bins AS (SELECT candidate_name, unnest(range(1, 21))::INT AS bin FROM ${evaluation/candidate_names})
SELECT
    candidate_name,
    bin,
    (bin - 1) / 20 AS bin_left,
    bin / 20 AS bin_right,
    count(*) FILTER (score >= (bin - 1) / 20 AND (score < bin / 20 OR bin = 20)) AS row_count
FROM bins LEFT JOIN ${evaluation/scored_rows} USING (candidate_name)
GROUP BY candidate_name, bin
