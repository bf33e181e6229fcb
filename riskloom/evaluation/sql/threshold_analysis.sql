WITH grid AS (SELECT candidate_name, unnest(range(10, 91, 5)) / 100 AS threshold FROM ${evaluation/candidate_names}),
confusion AS (
    SELECT
        candidate_name,
        threshold,
        count(*) FILTER (label = 0 AND score < threshold) AS tn,
        count(*) FILTER (label = 0 AND score >= threshold) AS fp,
        count(*) FILTER (label = 1 AND score < threshold) AS fn,
        count(*) FILTER (label = 1 AND score >= threshold) AS tp
    FROM grid LEFT JOIN ${evaluation/scored_rows} USING (candidate_name)
    GROUP BY ALL
)
SELECT
    *,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce((tp + fp) / nullif(tn + fp + fn + tp, 0), 0) AS positive_prediction_rate
FROM confusion
