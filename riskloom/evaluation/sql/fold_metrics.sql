-- ROC AUC by the rank-sum formula, and average precision as the mean precision at each positive row.
WITH scored AS (
    SELECT candidate_name, unnest([fold::VARCHAR, 'overall']) AS fold, label, score FROM ${evaluation/scored_rows}
),
ranked AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
        avg(label) OVER (PARTITION BY candidate_name, fold ORDER BY score DESC) AS precision_here,
        least(greatest(score, 0.000001), 0.999999) AS clipped
    FROM scored
    WINDOW rising AS (PARTITION BY candidate_name, fold ORDER BY score)
)
SELECT
    candidate_name,
    fold,
    count(*) AS row_count,
    (sum(label * middle_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
        AS roc_auc,
    coalesce(avg(precision_here) FILTER (label = 1), 0) AS pr_auc,
    count(*) FILTER (label = 0 AND score < 0.5) AS tn,
    count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (label = 1 AND score < 0.5) AS fn,
    count(*) FILTER (label = 1 AND score >= 0.5) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp + tn) / row_count AS accuracy,
    avg((score - label) ** 2) AS brier_score,
    avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss
FROM ranked
GROUP BY candidate_name, fold
