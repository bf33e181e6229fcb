SELECT
    candidate_name,
    row_count,
    tp + fn AS positive_count,
    tn + fp AS negative_count,
    positive_count / row_count AS positive_rate,
    roc_auc, pr_auc, f1
FROM ${evaluation/leaderboard}
WHERE is_tuned
ORDER BY position
LIMIT 1
