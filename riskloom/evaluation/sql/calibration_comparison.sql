SELECT
    candidate_name, model_family, calibration_method, is_calibrated, roc_auc, pr_auc, f1, brier_score, log_loss,
    (row_number() OVER (ORDER BY position))::INT AS position
FROM ${evaluation/leaderboard}
WHERE is_tuned
