SELECT
    candidate_name, model_family, source, calibration_method, is_tuned, is_calibrated,
    roc_auc, pr_auc, "precision", recall, f1, accuracy, position
FROM ${evaluation/leaderboard}
