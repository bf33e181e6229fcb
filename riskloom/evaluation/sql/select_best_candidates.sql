SELECT
    source, candidate_name, model_family, calibration_method, roc_auc,
    is_tuned AS is_final,
    'Selected highest roc_auc candidate (' || candidate_name || ', ' || coalesce(printf('%.6f', roc_auc), 'nan')
        || ') with tie-breakers on PR AUC and F1.' AS justification
FROM ${evaluation/leaderboard}
QUALIFY row_number() OVER (PARTITION BY source ORDER BY position) = 1
