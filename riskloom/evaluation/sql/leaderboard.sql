SELECT
    *,
    split_part(candidate_name, '_', 1) AS model_family,
    split_part(candidate_name, '_', 2) AS source,
    split_part(candidate_name, '_', 3) AS calibration_method,
    source = 'tuned' AS is_tuned,
    calibration_method != 'none' AS is_calibrated,
    (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, round(pr_auc, 12) DESC, f1 DESC, candidate_name))::INT
        AS position
FROM ${evaluation/fold_metrics}
WHERE fold = 'overall'
