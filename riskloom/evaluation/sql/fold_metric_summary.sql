SELECT
    candidate_name,
    avg(COLUMNS(* EXCLUDE (candidate_name))) AS "\0_mean",
    stddev_samp(COLUMNS(* EXCLUDE (candidate_name))) AS "\0_std"
FROM (SELECT * EXCLUDE (fold, row_count, brier_score, log_loss) FROM ${evaluation/fold_metrics})
GROUP BY candidate_name
