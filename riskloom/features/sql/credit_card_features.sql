WITH records AS (
    SELECT
        * EXCLUDE (sk_id_prev),
        amt_balance / nullif(amt_credit_limit_actual, 0) AS cc_utilization_ratio,
        amt_payment_current / nullif(amt_total_receivable, 0) AS cc_payment_receivable_ratio,
        if(sk_dpd > 0 OR sk_dpd_def > 0, 1, 0) AS cc_delinquency_flag
    FROM credit_card_balance
)
SELECT
    sk_id_curr,
    count(*) AS cc_record_count,
    avg(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "cc_\0_mean",
    median(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "cc_\0_median",
    min(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "cc_\0_min",
    max(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "cc_\0_max",
    stddev_samp(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "cc_\0_std"
FROM records
GROUP BY sk_id_curr
