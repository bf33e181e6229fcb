WITH records AS (
    SELECT
        sk_id_curr, amt_instalment, amt_payment, days_instalment, days_entry_payment,
        amt_payment - amt_instalment AS inst_payment_gap,
        amt_payment / nullif(amt_instalment, 0) AS inst_payment_ratio,
        if(inst_payment_gap < 0, 1, 0) AS inst_underpayment_flag,
        if(inst_payment_gap > 0, 1, 0) AS inst_overpayment_flag,
        (abs(delay) + delay) / 2 AS inst_days_late,
        (abs(delay) - delay) / 2 AS inst_days_early,
        if(delay > 0, 1, 0) AS inst_late_payment_flag
    FROM (SELECT *, days_entry_payment - days_instalment AS delay FROM installments_payments)
)
SELECT
    sk_id_curr,
    count(*) AS inst_record_count,
    avg(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "inst_\0_mean",
    median(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "inst_\0_median",
    min(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "inst_\0_min",
    max(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "inst_\0_max",
    stddev_samp(COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE) AS "inst_\0_std"
FROM records
GROUP BY sk_id_curr
