WITH records AS (
    SELECT
        sk_id_curr,
        coalesce(nullif(trim(regexp_replace(lower(name_contract_status), '[^a-z0-9]+', '_', 'g'), '_'), ''), 'unknown')
            AS token,
        months_balance, sk_dpd, sk_dpd_def, cnt_instalment, cnt_instalment_future,
        if(sk_dpd > 0 OR sk_dpd_def > 0, 1, 0) AS pos_delinquency_flag,
        cnt_instalment_future / nullif(cnt_instalment, 0) AS pos_future_to_total_inst_ratio
    FROM pos_cash_balance
)
SELECT
    sk_id_curr,
    count(*) AS pos_record_count,
    count(*) FILTER (token = 'active') AS pos_status_active_count,
    count(*) FILTER (token = 'completed') AS pos_status_completed_count,
    count(*) FILTER (token = 'demand') AS pos_status_demand_count,
    count(*) FILTER (token = 'signed') AS pos_status_signed_count,
    count(*) FILTER (token = 'unknown') AS pos_status_unknown_count,
    avg(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "pos_\0_mean",
    median(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "pos_\0_median",
    min(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "pos_\0_min",
    max(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "pos_\0_max",
    stddev_samp(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "pos_\0_std"
FROM records
GROUP BY sk_id_curr
