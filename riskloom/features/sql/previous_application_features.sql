WITH records AS (
    SELECT
        sk_id_curr,
        coalesce(nullif(trim(regexp_replace(lower(name_contract_status), '[^a-z0-9]+', '_', 'g'), '_'), ''), 'unknown')
            AS token,
        amt_application, amt_credit, amt_annuity, amt_down_payment, rate_down_payment, cnt_payment,
        nullif(days_decision, 365243) AS days_decision,
        amt_credit / nullif(amt_application, 0) AS prev_credit_application_ratio,
        amt_annuity / nullif(amt_credit, 0) AS prev_annuity_credit_ratio
    FROM previous_application
)
SELECT
    sk_id_curr,
    count(*) AS prev_record_count,
    count(*) FILTER (token = 'approved') AS prev_status_approved_count,
    count(*) FILTER (token = 'canceled') AS prev_status_canceled_count,
    count(*) FILTER (token = 'refused') AS prev_status_refused_count,
    count(*) FILTER (token = 'unused_offer') AS prev_status_unused_offer_count,
    count(*) FILTER (token = 'unknown') AS prev_status_unknown_count,
    avg(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "prev_\0_mean",
    median(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "prev_\0_median",
    min(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "prev_\0_min",
    max(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "prev_\0_max",
    stddev_samp(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "prev_\0_std"
FROM records
GROUP BY sk_id_curr
