WITH records AS (
    SELECT
        sk_id_curr,
        coalesce(nullif(trim(regexp_replace(lower(credit_active), '[^a-z0-9]+', '_', 'g'), '_'), ''), 'unknown')
            AS token,
        days_credit, days_credit_enddate, credit_day_overdue,
        amt_credit_sum, amt_credit_sum_debt, amt_credit_max_overdue,
        COLUMNS('^bureau_bb_.*') AS "linked_\0"
    FROM bureau LEFT JOIN ${features/bureau_balance_features} USING (sk_id_bureau)
)
SELECT
    sk_id_curr,
    count(*) AS bureau_record_count,
    count(*) FILTER (token = 'active') AS bureau_credit_active_active_count,
    count(*) FILTER (token = 'bad_debt') AS bureau_credit_active_bad_debt_count,
    count(*) FILTER (token = 'closed') AS bureau_credit_active_closed_count,
    count(*) FILTER (token = 'sold') AS bureau_credit_active_sold_count,
    count(*) FILTER (token = 'unknown') AS bureau_credit_active_unknown_count,
    avg(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "bureau_\0_mean",
    median(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "bureau_\0_median",
    min(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "bureau_\0_min",
    max(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "bureau_\0_max",
    stddev_samp(COLUMNS(* EXCLUDE (sk_id_curr, token))::DOUBLE) AS "bureau_\0_std"
FROM records
GROUP BY sk_id_curr
