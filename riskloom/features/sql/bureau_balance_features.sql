WITH records AS (
    SELECT
        sk_id_bureau,
        status,
        months_balance::DOUBLE AS months_balance,
        if(status IN ('0', 'C', 'X'), 0, 1)::DOUBLE AS bureau_bb_delinquent_flag
    FROM bureau_balance
)
SELECT
    sk_id_bureau,
    count(DISTINCT status) AS bureau_bb_status_nunique,
    avg(COLUMNS(* EXCLUDE (sk_id_bureau, status))::DOUBLE) AS "bureau_bb_\0_mean",
    median(COLUMNS(* EXCLUDE (sk_id_bureau, status))::DOUBLE) AS "bureau_bb_\0_median",
    min(COLUMNS(* EXCLUDE (sk_id_bureau, status))::DOUBLE) AS "bureau_bb_\0_min",
    max(COLUMNS(* EXCLUDE (sk_id_bureau, status))::DOUBLE) AS "bureau_bb_\0_max",
    stddev_samp(COLUMNS(* EXCLUDE (sk_id_bureau, status))::DOUBLE) AS "bureau_bb_\0_std"
FROM records
GROUP BY sk_id_bureau
