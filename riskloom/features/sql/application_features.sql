WITH applications AS (
    SELECT 'train' AS split_name, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS split_name, * FROM application_test
)
SELECT
    split_name,
    sk_id_curr,
    target,
    if(days_employed = 365243, 1, 0) AS app_days_employed_placeholder_flag,
    if(days_last_phone_change = 365243, 1, 0) AS app_days_last_phone_change_placeholder_flag,
    if(COLUMNS('^ext_source_.$') IS NULL, 1, 0) AS "app_\0_missing_flag",
    list_avg([ext_source_1, ext_source_2, ext_source_3]) AS app_ext_source_mean,
    list_stddev_samp([ext_source_1, ext_source_2, ext_source_3]) AS app_ext_source_std,
    amt_credit / nullif(amt_income_total, 0) AS app_credit_income_ratio,
    amt_annuity / nullif(amt_income_total, 0) AS app_annuity_income_ratio,
    amt_credit / nullif(amt_annuity, 0) AS app_credit_annuity_ratio,
    amt_goods_price / nullif(amt_credit, 0) AS app_goods_credit_ratio,
    cnt_children / nullif(cnt_fam_members, 0) AS app_children_family_ratio,
    nullif(days_employed, 365243) / nullif(days_birth, 0) AS app_employed_age_ratio,
    obs_30_cnt_social_circle / nullif(obs_60_cnt_social_circle, 0) AS app_obs30_obs60_ratio,
    def_30_cnt_social_circle / nullif(def_60_cnt_social_circle, 0) AS app_def30_def60_ratio,
    if(code_gender = 'F', 1, 0) AS app_code_gender_f_flag,
    if(flag_own_car = 'Y', 1, 0) AS app_own_car_flag,
    if(flag_own_realty = 'Y', 1, 0) AS app_own_realty_flag,
    if(name_contract_type = 'Cash loans', 1, 0) AS app_contract_cash_loans_flag,
    count(*) OVER (PARTITION BY coalesce(code_gender, 'UNKNOWN')) / count(*) OVER () AS app_code_gender_freq,
    count(*) OVER (PARTITION BY coalesce(name_contract_type, 'UNKNOWN')) / count(*) OVER ()
        AS app_contract_type_freq,
    count(*) OVER (PARTITION BY coalesce(flag_own_car, 'UNKNOWN')) / count(*) OVER () AS app_own_car_freq
FROM applications
