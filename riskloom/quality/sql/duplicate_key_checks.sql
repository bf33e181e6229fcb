WITH rules (table_name, key_columns, expect_unique, row_count, key_count) AS (
    SELECT 'application_train', 'sk_id_curr', true,
        count(*), count(DISTINCT [sk_id_curr]) FROM application_train
    UNION ALL SELECT 'application_test', 'sk_id_curr', true,
        count(*), count(DISTINCT [sk_id_curr]) FROM application_test
    UNION ALL SELECT 'bureau', 'sk_id_bureau', true,
        count(*), count(DISTINCT [sk_id_bureau]) FROM bureau
    UNION ALL SELECT 'bureau_balance', 'sk_id_bureau, months_balance', true,
        count(*), count(DISTINCT [sk_id_bureau, months_balance]) FROM bureau_balance
    UNION ALL SELECT 'previous_application', 'sk_id_prev', true,
        count(*), count(DISTINCT [sk_id_prev]) FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_prev, months_balance', true,
        count(*), count(DISTINCT [sk_id_prev, months_balance]) FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'sk_id_prev, months_balance', true,
        count(*), count(DISTINCT [sk_id_prev, months_balance]) FROM credit_card_balance
    UNION ALL SELECT 'bureau', 'sk_id_curr', false,
        count(*), count(DISTINCT [sk_id_curr]) FROM bureau
    UNION ALL SELECT 'previous_application', 'sk_id_curr', false,
        count(*), count(DISTINCT [sk_id_curr]) FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_curr', false,
        count(*), count(DISTINCT [sk_id_curr]) FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'sk_id_curr', false,
        count(*), count(DISTINCT [sk_id_curr]) FROM credit_card_balance
    UNION ALL SELECT 'installments_payments', 'sk_id_curr', false,
        count(*), count(DISTINCT [sk_id_curr]) FROM installments_payments
    UNION ALL SELECT 'bureau_balance', 'sk_id_bureau', false,
        count(*), count(DISTINCT [sk_id_bureau]) FROM bureau_balance
    UNION ALL SELECT 'installments_payments', 'sk_id_prev', false,
        count(*), count(DISTINCT [sk_id_prev]) FROM installments_payments
)
SELECT
    table_name,
    key_columns,
    expect_unique,
    row_count - key_count AS duplicate_count,
    if(row_count = 0, 0, round(duplicate_count / row_count, 8)) AS duplicate_rate,
    NOT (expect_unique AND duplicate_count > 0) AS passed
FROM rules
