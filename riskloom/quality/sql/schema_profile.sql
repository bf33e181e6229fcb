WITH counts AS (
    SELECT 'application_train' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM application_train
    UNION ALL BY NAME
    SELECT 'application_test' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM application_test
    UNION ALL BY NAME
    SELECT 'bureau' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM bureau
    UNION ALL BY NAME
    SELECT 'bureau_balance' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM bureau_balance
    UNION ALL BY NAME
    SELECT 'previous_application' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM previous_application
    UNION ALL BY NAME
    SELECT 'pos_cash_balance' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM pos_cash_balance
    UNION ALL BY NAME
    SELECT 'credit_card_balance' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM credit_card_balance
    UNION ALL BY NAME
    SELECT 'installments_payments' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM installments_payments
),
types AS (
    SELECT 'application_train' AS table_name, * FROM (DESCRIBE application_train)
    UNION ALL SELECT 'application_test' AS table_name, * FROM (DESCRIBE application_test)
    UNION ALL SELECT 'bureau' AS table_name, * FROM (DESCRIBE bureau)
    UNION ALL SELECT 'bureau_balance' AS table_name, * FROM (DESCRIBE bureau_balance)
    UNION ALL SELECT 'previous_application' AS table_name, * FROM (DESCRIBE previous_application)
    UNION ALL SELECT 'pos_cash_balance' AS table_name, * FROM (DESCRIBE pos_cash_balance)
    UNION ALL SELECT 'credit_card_balance' AS table_name, * FROM (DESCRIBE credit_card_balance)
    UNION ALL SELECT 'installments_payments' AS table_name, * FROM (DESCRIBE installments_payments)
)
SELECT
    table_name,
    column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS dtype,
    figures[1] AS row_count,
    figures[2] AS non_null_count,
    figures[3] AS unique_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE figures)
JOIN types USING (table_name, column_name)
