SELECT
    table_name,
    column_name,
    row_count - non_null_count AS missing_count,
    if(row_count = 0, 0, round(100 * missing_count / row_count, 6)) AS missing_pct
FROM ${quality/schema_profile}
