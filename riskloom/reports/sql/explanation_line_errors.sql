SELECT line_id, source_method, error_code, line_text FROM ${reports/checked_lines} WHERE error_code IS NOT NULL
