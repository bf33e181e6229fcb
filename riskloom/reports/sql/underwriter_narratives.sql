SELECT line_id, applicant_id, underwriter AS generated_text FROM ${reports/narratives}
