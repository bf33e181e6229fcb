SELECT line_id, applicant_id, plain AS generated_text FROM ${reports/narratives}
