SELECT line_id, applicant_id, adverse_action AS generated_text FROM ${reports/narratives}
