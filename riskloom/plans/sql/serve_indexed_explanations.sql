FROM ${serving/explain_requests}
