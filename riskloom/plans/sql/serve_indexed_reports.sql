FROM ${plans/serve_stored_reports}
