"""Build one feature row per applicant from the application form and five credit history tables."""
