"""Per-applicant model explanations: case selection, Shapley values and local surrogate models."""
