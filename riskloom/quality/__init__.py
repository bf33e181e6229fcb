"""Data quality: column profiles, key checks, delivery validation and release audits."""
