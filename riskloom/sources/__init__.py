"""Data I/O: the table catalog, raw CSV ingestion, output directories and shared scratch space."""
