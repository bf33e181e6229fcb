"""Generate narrative risk reports from stored explanation lines."""
