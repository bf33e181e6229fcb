"""Bulk processing of API request logs: scores, stored explanations and reports."""
