"""Exact metrics, curves and leaderboards for default probabilities, computed for all candidates at once."""
