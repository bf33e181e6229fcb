"""Calibrators that map scores to default probabilities, fitted for many groups in shared passes over the data."""
