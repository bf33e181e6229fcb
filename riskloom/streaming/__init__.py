"""Structured Streaming jobs that update stored tables incrementally and resume after restarts."""
