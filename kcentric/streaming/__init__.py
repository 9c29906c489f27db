"""Structured Streaming versions of the popularity and feed jobs."""
