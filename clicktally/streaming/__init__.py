"""Structured Streaming jobs and their retry-safe running totals."""
