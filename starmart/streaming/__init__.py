"""Structured Streaming jobs over the staging extracts."""
