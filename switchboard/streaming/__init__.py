"""Structured Streaming jobs over landing call records, with exactly-once batch commits."""
