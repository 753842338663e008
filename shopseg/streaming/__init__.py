"""Structured Streaming jobs that keep lines, counts and dashboard shares current."""
