"""Structured Streaming jobs that keep merged tables and aggregates current as rows arrive."""
