"""Structured Streaming jobs: ingestion, hourly summaries, running counts and
the continuously maintained timeline."""
