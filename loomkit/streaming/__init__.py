"""Structured Streaming jobs: running counts, rankings, the blocked log and ingest."""
