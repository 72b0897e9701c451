"""Structured Streaming jobs: the ingest stream and continuously maintained reports."""
