"""Structured Streaming forms of the ingest, routing and alert jobs."""
