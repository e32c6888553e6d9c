"""Structured Streaming versions of the log ingest and report jobs."""
