"""Structured Streaming forms of ingest: the landing zone read as a file stream."""
