"""Structured Streaming forms of versioning, ingestion, recording, firing and publishing."""
