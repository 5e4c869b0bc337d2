"""Structured Streaming versions of the ingest, segment and live metric jobs."""
