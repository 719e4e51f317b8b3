"""Structured Streaming ingestion of captures arriving in an inbox."""
