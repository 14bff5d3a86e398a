"""Structured Streaming ingestion of the order landing folder."""
