"""Incremental pitch ingestion with Structured Streaming."""
