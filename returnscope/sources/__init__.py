"""Readers for the raw feeds, ingestion with validation, and table sinks."""
