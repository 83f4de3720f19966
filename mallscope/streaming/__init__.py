"""Structured Streaming ingest of the footfall feeds."""
