"""Incremental loads as Structured Streaming jobs over the landing tables."""
