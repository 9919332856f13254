"""Readers for landed documents: Parquet landing tables, JSON payload text, CSV lines and HTML pages."""
