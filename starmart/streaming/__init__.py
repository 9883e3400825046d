"""Continuous ingest and running totals over a feed that arrives as files."""
