"""Continuous ingest and incremental maintenance of the sales tables."""
