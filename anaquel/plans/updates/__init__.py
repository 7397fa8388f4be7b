"""Incremental updates to stored tables from change feeds."""
