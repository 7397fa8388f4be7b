"""Readers and writers for lakehouse layers, CSV files, databases and upsert tables."""
