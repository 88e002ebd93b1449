"""Ingest delivered CSV files into one raw record per employee: parsing, validation, landing and consolidation."""
