"""HR data platform on Spark: ingest regional extracts, build marts and history, and enforce data quality."""

__version__ = "0.1.0"
