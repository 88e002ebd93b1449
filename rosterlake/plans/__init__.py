"""End-to-end platform jobs: ingest, transform, the daily pipeline running both with the quality gate, and maintenance."""
