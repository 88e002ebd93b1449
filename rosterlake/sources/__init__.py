"""Readers for external data: source tables, delivered extracts and planning targets."""
