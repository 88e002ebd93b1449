"""Persistent storage for job outputs and scratch storage for intermediate data."""
