"""Workforce analytics built on the change feed: headcount, movements, pay, identities and predictions."""
