"""Analytics models built from the raw table: staging, department dimension, active employee fact and headcount."""
